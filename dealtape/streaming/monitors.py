"""Streaming feed monitors. Late-arriving rows are always included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.operators.documents import route_index
from dealtape.operators.normalize import (
    STRICT_RULES,
    ValidationRules,
    normalize,
    validate,
)
from dealtape.operators.search import match_searches
from dealtape.options import Pace
from dealtape.schemas import PROVENANCE_SCHEMA
from dealtape.sinks.base import FolderSink
from dealtape.sinks.keyed import KeyedTable
from dealtape.streaming.ingest import batch_load_id
from dealtape.streaming.runner import MaterializedView, start_stream


def ingest_rates(
    messages: DataFrame, root: str, pace: Pace = Pace()
) -> MaterializedView:
    """Maintain message count, bytes and messages per second by feed and minute of arrival.

    Each batch upserts only the windows it changed. Per-batch totals appear in Spark's progress
    reports as the observed metric `batch_total`.
    """
    aggregates = [
        F.expr("count(*) AS messages"),
        F.expr("coalesce(sum(length(raw_message)), 0) AS stored_bytes"),
    ]
    rates = (
        messages.observe("batch_total", *aggregates)
        .groupBy("feed", F.window("ingest_ts", "1 minute"))
        .agg(*aggregates)
        .withColumns(
            {
                "minute_start": F.col("window.start"),
                "per_second": F.col("messages") / 60,
            }
        )
    )
    schema = (
        "feed string, minute_start timestamp_ntz, messages bigint, stored_bytes bigint, "
        "per_second double"
    )
    table = KeyedTable(
        messages.sparkSession, f"{root}/rates", schema, ["feed", "minute_start"]
    )
    return MaterializedView(
        start_stream(rates, table.upsert, root, "rates", pace), table.read
    )


def reject_rate_alerts(
    envelopes: DataFrame,
    root: str,
    pace: Pace = Pace(),
    at_least: int = 2,
    percent: int = 10,
    rules: ValidationRules = STRICT_RULES,
) -> MaterializedView:
    """Maintain alerts per feed and hour where rejects reach both `at_least` and a `percent` rate.

    The one-hour windows slide every 15 minutes. An alert is retracted if later rows bring the
    reject rate below the threshold.
    """
    alert_condition = (
        f"rejected >= {at_least:d} AND 100 * rejected >= {percent:d} * messages"
    )
    window_stats = (
        validate(envelopes, rules)
        .select("feed", "ingest_ts", "reason")
        .groupBy("feed", F.window("ingest_ts", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("messages"), F.count("reason").alias("rejected"))
        .selectExpr(
            "*",
            "window.start AS period_start",
            "rejected / messages AS reject_share",
            f"NOT ({alert_condition}) AS removed",
        )
    )
    schema = (
        "feed string, period_start timestamp_ntz, messages bigint, rejected bigint, "
        "reject_share double"
    )
    table = KeyedTable(
        envelopes.sparkSession,
        f"{root}/reject_alerts",
        schema,
        ["feed", "period_start"],
    )
    return MaterializedView(
        start_stream(window_stats, table.upsert, root, "reject_alerts", pace),
        table.read,
    )


def start_search_alerts(
    envelopes: DataFrame, conditions: DataFrame, root: str, pace: Pace = Pace()
) -> MaterializedView:
    """Append an alert for each match between an incoming message and a saved search.

    Saved searches are loaded when the stream starts; restart it to pick up changes.
    """
    matches = match_searches(route_index(normalize(envelopes, convert=())), conditions)
    schema = f"search_id bigint, {PROVENANCE_SCHEMA}, stream string, id string"
    alerts_sink = FolderSink(f"{root}/search_alerts", schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        alerts_sink.write(batch, batch_load_id("search_alerts", batch_id))

    query = start_stream(matches, write_batch, root, "search_alerts", pace)
    return MaterializedView(query, lambda: alerts_sink.read(envelopes.sparkSession))
