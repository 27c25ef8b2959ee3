"""Message counts and data profiles of message contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealtape.functions import fix, stv
from dealtape.functions.text import digest, trim
from dealtape.functions.times import time_bucket_start
from dealtape.functions.values import any_date, fix_time, number
from dealtape.operators.fix_tables import extract_fix_columns
from dealtape.operators.frames import (
    skew_safe_join,
    top_k_per_key,
    union_all,
    with_columns_evaluated_once,
)
from dealtape.operators.normalize import accepted
from dealtape.operators.trade_tables import with_stv_fields
from dealtape.schemas import FIX, STV
from dealtape.sinks.base import LOAD_COLUMN, FolderSink
from dealtape.sinks.keyed import KeyedTable
from dealtape.storage import materialize

DASHBOARD_FIELDS = ("tag35", "tag49", "tag600", "tag609", "sourceId", "contentType")


def activity_counts(
    fix_documents: DataFrame,
    by: Sequence[str] = ("tag49", "tag35", "tag75"),
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Return the message count, distinct id count and sending time range per `by` group.

    If `bucket_seconds` is set, also group by fixed-width buckets of the sending time.
    """
    if bucket_seconds:
        by = [
            *by,
            time_bucket_start(F.col("sent_at"), bucket_seconds).alias("bucket_start"),
        ]
    return (
        with_columns_evaluated_once(
            fix_documents, {"sent_at": fix_time(F.col("tag52"))}
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )


def dashboard_top_terms(
    documents: DataFrame, fields: Sequence[str] = DASHBOARD_FIELDS, terms: int = 10
) -> DataFrame:
    """Return the most frequent values per day and field, with their share of non-empty values."""
    term_counts = (
        documents.withColumn("day", F.expr("date(ingest_ts)"))
        .unpivot("day", list(fields), "field_name", "term")
        .filter("term != ''")
        .groupBy("day", "field_name", "term")
        .agg(F.count("*").alias("documents"))
    )
    term_counts = materialize(term_counts, "terms")
    group_keys = ["day", "field_name"]
    totals = term_counts.groupBy(*group_keys).agg(F.sum("documents").alias("total"))
    top_terms = top_k_per_key(
        term_counts, group_keys, [F.desc("documents"), F.asc("term")], terms
    )
    return top_terms.join(totals, group_keys).selectExpr(
        *group_keys, "place", "term", "documents", "documents / total AS share"
    )


def fix_tag_profile(envelopes: DataFrame) -> DataFrame:
    """Profile coverage, occurrences and values per FIX message type and tag.

    Each message is counted by its layout (its list of tags) as well as by its fields. Layouts have
    low cardinality, so repeated tags are counted once per layout rather than once per message.
    """
    messages = accepted(envelopes, FIX).select(
        fix.tag("payload", 35).alias("tag35"), fix.fields("payload").alias("fields")
    )
    layout = F.array_join(
        F.transform("fields", lambda field: fix.field_tag(field)), " "
    )
    item_counts = materialize(
        messages.select(
            "tag35", F.explode(F.array_append("fields", layout)).alias("item")
        )
        .groupBy("tag35", "item")
        .agg(F.count("*").alias("times")),
        "fields-and-layouts",
    )
    is_field = F.col("item").contains("=")
    value_lengths = item_counts.filter(is_field).select(
        "tag35",
        fix.field_tag("item").alias("tag"),
        F.length(fix.field_value("item")).alias("length"),
    )
    layout_tag_counts = (
        item_counts.filter(~is_field)
        .withColumn("layout", digest("item"))
        .select(
            "tag35", "layout", "times", F.explode(F.split("item", " ")).alias("tag")
        )
        .groupBy("tag35", "layout", "times", "tag")
        .agg(F.count("*").alias("repeats"))
    )
    tag_stats = (
        union_all(value_lengths, layout_tag_counts)
        .groupBy("tag35", F.col("tag").cast("int").alias("tag"))
        .agg(
            F.sum("times").alias("messages"),
            F.expr("sum(times * repeats) AS occurrences"),
            F.max("repeats").alias("max_repeats"),
            F.count("length").alias("distinct_values"),
            F.max("length").alias("max_length"),
        )
    )
    # Every message has tag 35, so the maximum count within a message type is that type's total.
    coverage = F.col("messages") / F.max("messages").over(Window.partitionBy("tag35"))
    leading_columns = tag_stats.columns[:3]
    trailing_columns = tag_stats.columns[3:]
    return tag_stats.select(
        *leading_columns, coverage.alias("coverage"), *trailing_columns
    )


def stv_key_profile(envelopes: DataFrame) -> DataFrame:
    """Profile completeness, value types and first/last day seen per booking system and STV key."""

    def strip_index(key: Column) -> Column:
        return F.when(key.contains("["), F.left(key, F.instr(key, "["))).otherwise(key)

    messages = with_stv_fields(accepted(envelopes, STV), ["origin"]).select(
        F.expr("coalesce(origin, '') AS origin"),
        F.expr("date(ingest_ts) AS day"),
        "lines",
        F.transform("keys", strip_index).alias("names"),
    )
    # Emit an extra row with a null line per distinct name, to count the messages that contain it.
    explode_expr = (
        "inline(arrays_zip(concat(names, array_distinct(names)), lines)) AS (key, line)"
    )
    lines = messages.selectExpr("origin", "day", explode_expr).withColumns(
        {
            "kind": stv.kind(F.col("key")),
            "name": stv.array_name("key"),
            "value": trim(stv.value(F.col("line"))),
        }
    )
    return lines.groupBy("origin", "kind", "name").agg(
        F.expr("count_if(line IS NULL) AS messages"),
        F.count("line").alias("lines"),
        F.expr("count_if(value != '') AS filled"),
        F.count(number(F.col("value"))).alias("numbers"),
        F.count(any_date(F.col("value"))).alias("dates"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


class TradeDateSummary:
    """Incremental counts of FIX messages and senders per trade date and leg security type.

    Distinct counts are not additive, so each load also stores per-sender counts. Keys affected by
    a load are re-aggregated from those counts, without rereading earlier messages.
    """

    _KEY = ["trade_date", "tag609"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        key_ddl = "trade_date date, tag609 string"
        metrics_ddl = "messages bigint, senders bigint, first_load int, last_load int"
        self._summary = KeyedTable(
            spark, f"{root}/summary", f"{key_ddl}, {metrics_ddl}", self._KEY
        )
        self._by_sender = FolderSink(
            f"{root}/by_sender", f"{key_ddl}, sender string, messages bigint"
        )

    def apply(self, envelopes: DataFrame, load_no: int) -> None:
        """Upsert the keys affected by one load. Apply loads in order; repeats are skipped."""
        if self._summary.has(load_no):
            return
        sender_counts = (
            extract_fix_columns(
                envelopes, ["trade_date", "leg_security_type", "sender"]
            )
            .filter(F.isnotnull("trade_date"))
            .groupBy("trade_date", F.col("leg_security_type").alias("tag609"), "sender")
            .agg(F.count("*").alias("messages"))
        )
        self._by_sender.write(sender_counts, F.lit(load_no))

        all_counts = self._by_sender.read(envelopes.sparkSession)
        load_col = F.col(LOAD_COLUMN).cast("int")
        affected_keys = (
            all_counts.filter(load_col == load_no).select(*self._KEY).distinct()
        )
        updates = (
            skew_safe_join(
                all_counts.filter(load_col <= load_no),
                affected_keys,
                self._KEY,
                "left_semi",
            )
            .groupBy(*self._KEY)
            .agg(
                F.sum("messages").alias("messages"),
                F.expr("count(DISTINCT nullif(sender, '')) AS senders"),
                F.min(load_col).alias("first_load"),
                F.max(load_col).alias("last_load"),
            )
        )
        self._summary.upsert(updates, load_no)

    def read(self) -> DataFrame:
        return self._summary.read()
