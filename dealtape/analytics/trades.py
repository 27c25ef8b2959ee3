"""Trade analytics: current state, version history, cash flows, exposure and relationships."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtape.functions import stv
from dealtape.functions.text import digest
from dealtape.functions.values import TOTAL_TYPE, any_date, number, total, whole_number
from dealtape.operators import ordered
from dealtape.operators.frames import (
    last_per_key,
    skew_safe_join,
    with_columns_evaluated_once,
)
from dealtape.operators.graphs import connected_components, aggregate_descendants
from dealtape.operators.pairs import find_pairs_within_interval
from dealtape.operators.trade_tables import (
    FIELDS,
    bookings,
    current_trades,
    is_open,
    open_bookings,
    trade_messages,
)
from dealtape.schemas import ARRIVAL_ORDER, STV, XML
from dealtape.storage import materialize


def trade_blotter(envelopes: DataFrame) -> DataFrame:
    """Return the current revision of each trade as typed columns, including cancelled trades."""
    fields = [
        "event_kind",
        "product",
        "portfolio",
        "party",
        "ccy",
        "notional",
        "executed_at",
    ]
    trades = current_trades(envelopes, fields)
    return trades.select("trade_id", "delivery_id", "content_type", "revision", *fields)


def settlement_ladder(envelopes: DataFrame) -> DataFrame:
    """Net the cash flows of open trades by currency and date, with a running balance."""
    legs = open_bookings(
        envelopes, ["leg_dates", "leg_ccys", "leg_amounts"]
    ).selectExpr(
        "inline(arrays_zip(leg_dates, leg_ccys, leg_amounts)) AS (date_text, ccy, amount_text)"
    )
    parsed = {
        "settle_date": any_date(F.col("date_text")),
        "amount": number(F.col("amount_text")),
    }
    amount = F.col("amount")
    netted = (
        with_columns_evaluated_once(legs, parsed)
        .filter("settle_date IS NOT NULL AND ccy != '' AND amount IS NOT NULL")
        .groupBy("ccy", "settle_date")
        .agg(
            F.count("*").alias("flows"),
            total(F.when(amount > 0, amount)).alias("inflow"),
            total(F.when(amount < 0, -amount)).alias("outflow"),
            total(amount).alias("net"),
        )
    )
    # Aggregation leaves one row per currency and date, so the window partitions stay small.
    ccy_window = Window.partitionBy("ccy").orderBy("settle_date")
    return netted.withColumn(
        "cumulative_net", F.sum("net").over(ccy_window).cast(TOTAL_TYPE)
    )


def counterparty_exposure(envelopes: DataFrame) -> DataFrame:
    """Sum the gross notional of open trades by currency, party and product, with subtotals."""
    trades = (
        open_bookings(envelopes, ["ccy", "party", "product", "notional", "cleared"])
        .filter("ccy IS NOT NULL AND notional IS NOT NULL")
        .fillna("", ["party", "product", "cleared"])
    )
    gross = F.abs("notional")
    grouping_sets = [("ccy", "party", "product"), ("ccy", "party"), ("ccy",)]
    totals = trades.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("trades"),
        total(gross).alias("gross_notional"),
        total(F.when(F.col("cleared") != "true", gross)).alias("uncleared_notional"),
    )
    level = (
        F.when(F.isnull("party"), "ccy")
        .when(F.isnull("product"), "party")
        .otherwise("product")
    )
    return totals.select(level.alias("level"), "*")


def trade_version_history(envelopes: DataFrame) -> DataFrame:
    """Return each trade's versions with their validity intervals (SCD Type 2).

    Consecutive messages with identical content count as one version.
    """
    content = F.struct(
        digest("payload").alias("digest"), "effective_date", "termination_date"
    )
    messages = trade_messages(envelopes, STV, XML).select(
        "trade_id", *ARRIVAL_ORDER, content.alias("content")
    )
    message_measures = {
        "before": ordered.previous_row("content"),
        "message_no": ordered.row_number(),
        "messages": ordered.group_size(),
    }
    versions = (
        ordered.with_window_measures(
            messages, ["trade_id"], ARRIVAL_ORDER, message_measures
        )
        .filter("content IS DISTINCT FROM before.content")
        .drop("content", "before")
    )
    version_measures = {
        "version": ordered.row_number(),
        "next": ordered.next_row("ingest_ts", "message_no"),
    }
    return ordered.with_window_measures(
        versions, ["trade_id"], ["message_no"], version_measures
    ).selectExpr(
        "trade_id",
        "version",
        "delivery_id",
        "ingest_ts AS valid_from",
        "next.ingest_ts AS valid_to",
        "next IS NULL AS is_current",
        "coalesce(next.message_no, messages + 1) - message_no AS deliveries",
    )


def trade_amendment_changes(envelopes: DataFrame) -> DataFrame:
    """Return the properties that differ between consecutive revisions of each STV trade."""
    parsed = with_columns_evaluated_once(
        trade_messages(envelopes, STV), {"properties": stv.property_map("payload")}
    )
    revision = whole_number(F.col("properties")[FIELDS["revision"]]).alias(
        "to_revision"
    )
    messages = parsed.select("trade_id", revision, *ARRIVAL_ORDER, "properties")
    revisions = last_per_key(
        messages.filter(F.isnotnull("to_revision")),
        ["trade_id", "to_revision"],
        ARRIVAL_ORDER,
    ).drop(*ARRIVAL_ORDER)
    measures = {"before": ordered.previous_row("to_revision", "properties")}
    with_previous = ordered.with_window_measures(
        revisions, ["trade_id"], ["to_revision"], measures
    )

    value_pairs = F.map_zip_with(
        "before.properties",
        "properties",
        lambda _name, old, new: F.struct(
            old.alias("old_value"), new.alias("new_value")
        ),
    )
    change_type = (
        F.when(F.isnull("old_value"), "added")
        .when(F.isnull("new_value"), "removed")
        .otherwise("changed")
    )
    return (
        with_previous.filter(F.isnotnull("before"))
        .select(
            "trade_id",
            F.col("before.to_revision").alias("from_revision"),
            "to_revision",
            F.explode(value_pairs).alias("name", "values"),
        )
        .select("trade_id", "from_revision", "to_revision", "name", "values.*")
        .filter(
            f"name != '{FIELDS['revision']}' AND old_value IS DISTINCT FROM new_value"
        )
        .withColumn("change", change_type)
    )


def live_trades_by_day(
    envelopes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the live, starting and ending trades per day and content type.

    Each trade emits a start event and an end event instead of being exploded into one row per day.
    Events before the date range are clamped to the day before `first_day`.
    """
    messages = trade_messages(envelopes, STV, XML).select(
        "trade_id", *ARRIVAL_ORDER, "content_type", "effective_date", "termination_date"
    )
    dates = {
        "starts": any_date(F.col("effective_date")),
        "ends": any_date(F.col("termination_date")),
    }
    first_sql = f"DATE '{first_day}'"
    last_sql = f"DATE '{last_day}'"
    events = (
        with_columns_evaluated_once(
            last_per_key(messages, ["trade_id"], ARRIVAL_ORDER), dates
        )
        .filter(
            "starts <= ends OR (starts IS NOT NULL AND coalesce(termination_date, '') = '')"
        )
        .selectExpr(
            "content_type",
            "stack(2, starts, 1, 0, ends, 0, 1) AS (day, starting, ending)",
        )
        .filter(f"day <= {last_sql}")
        .withColumn("day", F.expr(f"greatest(day, {first_sql} - 1)"))
    )
    days = envelopes.sparkSession.sql(
        f"SELECT explode(sequence({first_sql}, {last_sql})) AS day"
    )
    date_spine = days.selectExpr(
        "day",
        "explode(array('RAW', 'XML')) AS content_type",
        "0 AS starting",
        "0 AS ending",
    )
    daily_counts = (
        events.unionByName(date_spine)
        .groupBy("day", "content_type")
        .agg(F.sum("starting").alias("starting"), F.sum("ending").alias("ending"))
    )
    running_window = Window.partitionBy("content_type").orderBy("day")
    live_at_day_end = F.expr("sum(starting - ending)").over(running_window)
    return (
        daily_counts.withColumn("live", live_at_day_end + F.col("ending"))
        .filter(f"day >= {first_sql}")
        .select("day", "content_type", "live", "starting", "ending")
    )


def double_bookings(envelopes: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Find pairs of open trades with the same terms executed within `within_seconds`."""
    match_keys = ["party", "product", "ccy", "notional"]
    fields = [*match_keys, "executed_at"]
    trades = open_bookings(envelopes, fields).select("trade_id", *fields).dropna()
    pairs = find_pairs_within_interval(
        trades, "trade_id", match_keys, "executed_at", within_seconds
    )
    return pairs.withColumnsRenamed({"a": "trade_a", "b": "trade_b"})


def trade_lineage_rollup(envelopes: DataFrame) -> DataFrame:
    """Count each STV trade's descendants and the generations they span."""
    trades = bookings(envelopes, ["parent_ref", "event_kind"]).select(
        F.col("trade_id").alias("node"),
        F.col("parent_ref").alias("parent"),
        is_open().cast("int").alias("weight"),
    )
    trades = materialize(trades, "lineage")
    with_known_parent = trades.join(
        trades.selectExpr("node AS parent"), "parent", "left_semi"
    )
    return (
        aggregate_descendants(trades)
        .join(with_known_parent.select("node", "parent"), "node", "left")
        .selectExpr(
            "node AS trade_id",
            "parent AS parent_id",
            "descendants",
            "weight AS open_descendants",
            "int(height) AS generations",
        )
    )


def linked_trade_groups(envelopes: DataFrame) -> DataFrame:
    """Group STV trades that share collateral, using the minimum trade id as the group id."""
    trades = bookings(envelopes, ["linked_refs"]).selectExpr(
        "trade_id AS node", "linked_refs"
    )
    trades = materialize(trades, "links")
    edges = trades.selectExpr("node AS a", "explode(linked_refs) AS b").filter(
        "b != ''"
    )
    members = connected_components(trades, edges)
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    with_group_id = skew_safe_join(members, groups, ["label"])
    return with_group_id.selectExpr("node AS trade_id", "group_id", "group_size")
