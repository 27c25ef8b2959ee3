"""Order state, updated incrementally from streaming orders and execution reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.functions.times import interval_seconds, time_bucket_index
from dealtape.functions.values import AMOUNT_TYPE, total
from dealtape.operators.fix_tables import (
    EXECUTION_REPORT,
    ORDER,
    SEND_ORDERING,
    extract_fix_columns,
)
from dealtape.operators.frames import last_per_key, skew_safe_join
from dealtape.options import Pace
from dealtape.sinks.base import FolderSink
from dealtape.sinks.keyed import KeyedTable
from dealtape.storage import stored
from dealtape.streaming.ingest import batch_load_id
from dealtape.streaming.runner import MaterializedView, start_stream

# Statuses (tag 39) of an order that can still be filled: new and partially filled.
WORKING_STATUSES = ("0", "1")

_JOIN_KEY = ["request_id", "sender", "slot"]
_JOIN_KEY_SCHEMA = "request_id string, sender string, slot bigint"


def start_open_orders(
    envelopes: DataFrame, root: str, pace: Pace = Pace()
) -> MaterializedView:
    """Maintain a table of working orders, aggregated by symbol and side on read.

    An order's state is its latest execution report in send order. Closed orders stay in the
    state store so that an older, late-arriving report can't reopen them.
    """
    detail_columns = ["status", "symbol", "side", "open_quantity"]
    fields = ["order_id", "resend_flag", "sent_at", "sequence_no", *detail_columns]
    reports = (
        extract_fix_columns(envelopes, fields, [EXECUTION_REPORT])
        .filter("order_id != '' AND resend_flag != 'Y'")
        .select("order_id", *SEND_ORDERING, *detail_columns)
    )
    order_states = last_per_key(reports, ["order_id"], SEND_ORDERING).withColumn(
        "removed", ~F.col("status").isin(*WORKING_STATUSES)
    )
    schema = f"order_id string, symbol string, side string, open_quantity {AMOUNT_TYPE}"
    table = KeyedTable(
        envelopes.sparkSession, f"{root}/working_orders", schema, ["order_id"]
    )

    def read_totals() -> DataFrame:
        return (
            table.read()
            .groupBy("symbol", "side")
            .agg(
                F.count("*").alias("orders"),
                total("open_quantity").alias("open_quantity"),
            )
        )

    return MaterializedView(
        start_stream(order_states, table.upsert, root, "working_orders", pace),
        read_totals,
    )


def _build_slot_events(messages: DataFrame, within_seconds: int) -> DataFrame:
    """Explode messages into events keyed by request, client and time bucket (`slot`).

    Buckets are `within_seconds` long. A report covers orders in all of its own bucket, the start
    of the next and the end of the previous, so any number of reports reduces to two bounds per
    bucket. An order emits one bucket-level row and one order-level row with its `delivery_id`.
    """
    is_order = F.col("msg_type") == ORDER
    offset = F.col("step")
    sent_at = F.col("sent_at")
    offsets = F.when(is_order, F.expr("array(0, NULL)")).otherwise(
        F.expr("array(-1, 0, 1)")
    )
    return messages.withColumn("step", F.explode(offsets)).select(
        "request_id",
        F.when(is_order, F.col("sender")).otherwise(F.col("target")).alias("sender"),
        (
            time_bucket_index(sent_at, within_seconds) + F.coalesce(offset, F.lit(0))
        ).alias("slot"),
        *(
            F.when(offset.isNull(), F.col(name)).alias(name)
            for name in ("delivery_id", "symbol")
        ),
        F.when(is_order, sent_at).alias("sent_at"),
        F.when(
            ~is_order & (offset >= 0), sent_at + interval_seconds(within_seconds)
        ).alias("answered_until"),
        F.when(
            ~is_order & (offset < 0), sent_at - interval_seconds(within_seconds)
        ).alias("answered_from"),
    )


def _filter_unanswered_orders(orders: DataFrame, buckets: DataFrame) -> DataFrame:
    bounds = buckets.select(*_JOIN_KEY, "answered_until", "answered_from")
    is_unanswered = (
        "(sent_at <= answered_until OR sent_at >= answered_from) IS NOT TRUE"
    )
    return skew_safe_join(orders, bounds, _JOIN_KEY, "inner").filter(is_unanswered)


def unanswered_orders(
    envelopes: DataFrame, root: str, pace: Pace = Pace(), within_seconds: int = 5
) -> MaterializedView:
    """Track orders with no execution report sent within `within_seconds` before or after them.

    A stream-stream join would require a watermark and drop late reports. Instead, the state store
    holds each time bucket's answered bounds, so a batch reads only the buckets it affects.
    Each batch appends its currently unanswered orders and upserts the buckets with such orders.
    Reading the view joins the two tables to exclude orders that have since been answered.
    """
    spark = envelopes.sparkSession
    order_columns = ["delivery_id", *_JOIN_KEY, "symbol", "sent_at"]
    flagged_sink = FolderSink(
        f"{root}/flagged_orders",
        f"delivery_id bigint, {_JOIN_KEY_SCHEMA}, symbol string, sent_at timestamp_ntz",
    )
    open_buckets = KeyedTable(
        spark,
        f"{root}/open_slots",
        f"{_JOIN_KEY_SCHEMA}, answered_until timestamp_ntz, answered_from timestamp_ntz",
        _JOIN_KEY,
    )
    fields = ["request_id", "sender", "target", "symbol", "resend_flag", "sent_at"]
    messages = (
        extract_fix_columns(envelopes, fields, [ORDER, EXECUTION_REPORT])
        .filter("request_id != '' AND sent_at IS NOT NULL")
        .filter(f"msg_type != '{ORDER}' OR resend_flag != 'Y'")
    )
    updates = (
        _build_slot_events(messages, within_seconds)
        .groupBy(*_JOIN_KEY, "delivery_id", "symbol")
        .agg(
            F.min("sent_at").alias("sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.max("answered_until").alias("answered_until"),
            F.min("answered_from").alias("answered_from"),
        )
        .filter(F.isnotnull("sent_at"))
        .withColumn(
            "removed",
            F.expr("last_sent_at <= answered_until OR sent_at >= answered_from"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize: a cache isn't hit on both sides of a self-join, so state would update twice.
        with stored(batch, "slots") as batch_updates:
            buckets = batch_updates.filter(F.isnull("delivery_id"))
            open_buckets.upsert(buckets, batch_id)
            orders = batch_updates.filter(F.isnotnull("delivery_id")).select(
                order_columns
            )
            flagged_sink.write(
                _filter_unanswered_orders(orders, buckets),
                batch_load_id("flagged", batch_id),
            )

    def read_unanswered() -> DataFrame:
        unanswered = _filter_unanswered_orders(
            flagged_sink.read(spark), open_buckets.read()
        )
        return unanswered.select(order_columns).drop("slot")

    return MaterializedView(
        start_stream(updates, write_batch, root, "unanswered_orders", pace),
        read_unanswered,
    )
