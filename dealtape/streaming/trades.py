"""Streaming upserts of the latest record for each trade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.operators.trade_tables import trade_messages
from dealtape.options import Pace
from dealtape.schemas import ARRIVAL_ORDER, STV, XML
from dealtape.sinks.base import string_schema
from dealtape.sinks.keyed import KeyedTable
from dealtape.streaming.runner import MaterializedView, start_stream

_DETAIL_COLUMNS = ("source_id", "content_type", "effective_date", "termination_date")
_TRADE_SCHEMA = (
    "trade_id string, delivery_id bigint, ingest_ts timestamp_ntz, "
    f"{string_schema(*_DETAIL_COLUMNS)}, deliveries bigint"
)


def upsert_latest_trades(
    envelopes: DataFrame, root: str, pace: Pace = Pace()
) -> MaterializedView:
    """Upsert each batch into a table holding the latest STV or XML record per trade ID.

    Each trade's latest record is looked up in the state store, so a batch never reads the table.
    Updated trades are written under the batch ID, which makes replays idempotent.
    """
    table = KeyedTable(
        envelopes.sparkSession, f"{root}/latest_trades", _TRADE_SCHEMA, ["trade_id"]
    )
    latest_trades = (
        trade_messages(envelopes, STV, XML)
        .withColumn("source_id", F.col("filename"))
        .groupBy("trade_id")
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, *_DETAIL_COLUMNS)).alias("latest"),
            F.count("*").alias("deliveries"),
        )
        .select("trade_id", "latest.*", "deliveries")
    )
    return MaterializedView(
        start_stream(latest_trades, table.upsert, root, "latest_trades", pace),
        table.read,
    )
