"""Streaming jobs that update a result incrementally.

Each job processes the available input, stops, and returns its result. If `pace` sets a trigger
interval, it runs until stopped instead. Rerunning with the same `output` processes only the files
that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from dealtape.options import Pace
from dealtape.sources.envelopes import as_envelopes, decode_delimited_envelope
from dealtape.sources.streams import read_queue, read_topic
from dealtape.sources.tables import read_table, table_path
from dealtape.storage import new_temp_path
from dealtape.streaming import monitors, orders, resends, sessions, trades


def _read_queue_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return as_envelopes(read_queue(spark, table_path(data_dir, "queue_messages"), pace))


def stream_ingest_rates(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Monitor message count, bytes and messages per second for each feed and minute."""
    root = output or new_temp_path(spark, "rates")
    return monitors.ingest_rates(
        _read_queue_stream(spark, data_dir, pace), root, pace
    ).finish()


def stream_reject_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Alert when a feed's reject rate reaches 10% over a one-hour sliding window."""
    root = output or new_temp_path(spark, "alerts")
    return monitors.reject_rate_alerts(
        _read_queue_stream(spark, data_dir, pace), root, pace
    ).finish()


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Alert users to every incoming message that matches one of their saved searches."""
    envelopes = _read_queue_stream(spark, data_dir, pace)
    conditions = read_table(spark, data_dir, "saved_searches")
    root = output or new_temp_path(spark, "alerts")
    alerts = monitors.start_search_alerts(envelopes, conditions, root, pace).finish()
    return alerts.select("search_id", "delivery_id", "id", "ingest_ts")


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate topic messages across consumer replays and sender resends."""
    records = read_topic(spark, table_path(data_dir, "topic_records"), pace)
    root = output or new_temp_path(spark, "resends")
    deduped = resends.deduplicate_resends(
        decode_delimited_envelope(records), root, pace
    ).finish()
    return deduped.selectExpr(*resends.DEDUP_KEY, "shard", "delivery_id AS seq")


def stream_upsert_latest_trades(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest record per trade id by upserting each micro-batch."""
    root = output or new_temp_path(spark, "trades")
    return trades.upsert_latest_trades(
        _read_queue_stream(spark, data_dir, pace), root, pace
    ).finish()


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Sessionize each FIX sender's messages by sending time."""
    root = output or new_temp_path(spark, "sessions")
    return sessions.sender_sessions(
        _read_queue_stream(spark, data_dir, pace), root, pace
    ).finish()


def stream_unanswered_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Flag orders that received no execution report within five seconds."""
    root = output or new_temp_path(spark, "orders")
    return orders.unanswered_orders(
        _read_queue_stream(spark, data_dir, pace), root, pace
    ).finish()


def stream_open_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track the working quantity per instrument and side as orders open, fill and close."""
    root = output or new_temp_path(spark, "orders")
    return orders.start_open_orders(
        _read_queue_stream(spark, data_dir, pace), root, pace
    ).finish()
