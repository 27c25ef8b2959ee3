"""Jobs for feed reconciliation, data quality reporting and content profiling."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.analytics import feeds, sketches, traffic
from dealtape.functions.times import start_of_day
from dealtape.sources.tables import (
    read_queue_envelopes,
    read_table,
    read_topic_envelopes,
)
from dealtape.storage import new_temp_path, write_table

LOAD_BOUNDARIES = (date(2024, 2, 28), date(2024, 3, 7))


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all deliveries by feed, day, format and outcome."""
    return feeds.feed_quality_daily(read_queue_envelopes(spark, data_dir))


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, distinguishing resends from different messages that share an id."""
    return feeds.repeated_id_report(read_queue_envelopes(spark, data_dir))


def reconcile_transports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile queue messages against topic messages by id."""
    queue_df = read_queue_envelopes(spark, data_dir)
    topic_df = read_topic_envelopes(spark, data_dir)
    return feeds.reconcile_transports(queue_df, topic_df)


def source_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report received, rejected and out-of-order message counts for each source file."""
    return feeds.source_file_manifest(read_queue_envelopes(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intraday gaps of over 30 minutes in each feed, and the backlog after each gap."""
    return feeds.feed_outages(read_table(spark, data_dir, "queue_messages"))


def fix_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tags of each FIX message type to identify further candidates for indexing."""
    return traffic.fix_tag_profile(read_queue_envelopes(spark, data_dir))


def stv_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys that each booking system sends, and when they appeared or disappeared."""
    return traffic.stv_key_profile(read_queue_envelopes(spark, data_dir))


def refresh_trade_date_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Build the trade date summary table in incremental loads, split by ingest time at `boundaries`.

    Loads already applied to `output` are skipped.
    """
    summary = traffic.TradeDateSummary(
        spark, output or new_temp_path(spark, "trade-dates")
    )
    envelopes = read_queue_envelopes(spark, data_dir)
    for load_no, (start, end) in enumerate(
        pairwise([None, *boundaries, None]), start=1
    ):
        load_df = envelopes
        if start:
            load_df = load_df.filter(F.col("ingest_ts") >= start_of_day(start))
        if end:
            load_df = load_df.filter(F.col("ingest_ts") < start_of_day(end))
        summary.apply(load_df, load_no)
    return summary.read()


def approx_distinct_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write id sketches per feed and day, then estimate daily, weekly and total distinct counts."""
    daily_sketches = sketches.daily_id_sketches(
        read_table(spark, data_dir, "queue_messages")
    )
    stored_sketches = write_table(
        daily_sketches, output or new_temp_path(spark, "id-sketches")
    )
    return sketches.distinct_ids_by_period(stored_sketches)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of FIX messages per feed and day."""
    return sketches.latency_quantiles(read_queue_envelopes(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tag-value pairs that occur in at least 1% of FIX messages."""
    return sketches.frequent_values(read_queue_envelopes(spark, data_dir))
