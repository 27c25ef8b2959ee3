"""Jobs that train models on historical traffic and score or forecast later traffic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealtape.models import formats, outcomes, senders, volume
from dealtape.sources.envelopes import as_envelopes
from dealtape.sources.tables import read_queue_envelopes, read_table

TRAIN_FROM = date(2024, 2, 19)
TRAIN_BEFORE = date(2024, 3, 11)


def detect_mistyped_payloads(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Flag messages that would be misrouted because their content and declared type differ."""
    return formats.detect_mistyped_payloads(
        read_queue_envelopes(spark, data_dir), train_before
    )


def predict_order_fill(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the fill probability of each new order."""
    return outcomes.predict_order_fill(
        read_queue_envelopes(spark, data_dir), train_before
    )


def predict_trade_review(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that each new or unlabelled STV booking needs manual review."""
    return outcomes.predict_trade_review(
        read_queue_envelopes(spark, data_dir), train_before
    )


def cluster_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster FIX senders by their message type distribution."""
    return senders.cluster_senders(read_queue_envelopes(spark, data_dir))


def score_unusual_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's FIX messages by anomaly score relative to their sender's baseline."""
    scored = senders.score_unusual_messages(read_queue_envelopes(spark, data_dir))
    return senders.rank_within_days(scored)


def score_watched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's messages from desks under surveillance by anomaly score."""
    watched_envelopes = as_envelopes(read_table(spark, data_dir, "watched_messages"))
    return senders.rank_within_days(senders.score_unusual_messages(watched_envelopes))


def forecast_feed_volume(
    spark: SparkSession,
    data_dir: str,
    train_from: date = TRAIN_FROM,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Forecast each feed's hourly volume for the week after the training period."""
    messages = read_table(spark, data_dir, "queue_messages")
    return volume.forecast_feed_volume(messages, train_from, train_before)
