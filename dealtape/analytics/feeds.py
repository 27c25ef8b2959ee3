"""Feed delivery reports: data quality, duplicates, reconciliation and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtape.functions.text import digest
from dealtape.functions.times import (
    MINUTE,
    micros_between,
    interval_seconds,
    seconds_between,
    time_bucket_index,
)
from dealtape.operators import ordered
from dealtape.operators.frames import union_all
from dealtape.operators.normalize import accepted, validate
from dealtape.storage import materialize


def feed_quality_daily(envelopes: DataFrame) -> DataFrame:
    """Count deliveries by feed, day, format and outcome, with shares of each feed's daily total."""
    counts = (
        validate(envelopes)
        .groupBy(
            "feed",
            F.expr("date(ingest_ts) AS day"),
            F.expr("coalesce(payload_format, 'unknown') AS payload_format"),
            F.expr("coalesce(reason, 'accepted') AS outcome"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if("compressed").alias("compressed"),
            F.expr("count_if(guid IS NULL OR guid = '') AS missing_ids"),
            F.expr("coalesce(sum(length(raw_message)), 0) AS stored_bytes"),
        )
    )
    daily_total = F.sum("messages").over(Window.partitionBy("feed", "day"))
    return counts.withColumn("share", F.col("messages") / daily_total)


def repeated_id_report(envelopes: DataFrame) -> DataFrame:
    """Classify duplicate accepted ids: `resent` (same payload), `changed` (all differ), `mixed`."""
    messages = accepted(envelopes.filter(F.isnotnull("guid"))).select(
        "stream", "id", "feed", "ingest_ts", digest("payload").alias("digest")
    )
    kind_expr = "CASE payloads WHEN 1 THEN 'resent' WHEN deliveries THEN 'changed' ELSE 'mixed' END"
    return (
        messages.groupBy("stream", "id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("digest").alias("payloads"),
            F.count_distinct("feed").alias("feeds"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .filter("deliveries > 1")
        .withColumn("kind", F.expr(kind_expr))
    )


def reconcile_transports(queue: DataFrame, topic: DataFrame) -> DataFrame:
    """Compare queue and topic payloads per stream and id, and report the topic's lag."""

    def prepare_messages(envelopes: DataFrame) -> DataFrame:
        return accepted(envelopes.filter("guid != ''")).withColumn(
            "digest", digest("payload")
        )

    message_keys = ("stream", "id", "digest")
    combined = union_all(
        prepare_messages(queue).selectExpr(*message_keys, "ingest_ts AS queue_ts"),
        prepare_messages(topic).selectExpr(
            *message_keys, "ingest_ts AS topic_ts", "shard", "delivery_id"
        ),
    )
    min_timestamps = [F.min(name).alias(name) for name in ("queue_ts", "topic_ts")]
    per_id = (
        combined.groupBy(*message_keys)
        .agg(
            F.count("queue_ts").alias("queue_count"),
            F.count_distinct("shard", "delivery_id").alias("topic_count"),
            *min_timestamps,
        )
        .groupBy("stream", "id")
        .agg(
            F.expr("every(queue_count > 0 AND topic_count > 0) AS all_on_both"),
            F.sum("queue_count").alias("queue_count"),
            F.sum("topic_count").alias("topic_count"),
            *min_timestamps,
        )
    )
    status = (
        F.when(F.col("topic_count") == 0, "queue_only")
        .when(F.col("queue_count") == 0, "topic_only")
        .when(F.col("all_on_both"), "same")
        .otherwise("different")
    )
    lag = micros_between(F.col("queue_ts"), F.col("topic_ts"))
    reconciled = per_id.withColumns({"status": status, "lag_micros": lag})
    return reconciled.select(
        "stream", "id", "queue_count", "topic_count", "status", "lag_micros"
    )


def source_file_manifest(envelopes: DataFrame) -> DataFrame:
    """Summarize each source file. A row is out of order if a prior row has a later `ingest_ts`."""
    deliveries = validate(envelopes).selectExpr(
        "filename", "delivery_id", "ingest_ts", "guid", "reason IS NOT NULL AS rejected"
    )
    measures = {"latest_before": ordered.max_before("ingest_ts")}
    return (
        ordered.with_window_measures(
            deliveries, ["filename"], ["delivery_id"], measures
        )
        .groupBy("filename")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("rejected").alias("rejected"),
            F.count_distinct("guid").alias("distinct_ids"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
            F.expr("count_if(ingest_ts < latest_before) AS out_of_order"),
        )
    )


def feed_outages(
    messages: DataFrame,
    gap_threshold_seconds: int = 30 * MINUTE,
    backlog_seconds: int = MINUTE,
) -> DataFrame:
    """Detect intraday outages per feed and count the backlog that arrived right after each.

    A gap longer than the threshold cannot fit inside a time bucket of that width, so comparing the
    first and last arrivals of the buckets finds every outage without sorting individual messages.
    """
    ingest_ts = F.col("ingest_ts")
    bucket = time_bucket_index(ingest_ts, gap_threshold_seconds).alias("slot")
    bucket_bounds = messages.groupBy(
        "feed", ingest_ts.cast("date").alias("day"), bucket
    ).agg(
        F.min(ingest_ts).alias("silent_until"), F.max(ingest_ts).alias("last_arrival")
    )
    daily_window = Window.partitionBy("feed", "day").orderBy("slot")
    start = F.col("silent_from")
    end = F.col("silent_until")
    outages = (
        bucket_bounds.withColumn(
            "silent_from", F.lag("last_arrival").over(daily_window)
        )
        .filter(end > start + interval_seconds(gap_threshold_seconds))
        .select("feed", start, end)
    )

    first_bucket = time_bucket_index(end, backlog_seconds)
    backlog_buckets = F.explode(F.array(first_bucket, first_bucket + 1))
    bucketed_outages = materialize(
        outages.withColumn("slot", backlog_buckets), "outages"
    )
    arrivals = messages.select(
        "feed", ingest_ts, time_bucket_index(ingest_ts, backlog_seconds).alias("slot")
    )
    return (
        arrivals.join(bucketed_outages, ["feed", "slot"])
        .filter(
            (ingest_ts >= end) & (ingest_ts < end + interval_seconds(backlog_seconds))
        )
        .groupBy(
            "feed", start, end, seconds_between(start, end).alias("silent_seconds")
        )
        .agg(F.count("*").alias("backlog"))
    )
