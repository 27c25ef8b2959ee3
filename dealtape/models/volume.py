"""Hourly message volume forecasts for each feed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.functions.times import (
    HOUR,
    start_of_day,
    interval_seconds,
    seconds_between,
)
from dealtape.storage import materialize

# Prior weight in messages: a feed's own history for an hour of the day and the global seasonal
# pattern are weighted equally when that pattern predicts this many messages for the feed.
_SEASONAL_PRIOR_WEIGHT = 200

_SATURDAY = 5


def forecast_feed_volume(
    messages: DataFrame, train_from: date, train_before: date, hours: int = 168
) -> DataFrame:
    """Return each feed's hourly `forecast` and `actual` counts, starting at `train_before`.

    Hours are bucketed by hour of day and weekday or weekend. The baseline forecast is the feed's
    overall share of traffic applied to the bucket's global volume. It is adjusted towards the
    feed's own history for that bucket, which gains weight as more data is available.
    """
    forecast_start = start_of_day(train_before)
    ingest_ts = F.col("ingest_ts")
    training_hours = (train_before - train_from).days * 24
    hour_offset = (
        F.floor(seconds_between(start_of_day(train_from), ingest_ts) / HOUR)
        - training_hours
    )
    calendar_cols = {
        "hour_start": forecast_start + interval_seconds(HOUR) * F.col("hour_no")
    }
    bucket_cols = {
        "weekend": F.weekday(F.col("hour_start").cast("date")) >= _SATURDAY,
        "clock_hour": F.hour("hour_start"),
    }
    hourly_counts = (
        messages.filter(ingest_ts >= start_of_day(train_from))
        .filter(ingest_ts < forecast_start + interval_seconds(hours * HOUR))
        .groupBy("feed", hour_offset.alias("hour_no"))
        .agg(F.count("*").alias("actual"))
    )
    hourly_counts = materialize(hourly_counts, "hourly-counts")
    history_df = (
        hourly_counts.filter("hour_no < 0")
        .withColumns(calendar_cols)
        .withColumns(bucket_cols)
    )

    feed_totals = history_df.groupBy("feed", *bucket_cols).agg(
        F.sum("actual").alias("own")
    )
    # Two day types with 24 hours each: small enough to broadcast at any scale.
    global_totals = history_df.groupBy(*bucket_cols).agg(
        F.sum("actual").alias("of_all")
    )
    feed_share = (F.sum("actual") / history_df.agg(F.sum("actual")).scalar()).alias(
        "share"
    )
    horizon_df = (
        history_df.groupBy("feed")
        .agg(feed_share)
        .withColumn("hour_no", F.expr(f"explode(sequence(0L, {hours - 1:d}))"))
        .withColumns(calendar_cols)
        .withColumns(bucket_cols)
        .join(F.broadcast(global_totals), list(bucket_cols), "left")
        .join(feed_totals, ["feed", *bucket_cols], "left")
        .join(hourly_counts, ["feed", "hour_no"], "left")
        .fillna(0, ["own", "of_all", "actual"])
    )
    training_days = [
        train_from + timedelta(n) for n in range((train_before - train_from).days)
    ]
    num_weekend_days = sum(day.weekday() >= _SATURDAY for day in training_days)
    day_count_sql = f"greatest(if(weekend, {num_weekend_days}, {len(training_days) - num_weekend_days}), 1)"
    correction_sql = f"(own + {_SEASONAL_PRIOR_WEIGHT}) / (share * of_all + {_SEASONAL_PRIOR_WEIGHT})"
    return horizon_df.selectExpr(
        "feed",
        "hour_start",
        "actual",
        f"share * of_all * {correction_sql} / {day_count_sql} AS forecast",
    )
