"""FIX sender profiling: sender clustering and per-message anomaly scoring."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.operators import ordered
from dealtape.operators.fix_tables import (
    CANCEL,
    EXECUTION_REPORT,
    ORDER,
    QUOTE,
    QUOTE_ANSWER,
    QUOTE_REQUEST,
    REPLACE,
    extract_fix_columns,
)
from dealtape.operators.frames import skew_safe_join
from dealtape.storage import materialize

PROFILED_TYPES = (
    ORDER,
    REPLACE,
    CANCEL,
    QUOTE_REQUEST,
    QUOTE_ANSWER,
    QUOTE,
    EXECUTION_REPORT,
)

# Lower bounds on the standard deviation of log sizes and log prices, and the minimum number
# of other messages required to score a size or price.
_MIN_SIZE_STDDEV = 0.5
_MIN_PRICE_STDDEV = 0.01
_MIN_HISTORY_COUNT = 3


def cluster_senders(
    envelopes: DataFrame, clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster senders with k-means on their share of each profiled type and of all other types."""
    share_exprs = [f"avg(int(msg_type = '{msg_type}'))" for msg_type in PROFILED_TYPES]
    share_exprs.append(f"avg(int(msg_type NOT IN {PROFILED_TYPES}))")
    profiles = (
        extract_fix_columns(envelopes, ["sender"])
        .filter("sender != ''")
        .groupBy("sender")
        .agg(
            F.count("*").alias("messages"),
            F.array(*map(F.expr, share_exprs)).alias("profile"),
        )
    )
    features_df = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    # KMeans fails if it initializes fewer than k centroids. Each init step finds a new one.
    k = features_df.select("profile").distinct().limit(clusters).count()
    if k < 2:
        clustered_df = features_df.withColumn("cluster", F.lit(0))
    else:
        kmeans = KMeans(
            k=k, initSteps=k + 1, seed=seed, maxIter=100, predictionCol="cluster"
        )
        clustered_df = kmeans.fit(features_df).transform(features_df)
    centroid = F.array(*(F.expr(f"avg(profile[{i}])") for i in range(len(share_exprs))))
    # One row per cluster: small enough to broadcast at any scale.
    centroids = clustered_df.groupBy("cluster").agg(centroid.alias("mean"))
    squared_distance_sql = " + ".join(
        f"pow(profile[{i}] - mean[{i}], 2)" for i in range(len(share_exprs))
    )
    return clustered_df.join(F.broadcast(centroids), "cluster").selectExpr(
        "sender", "messages", "cluster", f"sqrt({squared_distance_sql}) AS distance"
    )


def _moment_aggregates(col_name: str) -> list[Column]:
    return [
        F.count(col_name).alias(f"{col_name}_count"),
        F.sum(col_name).alias(f"{col_name}_sum"),
        F.expr(f"sum({col_name} * {col_name}) AS {col_name}_squares"),
    ]


def _deviation_score(col_name: str, min_stddev: float) -> Column:
    """Return ln(1 + z^2), where z is the leave-one-out z-score based on `_moment_aggregates`."""
    value = F.col(col_name)
    other_count = F.col(f"{col_name}_count") - 1
    mean = (F.col(f"{col_name}_sum") - value) / other_count
    variance = (
        F.col(f"{col_name}_squares") - value * value
    ) / other_count - mean * mean
    z_squared = F.pow(value - mean, 2) / F.greatest(variance, F.lit(min_stddev**2))
    return F.coalesce(
        F.when(other_count >= _MIN_HISTORY_COUNT, F.log1p(z_squared)), F.lit(0.0)
    )


def _rarity_score(col_name: str) -> Column:
    """Return the log ratio of the sender's typical frequency to this value's, floored at 0."""
    return F.expr(f"greatest(ln(try_divide({col_name}_typical, {col_name}_uses)), 0D)")


def _typical_frequency(col_name: str) -> Column:
    return F.expr(
        f"try_divide(sum(pow({col_name}_uses, 2)), sum({col_name}_uses)) AS {col_name}_typical"
    )


def _build_symbol_profiles(messages: DataFrame) -> DataFrame:
    """Aggregate message counts and price moments by sender and symbol.

    Each row also includes the sender's typical symbol frequency and overall size moments.
    """
    by_symbol = messages.groupBy("sender", "symbol").agg(
        F.count("symbol").alias("symbol_uses"),
        *_moment_aggregates("price"),
        *_moment_aggregates("size"),
    )
    size_moments = ("size_count", "size_sum", "size_squares")
    by_sender = by_symbol.groupBy("sender").agg(
        _typical_frequency("symbol"),
        *(F.sum(name).alias(name) for name in size_moments),
    )
    return materialize(
        skew_safe_join(by_symbol.drop(*size_moments), by_sender, ["sender"]), "habits"
    )


def _build_hourly_profiles(messages: DataFrame) -> DataFrame:
    """Count messages by sender and hour of day, and add the sender's typical hourly frequency."""
    by_hour = messages.groupBy("sender", "hour").agg(F.count("*").alias("hour_uses"))
    by_sender = by_hour.groupBy("sender").agg(_typical_frequency("hour"))
    return materialize(skew_safe_join(by_hour, by_sender, ["sender"]), "habits")


def score_unusual_messages(envelopes: DataFrame) -> DataFrame:
    """Compute an anomaly score for each FIX message that has a sender, against that sender's profile.

    The score sums four log-scale components: instrument rarity, hour rarity, size deviation from
    the sender's mean, and price deviation from the sender's mean for that instrument.
    Missing components count as 0, so a logon is scored on its hour alone.
    """
    amount_fields = ["quantity", "fill_quantity", "limit_price", "fill_price", "bid"]
    messages = (
        extract_fix_columns(envelopes, ["sender", "symbol", "sent_at", *amount_fields])
        .filter("sender != ''")
        .selectExpr(
            "delivery_id",
            "date(ingest_ts) AS day",
            "sender",
            "msg_type",
            "nullif(symbol, '') AS symbol",
            "hour(coalesce(sent_at, ingest_ts)) AS hour",
            "ln(coalesce(quantity, fill_quantity)) AS size",
            "ln(coalesce(fill_price, limit_price, bid)) AS price",
        )
    )
    messages = materialize(messages, "sender-messages")
    enriched_df = skew_safe_join(
        messages, _build_symbol_profiles(messages), ["sender", "symbol"]
    )
    enriched_df = skew_safe_join(
        enriched_df, _build_hourly_profiles(messages), ["sender", "hour"]
    )

    components = {
        "instrument": _rarity_score("symbol"),
        "hour": _rarity_score("hour"),
        "size": _deviation_score("size", _MIN_SIZE_STDDEV),
        "price": _deviation_score("price", _MIN_PRICE_STDDEV),
    }
    score_cols = {f"{name}_score": score for name, score in components.items()}
    reasons_sql = ", ".join(
        f"named_struct('part', {name}_score, 'name', '{name}')" for name in components
    )
    return enriched_df.withColumns(score_cols).selectExpr(
        "delivery_id",
        "day",
        "sender",
        "msg_type",
        "symbol",
        *score_cols,
        f"{' + '.join(score_cols)} AS score",
        f"greatest({reasons_sql}).name AS main_reason",
    )


def rank_within_days(scored_df: DataFrame) -> DataFrame:
    """Add `place`, each message's daily rank by descending score, for surveillance review."""
    sortable_df = scored_df.withColumn("negated", -F.col("score"))
    measures = {"place": ordered.row_number()}
    return ordered.with_window_measures(
        sortable_df, ["day"], ["negated", "delivery_id"], measures
    ).drop("negated")
