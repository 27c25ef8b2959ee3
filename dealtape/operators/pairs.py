"""Time-range self-join that pairs rows with equal keys and nearby timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.functions.times import (
    interval_seconds,
    seconds_between,
    time_bucket_index,
)
from dealtape.operators.frames import skew_safe_join
from dealtape.storage import materialize

TILE_ROWS = 1000


def _partition_by_tile(
    df: DataFrame, skewed_keys_df: DataFrame, join_keys: list[str], tile_expr: str
) -> DataFrame:
    """Add a `tile` salt, derived from the join key's `tiles` count, and repartition by both.

    The partition count is explicit because adaptive query execution would otherwise coalesce
    partitions based on the join's input size, which doesn't predict its output size.
    """
    salted_df = (
        skew_safe_join(df, skewed_keys_df, join_keys)
        .fillna(1, ["tiles"])
        .withColumn("tile", F.expr(tile_expr))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_df.drop("tiles").repartition(num_partitions, *join_keys, "tile")


def find_pairs_within_interval(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    time_column: str,
    within_seconds: int,
) -> DataFrame:
    """Return all ID pairs `a` < `b` with equal `keys` and times at most `within_seconds` apart.

    Rows are bucketed into intervals of that length and joined only to their own bucket and the
    next. Rows in the same bucket always match, so the cost is linear in the input plus the output.
    Skewed buckets are salted into tiles to spread the join across tasks.
    """
    time_bucket = time_bucket_index(F.col(time_column), within_seconds)
    bucketed_df = materialize(
        df.select(id_column, time_column, *keys, time_bucket.alias("slot")), "to-pair"
    )
    earlier_df = bucketed_df.toDF("id_1", "time_1", *keys, "slot").withColumn(
        "slot", F.expr("explode(array(slot, slot + 1))")
    )
    later_df = bucketed_df.toDF("id_2", "time_2", *keys, "slot")

    join_keys = [*keys, "slot"]
    tile_count = F.ceil(F.count("*") / TILE_ROWS).alias("tiles")
    skewed_keys_df = earlier_df.groupBy(*join_keys).agg(tile_count).filter("tiles > 1")
    if not skewed_keys_df.isEmpty():
        earlier_df = _partition_by_tile(
            earlier_df, skewed_keys_df, join_keys, "pmod(xxhash64(id_1), tiles)"
        )
        later_df = _partition_by_tile(
            later_df, skewed_keys_df, join_keys, "explode(sequence(0, tiles - 1))"
        )
        join_keys.append("tile")

    earlier_time = F.col("time_1")
    later_time = F.col("time_2")
    return (
        earlier_df.join(later_df, join_keys)
        .filter("time_1 < time_2 OR (time_1 = time_2 AND id_1 < id_2)")
        .filter(later_time <= earlier_time + interval_seconds(within_seconds))
        .select(
            F.least("id_1", "id_2").alias("a"),
            F.greatest("id_1", "id_2").alias("b"),
            *keys,
            seconds_between(earlier_time, later_time).alias("seconds_apart"),
        )
    )
