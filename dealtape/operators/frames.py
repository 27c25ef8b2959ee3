"""Skew-resistant DataFrame helpers for unions, deduplication, joins and top-k selection."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    With a plain `withColumns`, the optimizer inlines the expression into every downstream filter.
    A generator prevents that while still allowing predicate pushdown on the other columns.
    """
    columns_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(columns_struct)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("picked")
    )
    return deduplicated_df.select(*keys, "picked.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, nulls first. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, nulls first. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join a possibly skewed `df` to a `lookup_df` that has one row per key.

    Adaptive query execution (AQE) only splits a skewed join if both sides read directly from a
    shuffle, which an aggregated `lookup_df` doesn't. Null-safe keys force that extra shuffle.
    """
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per key, ranked in `place`. Spark limits rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
