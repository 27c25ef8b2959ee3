"""Skew-resistant window functions: running aggregates, lag/lead and row numbers.

A standard window function sorts each group in a single task. This module range-partitions large
groups into slices, evaluates the window within each slice, and combines the results with a small
table of per-slice aggregates. The output is identical to that of the standard window function.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealtape.operators.frames import skew_safe_join
from dealtape.storage import materialize

# Target mean rows per slice. Slices grow as needed to keep the number of boundaries within
# MAX_CUTS, which limits the size of their broadcast.
SLICE_ROWS = 100_000
MAX_CUTS = 100_000


@dataclass(frozen=True)
class WindowMeasure:
    """A window column computed from a row's own slice and the other slices' partial aggregates."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(own: Column, others: Column) -> Column:
    return F.coalesce(own + others, own, others)


def _aggregate_measure(
    agg_func, combine, value: Column | str, within_frame, across_frame
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: agg_func(value).over(within_frame(window)),
        summary=lambda _sort_key: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(across_frame(window)),
        combine=combine,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Cumulative sum from the group's first row through the current row."""
    return _aggregate_measure(
        F.sum, _null_safe_add, value, _cumulative_frame, _preceding_frame
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Cumulative maximum from the group's first row through the current row."""
    return _aggregate_measure(
        F.max, F.greatest, value, _cumulative_frame, _preceding_frame
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Maximum over the group's preceding rows, excluding the current row."""
    return _aggregate_measure(
        F.max, F.greatest, value, _preceding_frame, _preceding_frame
    )


def group_sum(value: Column | str) -> WindowMeasure:
    return _aggregate_measure(
        F.sum, lambda _own, others: others, value, _unbounded_frame, _unbounded_frame
    )


def group_max(value: Column | str) -> WindowMeasure:
    return _aggregate_measure(
        F.max, F.greatest, value, _unbounded_frame, _unbounded_frame
    )


def row_number() -> WindowMeasure:
    """1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def group_size() -> WindowMeasure:
    return group_sum(F.lit(1))


def _offset_measure(
    offset_func, boundary_agg_func, columns: Sequence[str]
) -> WindowMeasure:
    row_struct = F.struct(*columns)
    return WindowMeasure(
        within=lambda window: offset_func(row_struct).over(window),
        summary=lambda sort_key: boundary_agg_func(row_struct, sort_key),
        across=lambda summary, window: offset_func(summary).over(window),
        combine=F.coalesce,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Struct of `columns` from the previous row (lag); null for the group's first row."""
    return _offset_measure(F.lag, F.max_by, columns)


def next_row(*columns: str) -> WindowMeasure:
    """Struct of `columns` from the next row (lead); null for the group's last row."""
    return _offset_measure(F.lead, F.min_by, columns)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], spacing: int
) -> DataFrame:
    """Sample sorted slice boundaries for each large group, about one every `spacing` rows.

    Sampling is hash-based, so it is deterministic across task retries. The choice of boundaries
    doesn't affect the result. Groups with only one sampled row are not split.
    """
    sampled_df = (
        df.select(*keys, F.struct(*order_by).alias("cut"))
        .filter(F.pmod(F.xxhash64(*keys, "cut"), F.lit(spacing)) == 0)
        .limit(MAX_CUTS)
    )
    boundaries_df = sampled_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("cut")).alias("cuts")
    )
    return materialize(boundaries_df.filter(F.size("cuts") > 1), "cuts")


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Add a `slice` index, null for unsplit groups. Return None if no group needs splitting."""
    row_count = df.count()
    if row_count <= 2 * SLICE_ROWS:
        return None
    boundaries_df = _sample_slice_boundaries(
        df, keys, order_by, spacing=max(SLICE_ROWS, 2 * row_count // MAX_CUTS)
    )
    (max_boundary_count,) = boundaries_df.agg(F.max(F.size("cuts"))).first()
    if not max_boundary_count:
        return None

    # Binary search for the slice index: the number of the group's boundaries at or before the row.
    sliced_df = skew_safe_join(df, F.broadcast(boundaries_df), keys)
    sliced_df = sliced_df.withColumn("slice", F.when(F.isnotnull("cuts"), 0))
    slice_index = F.col("slice")
    for bit in reversed(range(max_boundary_count.bit_length())):
        step = 1 << bit
        reached_boundary = F.get("cuts", slice_index + (step - 1)) <= F.struct(
            *order_by
        )
        sliced_df = sliced_df.withColumn(
            "slice", F.when(reached_boundary, slice_index + step).otherwise(slice_index)
        )
    return sliced_df.drop("cuts")


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add `measures` over windows partitioned by `keys`. `order_by` must be unique per group."""
    materialized_df = materialize(df, "to-order")
    sliced_df = _assign_slices(materialized_df, keys, order_by)
    if sliced_df is None:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return materialized_df.withColumns(
            {name: m.within(group_window) for name, m in measures.items()}
        )

    is_sliced = F.isnotnull("slice")
    summary_names = {name: f"{name}_elsewhere" for name in measures}
    across_window = Window.partitionBy(*keys).orderBy("slice")
    across_df = (
        sliced_df.filter(is_sliced)
        .groupBy(*keys, "slice")
        .agg(
            *(
                m.summary(F.struct(*order_by)).alias(summary_names[name])
                for name, m in measures.items()
            )
        )
        .withColumns(
            {
                summary_names[n]: m.across(F.col(summary_names[n]), across_window)
                for n, m in measures.items()
            }
        )
    )
    within_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    within_df = sliced_df.withColumns(
        {name: m.within(within_window) for name, m in measures.items()}
    )
    combined_columns = {
        name: F.when(
            is_sliced, m.combine(F.col(name), F.col(summary_names[name]))
        ).otherwise(F.col(name))
        for name, m in measures.items()
    }
    joined_df = skew_safe_join(within_df, across_df, [*keys, "slice"])
    return joined_df.withColumns(combined_columns).drop(
        "slice", *summary_names.values()
    )
