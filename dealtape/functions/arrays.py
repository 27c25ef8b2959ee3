"""Array helpers that group data within a row, so per-message processing avoids a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it.

    Spark otherwise re-evaluates an expression captured by a lambda for every array element.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def group_sorted(items: Column, field: str) -> Column:
    """Sort an array of structs and group it into subarrays by `field`, the first struct field."""

    def split_groups(sorted_items: Column) -> Column:
        def mark_group_start(item: Column, index: Column) -> Column:
            return F.when(
                ~item[field].eqNullSafe(F.get(sorted_items, index - 1)[field]), index
            )

        def build_groups(starts: Column) -> Column:
            def slice_group(start: Column, group_index: Column) -> Column:
                end = F.coalesce(F.get(starts, group_index + 1), F.size(sorted_items))
                return F.transform(
                    F.sequence(start, end - 1), lambda i: F.get(sorted_items, i)
                )

            return F.transform(starts, slice_group)

        return let(
            F.filter(
                F.transform(sorted_items, mark_group_start), lambda i: i.isNotNull()
            ),
            build_groups,
        )

    return let(F.sort_array(items), split_groups)


def last(items: Column | str) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return F.try_element_at(items, F.lit(-1))
