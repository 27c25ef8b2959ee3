"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from collections import Counter, defaultdict


def collect_rows(df):
    """Collect rows as tuples. Naive timestamps are unaffected by the local time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _group_by_exact_values(rows):
    groups = defaultdict(list)
    for row in rows:
        key = tuple("a float" if isinstance(value, float) else value for value in row)
        groups[key].append([value for value in row if isinstance(value, float)])
    return groups


def assert_same_rows(df, expected):
    """Assert that the DataFrame has the expected rows, including duplicates, in any order.

    Floats are compared within a tolerance; all other values must match exactly.
    """
    actual_groups = _group_by_exact_values(collect_rows(df))
    expected_groups = _group_by_exact_values(expected)
    actual_counts, expected_counts = (
        Counter({key: len(float_rows) for key, float_rows in groups.items()})
        for groups in (actual_groups, expected_groups)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]!r:.1500}\n"
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]!r:.1500}"
        )
    for key, float_rows in actual_groups.items():
        for actual_floats, expected_floats in zip(
            sorted(float_rows), sorted(expected_groups[key])
        ):
            if not all(
                math.isclose(a, b, abs_tol=1e-12)
                for a, b in zip(actual_floats, expected_floats)
            ):
                raise AssertionError(
                    f"{key}: found {actual_floats}, expected {expected_floats}"
                )
