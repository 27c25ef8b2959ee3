"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

`date_trunc`, `timestampdiff` and `unix_micros` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. This module uses only interval arithmetic, which is
not affected.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight at the start of `day`."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncating any fraction."""
    return (end - start).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the clock-aligned time bucket that contains `timestamp`."""
    return F.floor(seconds_between(start_of_day(date.min), timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the start of the clock-aligned time bucket that contains `timestamp`."""
    return start_of_day(date.min) + interval_seconds(
        bucket_seconds
    ) * time_bucket_index(timestamp, bucket_seconds)
