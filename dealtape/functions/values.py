"""Strict parsers for the numbers, dates and timestamps in message fields.

Each parser returns null for input in any other format and for invalid values. None of them depends
on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealtape.functions.text import concat_parts

AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(38,6)"

_YEAR = r"(?!0000)\d{4}"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_CLOCK = rf"{_HOUR_MINUTE}:[0-5]\d"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _to_iso_date(text: Column) -> Column:
    """Reformat the leading yyyyMMdd of `text` as yyyy-MM-dd."""
    return concat_parts(
        F.substring(text, 1, 4),
        "-",
        F.substring(text, 5, 2),
        "-",
        F.substring(text, 7, 2),
    )


def number(text: Column) -> Column:
    """Parse a decimal: an optional minus, 1 to 12 digits and an optional 1 to 6 digit fraction."""
    return F.when(
        _full_match(text, r"-?\d{1,12}(?:\.\d{1,6})?"), text.cast(AMOUNT_TYPE)
    )


def whole_number(text: Column) -> Column:
    """Parse an unsigned integer of 1 to 9 digits."""
    return F.when(_full_match(text, r"\d{1,9}"), text.cast("int"))


def compact_date(text: Column) -> Column:
    """Parse a date in yyyyMMdd format."""
    return F.when(
        _full_match(text, _YEAR + _MONTH + _DAY), _to_iso_date(text)
    ).try_cast("date")


def any_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd, MM/dd/yyyy or yyyyMMdd format."""
    us_date_as_iso = concat_parts(
        F.substring(text, 7, 4),
        "-",
        F.substring(text, 1, 2),
        "-",
        F.substring(text, 4, 2),
    )
    return (
        F.when(~F.octet_length(text).isin(8, 10), None)
        .when(_full_match(text, f"{_YEAR}-{_MONTH}-{_DAY}"), text)
        .when(_full_match(text, f"{_MONTH}/{_DAY}/{_YEAR}"), us_date_as_iso)
        .when(_full_match(text, _YEAR + _MONTH + _DAY), _to_iso_date(text))
        .try_cast("date")
    )


def fix_time(text: Column) -> Column:
    """Parse a FIX timestamp: yyyyMMdd-HH:mm:ss with an optional fraction of 1 to 6 digits."""
    matches_format = _full_match(
        text, rf"{_YEAR}{_MONTH}{_DAY}-{_CLOCK}(?:\.\d{{1,6}})?"
    )
    normalized = concat_parts(_to_iso_date(text), " ", F.substring(text, 10, 15))
    return F.when(matches_format, normalized).try_cast("timestamp_ntz")


def offset_time(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss followed by Z, +HH:mm or -HH:mm, and convert it to UTC."""
    matches_format = _full_match(
        text, rf"{_YEAR}-{_MONTH}-{_DAY}T{_CLOCK}(?:Z|[+-]{_HOUR_MINUTE})"
    )
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset_hours = F.substring(text, 20, 3).cast("int")
    offset_minutes = F.concat(F.substring(text, 20, 1), F.substring(text, 24, 2)).cast(
        "int"
    )
    utc_time = local_time - F.make_dt_interval(hours=offset_hours, mins=offset_minutes)
    return F.when(
        matches_format, F.when(text.endswith("Z"), local_time).otherwise(utc_time)
    )


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact decimal sum, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
