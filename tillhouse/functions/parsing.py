"""Parse raw strings into typed values, returning null instead of failing on malformed input.

Each parser validates the format before casting. Spark's casts accept input that is invalid in the
source systems (control characters, non-Latin digits, times without a date), and some extreme
exponents make them throw or run for minutes. Results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    lit,
    regexp_extract,
    substring,
    try_make_timestamp_ntz,
    upper,
    when,
)

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(14,2)"

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
_MANTISSA = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_DECIMAL = rf"\A\s*+[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?\s*+\z"
# Zero with any exponent, or a number whose negative exponent has five digits or more.
_ZERO_OR_UNDERFLOW_DECIMAL = (
    rf"\A\s*+[+-]?(?:{_MANTISSA}[eE]-0*+\d{{5,}}|(?:0+\.?|0*\.0+)[eE][+-]?\d+)\s*+\z"
)
_POS_TIME = r"\A[A-Za-z]{3} \d\d? (?!0000)\d{4}  (?:1[0-2]|0?[1-9]):\d\d[AaPp][Mm]\z"
_ISO_TIME = (
    r"\A\s*+(?!0000)\d{4}(?:-\d\d?(?:-\d\d?"
    r"(?:[ T]\d\d?(?::\d\d?(?::\d\d?(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?)?)?)?)?\s*+\z"
)
_UTC_OFFSET = r"([+-]\d\d:\d\d)\s*\z"


def safe_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer; values such as '3.0' and '1e2' become null."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def safe_decimal(text: Column, decimal_type: str) -> Column:
    """Parse plain or scientific notation, rounding half away from zero; return null on overflow."""
    return coalesce(
        when(text.rlike(_DECIMAL), text.try_cast(decimal_type)),
        when(text.rlike(_ZERO_OR_UNDERFLOW_DECIMAL), lit(0).cast(decimal_type)),
    )


def till_time(text: Column) -> Column:
    """Read 'Jan 5 2026  2:07PM', in any letter case, with exactly two spaces before the hour."""

    def extract_int(start: int, length: int) -> Column:
        # A one-digit day or hour leaves a space in the substring, which the cast ignores.
        return substring(text, start, length).try_cast("int")

    month_names = lit([month.upper() for month in MONTHS])
    is_pm = substring(text, -2, 1).isin("P", "p")
    parsed = try_make_timestamp_ntz(
        years=extract_int(7, 5),
        months=array_position(month_names, upper(substring(text, 1, 3))).cast("int"),
        days=extract_int(5, 2),
        hours=extract_int(-7, 2) % 12 + is_pm.cast("int") * 12,
        mins=extract_int(-4, 2),
        secs=lit(0),
    )
    return when(text.rlike(_POS_TIME), parsed)


def format_till_time(moment: datetime) -> str:
    """Format a datetime as the point-of-sale timestamp `till_time` parses, regardless of locale."""
    date_part = f"{MONTHS[moment.month - 1]} {moment.day} {moment.year:04}"
    am_pm = "PM" if moment.hour >= 12 else "AM"
    return f"{date_part}  {moment.hour % 12 or 12}:{moment.minute:02}{am_pm}"


def iso_time(text: Column) -> Column:
    """Parse an ISO date of any precision, from '2025' to microseconds with an offset, as UTC."""
    offset = regexp_extract(text, _UTC_OFFSET, 1).try_cast("interval hour to minute")
    local_ts = text.try_cast("timestamp_ntz")
    return when(text.rlike(_ISO_TIME), coalesce(local_ts - offset, local_ts))


def gender_code(text: Column) -> Column:
    """Normalise gender to F or M, or U for null and unrecognised values."""
    upper_text = upper(text)
    code = when(upper_text.isin("F", "FEMALE"), "F").when(
        upper_text.isin("M", "MALE"), "M"
    )
    return code.otherwise("U")
