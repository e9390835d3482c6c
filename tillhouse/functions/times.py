"""Helpers for timezone-naive timestamps (`timestamp_ntz`).

Spark's date_trunc and date_format convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    lit,
    localtimestamp,
    substring,
    trunc,
    unix_date,
)

HOUR = "1 hour"
DAY = "1 day"
WEEK = "1 week"
MONTH = "1 month"
GRANULARITIES = (HOUR, DAY, WEEK, MONTH)


def window_start(timestamp: Column, granularity: str) -> Column:
    """Truncate a timestamp to the start of its hour, day, week (starting Monday) or month."""
    if granularity not in GRANULARITIES:
        raise ValueError(
            f"granularity must be one of {GRANULARITIES}, not {granularity!r}"
        )
    if granularity == HOUR:
        origin = time_literal(datetime.min)
        return origin + (timestamp - origin).cast("interval hour")
    day = timestamp.cast("date")
    if granularity in (WEEK, MONTH):
        day = trunc(day, granularity.removeprefix("1 "))
    return day.cast("timestamp_ntz")


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since the Unix epoch, for filtering stored rows.

    A date predicate would go through Java's legacy calendar, which shifts some very old dates.
    """
    return unix_date(timestamp.cast("date"))


def format_minute(timestamp: Column) -> Column:
    """Format a timestamp to minute precision, e.g. '2026-01-05 14:00'."""
    return substring(timestamp.cast("string"), 1, 16)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal for the datetime, in UTC."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the start time of the query or micro-batch as a UTC `timestamp_ntz`."""
    return convert_timezone(None, lit("UTC"), localtimestamp())
