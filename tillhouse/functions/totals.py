"""Sum aggregations that return the data types used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

MONEY_TYPE = "decimal(24,2)"


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name, to merge partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return zeroifnull(F.sum(when(condition, value)))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, casting to a fixed decimal type so re-aggregation does not widen it."""
    return F.sum(amount).cast(MONEY_TYPE)
