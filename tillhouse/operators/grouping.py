"""Aggregation by grouping keys that are expensive to compute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count


def aggregate_non_null_keys(
    df: DataFrame,
    key_name: str,
    key: Column,
    group_cols: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Compute `aggs` grouped by the non-null `key` (aliased to `key_name`) and `group_cols`.

    Null-key groups are dropped after aggregation. A row-level filter would be pushed down below
    the parsing or repair that produces the key, which would evaluate it twice.
    """
    grouped = df.withColumn(key_name, key).groupBy(key_name, *group_cols)
    return (
        grouped.agg(*aggs, count(key_name).alias("_known"))
        .filter("_known > 0")
        .drop("_known")
    )
