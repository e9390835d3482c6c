"""Exact column profiles, as aggregates over the current (`now`) side of paired value counts.

All metrics except `row_count` and `null_count` ignore nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    isnull,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.statistics import safe_divide
from tillhouse.functions.totals import sum_if
from tillhouse.operators.keyed import top_per_key

QUARTILES = (25, 50, 75)


def of_numbers() -> dict[str, Column]:
    """Return numeric profile aggregates over cumulative counts.

    Quartiles use the nearest-rank method: the smallest value whose cumulative proportion reaches
    the percentile.
    """
    value = _current_value()
    non_null_count = col("now_total")
    mean = try_divide("mass_total", non_null_count)
    sum_of_squares = F.sum(col("now") * (value - mean) * (value - mean))
    return {
        **_sizes(isnull("value"), lit(1)),
        "zero_count": sum_if(value == 0, "now"),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean": F.max(mean),
        "stddev": sqrt(try_divide(sum_of_squares, F.max(non_null_count) - 1)),
        **{
            f"p{percent}": F.min(
                when(col("now_so_far") * 100 >= non_null_count * percent, value)
            )
            for percent in QUARTILES
        },
    }


def text_aggregates(
    string_columns: Sequence[str], time_columns: Sequence[str]
) -> dict[str, Column]:
    """Return profile aggregates over frequency stats.

    Length metrics apply to `string_columns`, and `earliest` and `latest` to `time_columns`.
    """
    is_time, is_string = (
        col("column_name").isin(list(names)) for names in (time_columns, string_columns)
    )
    current_count = col("now")
    num_values = col("values")
    has_value = (current_count > 0) & ~col("is_null")
    has_time = has_value & is_time
    has_string = has_value & is_string
    total_chars = sum_if(has_string, current_count * col("total_length"))
    return {
        **_sizes(col("is_null"), num_values),
        "empty_count": when(
            is_string, sum_if(has_string & (col("longest") == 0), current_count)
        ),
        "min_length": F.min(when(has_string, col("shortest"))),
        "max_length": F.max(when(has_string, col("longest"))),
        "mean_length": safe_divide(
            total_chars, sum_if(has_string, current_count * num_values)
        ),
        "earliest": F.min(when(has_time, col("first_time"))),
        "latest": F.max(when(has_time, col("last_time"))),
    }


def frequent_items(
    paired_counts: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """List the `count` most frequent non-null values per key, breaking ties by code point order."""
    current_counts = paired_counts.filter(isnotnull("value") & (col("now") > 0))
    top_values = top_per_key(current_counts, key, [desc("now"), col("value")], count)
    item = struct("value", col("now").alias("value_count"))
    sorted_items = sort_array(collect_list(struct(-col("now"), item.alias("item"))))
    return top_values.groupBy(*key).agg(sorted_items["item"].alias("frequent_items"))


def _current_value() -> Column:
    return when(col("now") > 0, col("value"))


def _sizes(is_null: Column, num_values: Column) -> dict[str, Column]:
    current_count = col("now")
    return {
        "row_count": F.sum(current_count * num_values),
        "null_count": sum_if(is_null, current_count),
        "distinct_count": sum_if(~is_null & (current_count > 0), num_values),
    }
