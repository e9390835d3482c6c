"""Fixed-size, mergeable column summaries for high-cardinality string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, TimestampNTZType

from tillhouse.functions.rows import alias_columns, salt_key
from tillhouse.functions.statistics import safe_divide
from tillhouse.operators.joins import union_all
from tillhouse.sources.schemas import columns_of_type


def distinct_sketch(name: str, precision: int) -> Column:
    """Build a HyperLogLog sketch of a column. The standard error is about 2 ** (-`precision` / 2)."""
    return hll_sketch_agg(_hash_column(name), precision)


def sketch_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    precision: int = 12,
) -> DataFrame:
    """Compute a `summary` per group and `column_name` in one wide aggregation, shuffling no raw values."""
    string_cols, timestamp_cols = (
        columns_of_type(df.schema, dtype) for dtype in (StringType, TimestampNTZType)
    )

    def summarise_column(name: str) -> Column:
        length = F.length(name) if name in string_cols else lit(None).cast("int")
        timestamp = (
            col(name) if name in timestamp_cols else lit(None).cast("timestamp_ntz")
        )
        metrics = {
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "sketch": distinct_sketch(name, precision),
            "empty_count": count_if(length == 0),
            "total_length": F.sum(length),
            "min_length": F.min(length),
            "max_length": F.max(length),
            "earliest": F.min(timestamp),
            "latest": F.max(timestamp),
        }
        return struct(*alias_columns(metrics)).alias(name)

    summaries = df.groupBy(*group_cols).agg(*map(summarise_column, columns))
    return summaries.unpivot(list(group_cols), list(columns), "column_name", "summary")


def merged_profile(summary: Column) -> dict[str, Column]:
    """Return aggregates that merge summaries into a profile. Only `distinct_count` is approximate."""
    row_count = F.sum(summary["row_count"])
    null_count = F.sum(summary["null_count"])
    return {
        "row_count": row_count,
        "null_count": null_count,
        "distinct_count": hll_sketch_estimate(hll_union_agg(summary["sketch"])),
        "empty_count": F.sum(summary["empty_count"]),
        "min_length": F.min(summary["min_length"]),
        "max_length": F.max(summary["max_length"]),
        "mean_length": safe_divide(
            F.sum(summary["total_length"]), row_count - null_count
        ),
        "earliest": F.min(summary["earliest"]),
        "latest": F.max(summary["latest"]),
    }


def sketch_profile(df: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the `merged_profile` of every column, even if the DataFrame is empty."""
    columns = df.columns
    shards = sketch_columns(
        df.withColumn("_shard", salt_key()), ["_shard"], columns, precision
    )
    one_row = df.sparkSession.range(1, numPartitions=1)
    summaries = union_all(
        [shards, one_row.select(explode(lit(columns)).alias("column_name"))]
    )
    profiles = summaries.groupBy("column_name").agg(
        *alias_columns(merged_profile(col("summary")))
    )
    is_string = col("column_name").isin(columns_of_type(df.schema, StringType))
    profiles = profiles.withColumn(
        "empty_count", when(is_string, zeroifnull("empty_count"))
    )
    return profiles.fillna(0, ["row_count", "null_count"])


def _hash_column(name: str) -> Column:
    """Hash non-null values so the sketch accepts any type and does not skip empty strings."""
    return when(isnotnull(name), xxhash64(name))
