"""Skew-aware joins that keep partitions balanced when a key is hot."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.frequent import heavy_hitters
from tillhouse.operators.packing import pack_string_columns, unpack_string_columns
from tillhouse.session import get_shuffle_partitions

Cardinality = Literal["many_to_one", "one_to_many", "many_to_many"]

# Maps each hot key value, cast to string, to its number of salt buckets.
Salts = Mapping[str, int]

# Caps the salted values per join key at 2,000. Adaptive query execution handles milder skew.
_MIN_SALTED_SHARE = 0.001
# Salts are hashed to partitions, so several per partition are needed to even out collisions.
_SALTS_PER_PARTITION = 8


def left_join(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    cardinality: Cardinality,
    salt_from: Sequence[str] | None = None,
    skew_reference_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Left-join `df` to each of `dimensions`, a mapping of join key to DataFrame.

    The result is equivalent to plain left joins; only the strategy depends on the input sizes:

    - A dimension under the session's broadcast threshold is left for Spark to broadcast.
    - If `df` is under the threshold instead, as in a small incremental update, a large dimension
      is filtered to the matching keys during the scan, so its other rows are never shuffled.
    - In a shuffle join, hot keys that would overload a task on a "many" side are salted.

    Salts are hashed from all columns by default. List a few in `salt_from` to allow column pruning.
    Hot keys are detected in `df`; pass `skew_reference_df` to use a cheaper source instead.
    With `packed`, string columns take fewer shuffle bytes, but cannot be pruned and may be
    reordered.
    """
    large_dim_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    skew_reference_df = df if skew_reference_df is None else skew_reference_df
    left_salts = find_hot_keys(
        skew_reference_df, [] if cardinality == "one_to_many" else large_dim_keys
    )
    joined_df = df
    salt_cols = salt_from or df.columns
    packed_cols = {}
    for key, dimension in dimensions.items():
        if key not in large_dim_keys:
            joined_df = joined_df.join(dimension, key, "left")
            continue
        dimension = _semi_join_keys(dimension, df, key)
        right_salts = find_hot_keys(
            dimension, [] if cardinality == "many_to_one" else [key]
        )
        if packed and (
            string_cols := _texts(joined_df.drop(*dimensions, *salt_cols, *packed_cols))
        ):
            packed_cols[f"_{key}_texts"] = string_cols
            joined_df = pack_string_columns(joined_df, string_cols, f"_{key}_texts")
        # Recompute the hash per join; carrying it would add eight random bytes to each shuffled row.
        joined_df = joined_df.withColumn("_scatter", _salt_hash(salt_cols))
        joined_df = _salted_left_join(
            joined_df, dimension, key, left_salts.get(key, {}), right_salts.get(key, {})
        ).drop("_scatter")
    for packed_col, string_cols in packed_cols.items():
        joined_df = unpack_string_columns(joined_df, string_cols, packed_col)
    return joined_df


def anti_join_known_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`.

    `df` must be unique by key. A small batch does not shuffle `existing_df`.
    """
    existing_df = existing_df.select(key)
    if not fits_broadcast(existing_df):
        existing_df = _semi_join_keys(existing_df, df, key)
    return df.join(existing_df, key, "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate in bytes, which is the file size for file-backed data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, Salts]:
    """Return the hot values of each key column, with their salt counts.

    A value is hot if it would fill about half a shuffle partition or more.
    """
    hot_keys = {key: {} for key in keys}
    if keys:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        frequent_df = heavy_hitters(
            df.select(*keys), max(0.5 / num_partitions, _MIN_SALTED_SHARE)
        )
        for key, value, count, total in frequent_df.collect():
            num_salts = math.ceil(count / total * num_partitions * _SALTS_PER_PARTITION)
            hot_keys[key][value] = min(num_salts, count)
    return hot_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _semi_join_keys(large_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    # Check the size of the full DataFrame, because Spark's single-column estimate is far too low.
    if not fits_broadcast(df):
        return large_df
    return large_df.join(df.select(key).distinct(), key, "left_semi")


def _texts(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _salt_hash(columns: Sequence[str]) -> Column:
    """Return a row hash for salting that, unlike a random value, is stable across task retries.

    It includes the input partition id so that even identical rows are spread out.
    """
    return xxhash64(spark_partition_id(), *columns)


def _salted_left_join(
    left: DataFrame, right: DataFrame, key: str, left_salts: Salts, right_salts: Salts
) -> DataFrame:
    """Left-join with hot keys salted, replicating the other side's matches to each salt bucket."""
    left_buckets = _salt_count(key, left_salts)
    right_buckets = _salt_count(key, right_salts)

    # Null keys never match, so they can go to any partition.
    left_salt = when(isnull(key), col("_scatter")).otherwise(
        pmod("_scatter", left_buckets)
    )
    left = left.withColumn("_left_salt", left_salt)
    right = right.filter(isnotnull(key)).withColumn(
        "_left_salt", _explode_range(left_buckets)
    )
    if not right_salts:
        return left.join(right, [key, "_left_salt"], "left").drop("_left_salt")

    left = left.withColumn("_right_salt", _explode_range(right_buckets))
    right_salt = pmod(_salt_hash(right.columns), right_buckets)
    right = right.withColumns({"_right_salt": right_salt, "_matched": lit(True)})
    joined_df = left.join(right, [key, "_left_salt", "_right_salt"], "left")
    # A key that is hot on the right always has a match, so drop unmatched rows from empty buckets.
    filtered_df = joined_df.filter(col("_matched") | (right_buckets == 1))
    return filtered_df.drop("_left_salt", "_right_salt", "_matched")


def _salt_count(key: str, salts: Salts) -> Column:
    """Return the number of salt buckets for a row's key, defaulting to 1.

    Values with the same count share one `isin` check, which keeps the per-row cost low.
    """
    key_str = col(key).cast("string")
    values_by_count = defaultdict(list)
    for value, count in salts.items():
        values_by_count[count].append(value)
    return coalesce(
        *(
            when(key_str.isin(values_by_count[count]), count)
            for count in values_by_count
        ),
        lit(1),
    )


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0), stop - 1))
