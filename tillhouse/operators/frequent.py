"""Single-pass heavy hitter detection that shuffles only sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, isnotnull, lit

from tillhouse.functions.rows import explode_variants, salt_key


def heavy_hitters(df: DataFrame, share: float) -> DataFrame:
    """Return each column's non-null values with a relative frequency of about `share` or more.

    The output has `column_name`, `value` (as a string), `estimated_count` and the exact
    `total_rows`. The estimation error is less than a quarter of `share` times the row count, so
    every value with a frequency of at least `share` is reported, none below half of it is, and
    each column yields at most 2 / `share` rows.
    """
    k = math.ceil(10 / share)

    def approx_top_k(name: str) -> Column:
        value = col(name).cast("string")
        return call_function("approx_top_k", value, lit(k), lit(4 * k)).alias(name)

    shards = df.withColumn("_shard", salt_key()).groupBy("_shard")
    sketches = shards.agg(count("*").alias("_rows"), *map(approx_top_k, df.columns))
    top_k_lists = explode_variants(
        {"column_name": lit(name), "top": col(name)} for name in df.columns
    )
    total_rows = F.sum("_rows").over(Window.partitionBy("column_name"))
    return (
        sketches.select("_rows", top_k_lists)
        .withColumn("total_rows", total_rows)
        .select("column_name", "total_rows", inline("top").alias("value", "count"))
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            F.sum("count").alias("estimated_count"),
            F.max("total_rows").alias("total_rows"),
        )
        .filter(col("estimated_count") >= 0.75 * share * col("total_rows"))
    )
