"""Operators on keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, lit, row_number, struct, when


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], count: int = 1
) -> DataFrame:
    """Return the top `count` rows for each key, ranked by `order`.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles
    at most `count` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") <= count).drop("_rank")


def change_sign() -> Column:
    """Return a change feed row's count delta: -1 for deletes and preimages, otherwise 1."""
    return when(col("change_type").isin("delete", "update_preimage"), -1).otherwise(1)


def table_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute the change feed between two snapshots of a table.

    `change_type` is insert, delete, or an update_preimage and update_postimage pair for an updated
    row. The key must be unique and non-null; other columns are compared with null-safe equality.
    """
    value_cols = [name for name in after.columns if name not in key]
    old, new = col("_old"), col("_new")
    joined_df = before.select(*key, struct(*value_cols).alias("_old")).join(
        after.select(*key, struct(*value_cols).alias("_new")), list(key), "full"
    )

    def build_change(change_type: str, row: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), row.alias("_row"))

    changes = (
        when(old.isNull(), array(build_change("insert", new)))
        .when(new.isNull(), array(build_change("delete", old)))
        .when(
            old != new,
            array(
                build_change("update_preimage", old),
                build_change("update_postimage", new),
            ),
        )
    )
    return joined_df.select(*key, inline(changes)).select(*key, "change_type", "_row.*")
