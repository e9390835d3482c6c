"""Combine datasets with different schemas into one long-format table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from tillhouse.functions.rows import explode_variants
from tillhouse.operators.joins import union_all
from tillhouse.sources.schemas import columns_of_type


def unpivot_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the numeric columns of all datasets into `dataset`, `measure` and `value` rows.

    Non-numeric columns are preserved, and are null for datasets that lack them.
    """

    def unpivot_dataset(dataset_name: str, df: DataFrame) -> DataFrame:
        measure_cols = columns_of_type(df.schema, NumericType)
        id_cols = (name for name in df.columns if name not in measure_cols)
        exploded_measures = explode_variants(
            {"measure": lit(name), "value": col(name).cast("double")}
            for name in measure_cols
        )
        return df.select(
            lit(dataset_name).alias("dataset"), *id_cols, exploded_measures
        )

    return union_all(unpivot_dataset(name, df) for name, df in datasets.items())
