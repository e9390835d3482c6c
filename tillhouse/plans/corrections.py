"""Manual corrections for quarantined products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from tillhouse.operators.joins import left_join
from tillhouse.plans import silver


def corrected_products(
    raw_products: DataFrame, corrections: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply corrections to raw products and return the cleaned rows that pass the product rules.

    Each invalid field takes the latest valid value submitted for the item. Valid fields are
    unchanged.
    """
    invalid_conditions = {
        "title": silver.is_title_missing(),
        "price": silver.is_price_invalid(),
    }
    sort_key = struct("corrected_at", "correction_id")
    latest_values = (
        max_by(name, when(~is_invalid, sort_key)).alias(f"new_{name}")
        for name, is_invalid in invalid_conditions.items()
    )
    latest_corrections = {"item": corrections.groupBy("item").agg(*latest_values)}
    corrected_cols = {
        name: when(is_invalid, col(f"new_{name}")).otherwise(col(name))
        for name, is_invalid in invalid_conditions.items()
    }
    corrected_df = left_join(
        raw_products, latest_corrections, "many_to_one"
    ).withColumns(corrected_cols)
    return silver.clean_products(corrected_df, keep)
