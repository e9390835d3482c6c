"""Helpers that load the cleaned tables used by most queries from a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.bronze import RAW_TABLES
from tillhouse.plans import facts, silver
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import AppendTable

# Default run timestamp, fixed so that results are reproducible.
RUN_TIME = datetime(2026, 1, 12, 12)


def read_raw_tables(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> dict[str, DataFrame]:
    """Read the raw orders, customers and products."""
    return {
        name: read_input(spark, data_dir, f"raw_{name}", spread) for name in RAW_TABLES
    }


def clean_lines(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return silver.clean_orders(read_input(spark, data_dir, "raw_orders", spread))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_customers(read_input(spark, data_dir, "raw_customers"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_products(read_input(spark, data_dir, "raw_products"))


def load_clean_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the cleaned order lines, customers and products."""
    return tuple(
        read(spark, data_dir) for read in (clean_lines, clean_customers, clean_products)
    )


def fact_rows(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the fact rows plus the raw columns in `keep`, using all cores for the write."""
    lines = silver.clean_orders(
        read_input(spark, data_dir, "raw_orders", spread=True), keep
    )
    dimensions = clean_customers(spark, data_dir), clean_products(spark, data_dir)
    # Hot keys are just as visible before the drop rules, which would require parsing every number.
    unfiltered_lines = silver.parse_orders(read_input(spark, data_dir, "raw_orders"))
    return facts.fact_orders(lines, *dimensions, keep, skewed_like=unfiltered_lines)


def stored(rows: DataFrame, name: str) -> AppendTable:
    """Write `rows` to a new scratch table and return the table."""
    table = AppendTable(rows.sparkSession, new_scratch_path(rows.sparkSession, name))
    table.append(rows)
    return table
