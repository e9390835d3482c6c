"""Deduplicated tables that hold the latest record for each customer or order line."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions.totals import sum_columns
from tillhouse.plans.silver import clean_customers, clean_orders
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.tables import VERSION
from tillhouse.streaming.flows import Flow, Source


class CurrentRecords:
    """Keeps the top cleaned record per `key`, ordered by `precedence` descending with nulls last.

    `records` counts all records for a key, and `first_load` is its earliest load number. The other
    columns break any remaining ties, so the result does not depend on arrival order or batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clean: Callable[[DataFrame], DataFrame],
        key: str,
        precedence: Sequence[str],
    ):
        self.table = KeyedTable(spark, path, [key], self._newest)
        self._clean = clean
        self._key = key
        self._precedence = precedence

    def update(self, source: Source) -> None:
        """Upsert rows from all raw files not yet merged, regardless of their `load_no`."""
        audit_cols = {"records": lit(1), "first_load": col("load_no")}
        Flow(
            self._clean(source.stream()).withColumns(audit_cols),
            self.table,
            self._merge,
        ).run()

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, batch_df: DataFrame, version: int) -> None:
        self.table.merge(self._newest(batch_df), version)

    def _newest(self, df: DataFrame) -> DataFrame:
        payload_df = df.drop(
            self._key, *self._precedence, "records", "first_load", VERSION
        )
        record = struct(*self._precedence, *payload_df.columns)
        latest_df = df.groupBy(self._key).agg(
            F.max(record).alias("newest"),
            *sum_columns("records"),
            F.min("first_load").alias("first_load"),
        )
        return latest_df.select(self._key, "newest.*", "records", "first_load")


def current_customers(spark: SparkSession, path: str) -> CurrentRecords:
    """Return a table with one row per customer ID, taken from that customer's latest load."""
    return CurrentRecords(
        spark,
        path,
        clean=lambda raw_df: clean_customers(raw_df, keep=["load_no"]),
        key="customer_id",
        precedence=["load_no", "email", "member_points"],
    )


def current_orders(spark: SparkSession, path: str) -> CurrentRecords:
    """Return a table of the latest valid line per order ID; invalid corrections are ignored."""
    return CurrentRecords(
        spark,
        path,
        clean=lambda raw_df: clean_orders(raw_df, keep=["load_no", "updatedate"]),
        key="order_id",
        precedence=["load_no", "updatedate", "quantity", "order_amount"],
    )
