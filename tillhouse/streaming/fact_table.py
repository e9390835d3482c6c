"""The order fact table, with streaming appends and backfills for late-arriving dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, IntegerType, StringType

from tillhouse.plans import facts
from tillhouse.sources.revisable_table import ROW_ID, RevisableTable
from tillhouse.sources.schemas import FACT_ORDERS
from tillhouse.sources.scratch import materialise, step_scratch


class FactTable(RevisableTable):
    """Order facts, with rows missing a customer or product stored in separate partitions.

    A backfill reads only those partitions and commits a delete plus replacement inserts for each
    changed fact. Hidden columns hold the backfill join key (`email`), the update that ingested the
    order line (`update_no`) and flags indicating which dimensions were backfilled.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            FACT_ORDERS,
            partition_by=["complete"],
            email=StringType(),
            update_no=IntegerType(),
            customer_filled=BooleanType(),
            product_filled=BooleanType(),
            complete=BooleanType(),
        )

    def append_lines(
        self,
        lines_df: DataFrame,
        customers_df: DataFrame,
        products_df: DataFrame,
        version: int,
        skew_reference_df: DataFrame | None = None,
        note: dict | None = None,
    ) -> None:
        """Join cleaned lines to the current dimensions and append them; see `facts.fact_orders`."""
        metadata_columns = {
            "update_no": lit(version),
            "customer_filled": lit(False),
            "product_filled": lit(False),
            "complete": facts.has_all_dimensions(),
        }
        joined_df = facts.fact_orders(
            lines_df,
            customers_df,
            products_df,
            ["email"],
            skew_reference_df,
            packed=True,
        )
        self.append(joined_df.withColumns(metadata_columns), version, note)

    def backfill(self, customers_df: DataFrame, products_df: DataFrame) -> None:
        """Backfill incomplete facts with any late-arriving customers and products."""
        with self.writing(), step_scratch(self.spark):
            incomplete_df = self.stored_rows().filter(~self._is_final())
            filled_df = materialise(
                facts.backfill_dimensions(incomplete_df, customers_df, products_df),
                "filled",
            )
            if not filled_df.isEmpty():
                deletes_df = incomplete_df.join(
                    filled_df.select(ROW_ID), ROW_ID, "left_semi"
                )
                self.revise(
                    filled_df.withColumn("complete", facts.has_all_dimensions()),
                    deletes_df,
                )

    def _is_final(self) -> Column:
        return col("complete")
