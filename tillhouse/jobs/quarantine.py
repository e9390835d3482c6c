"""Release products from quarantine once corrections make them valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from tillhouse.plans.corrections import corrected_products
from tillhouse.sources.revisable_table import ROW_ID
from tillhouse.sources.schemas import PRODUCTS_SILVER, with_columns
from tillhouse.sources.scratch import materialise, step_scratch
from tillhouse.sources.tables import VERSION, AppendTable, CommitLog
from tillhouse.streaming.medallion import MedallionPipeline


class QuarantineRelease:
    """Moves corrected products to the silver table and backfills the facts that reference them.

    A release modifies three tables, so it is first written to `released`, a write-ahead log that
    holds each quarantined row's ID. If the previous release is incomplete, a run finishes it first.
    """

    def __init__(self, tables: MedallionPipeline):
        self.tables = tables
        schema = with_columns(PRODUCTS_SILVER, **dict.fromkeys(ROW_ID, LongType()))
        self.released = AppendTable(
            tables.spark, f"{tables.path}/released_products", schema
        )
        self._finished = CommitLog(tables.spark, f"{tables.path}/finished_releases")

    def run(self, corrections_df: DataFrame) -> None:
        """Release the products that are valid given all corrections so far. Idempotent."""
        self._finish_last()
        with step_scratch(self.tables.spark):
            listings_df = self.tables.products_quarantine.stored_rows().select(
                "listing.*", *ROW_ID
            )
            valid_df = materialise(
                corrected_products(listings_df, corrections_df, ROW_ID), "released"
            )
            if not valid_df.isEmpty():
                metadata = {"after": self.tables.products_silver.last_version()}
                self.released.append(valid_df, note=metadata)
        self._finish_last()

    def _finish_last(self) -> None:
        release_no = self.released.last_version()
        pipeline = self.tables
        if release_no == self._finished.last_version():
            return
        released_df = self.released.appended(release_no).drop(VERSION)
        products = pipeline.products_silver
        quarantine = pipeline.products_quarantine
        with products.writing(release=release_no):
            if not products.has_commit_noted(
                "release", release_no, self.released.note()["after"]
            ):
                products.append(released_df.drop(*ROW_ID))
        with quarantine.writing():
            deletes_df = quarantine.stored_rows().join(released_df, ROW_ID, "left_semi")
            quarantine.revise(deletes_df.limit(0), deletes_df)
        pipeline.fact_orders.backfill(
            pipeline.customers_silver.read().limit(0), released_df
        )
        with self._finished.committing(release_no, note={"release": release_no}):
            pass
