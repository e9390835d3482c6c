"""The lakehouse tables under one root folder, and the entry points for scheduled jobs."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.jobs.bronze import BatchSizes, Bronze
from tillhouse.jobs.dashboards import QualityDashboard, SalesDashboard
from tillhouse.jobs.intake import OrderIntake
from tillhouse.jobs.monitors import Monitors
from tillhouse.jobs.quarantine import QuarantineRelease
from tillhouse.plans.synthesis import GeneratorRun
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import CommitLog
from tillhouse.streaming.flows import Source
from tillhouse.streaming.medallion import MedallionPipeline
from tillhouse.streaming.replica import OrderReplica


class Lakehouse:
    """Manages the bronze, silver and gold tables, dashboards, monitors and app orders.

    Each job locks what it modifies, so a conflicting job fails fast instead of interfering.
    See `MedallionPipeline` for `batch_bytes`.
    """

    def __init__(self, spark: SparkSession, root: str, batch_bytes: int | None = None):
        self.spark = spark
        self.root = root
        self.batch_bytes = batch_bytes
        self.bronze = Bronze(spark, f"{root}/bronze")
        self.sales_dashboard = SalesDashboard(spark, f"{root}/dashboards/sales")
        self.quality_dashboard = QualityDashboard(spark, f"{root}/dashboards/quality")
        self.intake = OrderIntake(spark, f"{root}/intake")
        self.replica = OrderReplica(spark, f"{root}/app_orders_replica")
        self._full_refreshes = CommitLog(spark, f"{root}/full_refreshes")
        self._folder = Folder(spark, root)

    @property
    def medallion(self) -> MedallionPipeline:
        """The pipeline from the last completed full refresh, or else the initial pipeline."""
        return self._medallion_in(self._full_refreshes.note().get("folder", "tables"))

    @property
    def monitors(self) -> Monitors:
        """The monitors, stored alongside the monitored tables, so a full refresh resets them."""
        return self._monitors_of(self.medallion)

    def run_scheduled(
        self, run: GeneratorRun, sizes: BatchSizes = BatchSizes()
    ) -> None:
        """Generate a batch, update the tables and refresh the dashboards, stopping on failure."""
        with self._folder.lock("tables"):
            self.generate(run, sizes)
            self.medallion.update(run.time)
            self.refresh_dashboards()

    def generate(self, run: GeneratorRun, sizes: BatchSizes = BatchSizes()) -> None:
        """Append a generated batch to the bronze tables. Safe to run during an update."""
        with self._folder.lock("raw"):
            self.bronze.append_generated(run, sizes)

    def update(
        self, run_time: datetime | None = None, full_refresh: bool = False
    ) -> None:
        """Update the silver and gold tables from the bronze tables.

        A full refresh rebuilds them in a new folder with fresh checkpoints. Readers see the old
        tables until it succeeds. The old folder is then unused and left for retention cleanup.
        """
        with self._folder.lock("tables"):
            if not full_refresh:
                self.medallion.update(run_time)
                return
            folder = f"tables-{uuid.uuid4().hex[:12]}"
            with self._full_refreshes.committing(note={"folder": folder}):
                self._medallion_in(folder).update(run_time)

    def update_continuously(self, trigger_interval: str) -> None:
        """Update the silver and gold tables until any streaming query stops or fails."""
        with self._folder.lock("tables"):
            self.medallion.update()
            self.spark.streams.resetTerminated()
            queries = self.medallion.start(trigger_interval)
            try:
                self.spark.streams.awaitAnyTermination()
            finally:
                for query in queries:
                    query.stop()

    def backfill_facts(self) -> None:
        """Backfill fact rows with late-arriving customer or product dimensions.

        Safe to run during an update: that update's fact writes wait for the backfill to finish,
        and are picked up by the next backfill.
        """
        with self._folder.lock("backfill"):
            pipeline = self.medallion
            customers_df = pipeline.customers_silver.read()
            products_df = pipeline.products_silver.read()
            pipeline.fact_orders.backfill(customers_df, products_df)

    def release_products(self, corrections_df: DataFrame) -> None:
        """Release quarantined products that are valid after correction, and backfill their facts.

        The bronze tables are not modified, so this must be rerun after a full refresh.
        """
        with self._folder.lock("release"):
            QuarantineRelease(self.medallion).run(corrections_df)

    def refresh_dashboards(self) -> None:
        """Refresh both dashboards from the current tables. Safe to run during an update."""
        with self._folder.lock("dashboards"):
            pipeline = self.medallion
            order_lines = pipeline.orders_silver
            quarantine = pipeline.products_quarantine
            refreshes = [
                partial(self.sales_dashboard.refresh, pipeline.fact_orders),
                partial(self.quality_dashboard.refresh, order_lines, quarantine),
            ]
            run_concurrently(self.spark, refreshes)

    def refresh_monitors(self) -> None:
        """Refresh the monitors from the current tables. Safe to run during an update."""
        with self._folder.lock("monitors"):
            pipeline = self.medallion
            self._monitors_of(pipeline).refresh(pipeline)

    def submit_orders(
        self, requests_df: DataFrame, run_time: datetime | None = None
    ) -> None:
        """Ingest and replicate orders entered in the app; see `OrderIntake`."""
        with self._folder.lock("intake"):
            self.intake.run(requests_df, run_time)

    def replicate_orders(self, snapshot_df: DataFrame, change_log: Source) -> None:
        """Sync the replica of an external order table from its initial snapshot and change log."""
        with self._folder.lock("replica"):
            self.replica.load_once(snapshot_df)
            self.replica.update(change_log)

    def read_all(self) -> dict[str, DataFrame]:
        """Return all existing tables, dashboard datasets and metric tables, keyed by name."""
        pipeline = self.medallion
        datasets = {
            name: table.read()
            for name, table in self.bronze.tables.items()
            if table.versions()
        }
        datasets |= pipeline.read_all()
        datasets["expectation_metrics"] = pipeline.rule_counts()
        datasets |= self._monitors_of(pipeline).read_all()
        for dashboard in (self.sales_dashboard, self.quality_dashboard):
            if dashboard.datasets.versions():
                datasets |= dashboard.datasets.read()
        datasets["app_orders"] = self.intake.orders.read()
        datasets["rejected_requests"] = self.intake.rejected.read()
        if self.replica.entries.versions():
            datasets["app_orders_replica"] = self.replica.read()
        return datasets

    def register_views(self) -> None:
        """Register the current snapshots from `read_all` as temporary views for `spark.sql`."""
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(name)

    def _medallion_in(self, folder: str) -> MedallionPipeline:
        return MedallionPipeline(
            self.spark, f"{self.root}/{folder}", self.bronze.tables, self.batch_bytes
        )

    def _monitors_of(self, pipeline: MedallionPipeline) -> Monitors:
        return Monitors(self.spark, f"{pipeline.path}/monitors")
