"""Monitors for the fact table over time, the product dimension and the return predictions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.totals import sum_columns
from tillhouse.monitoring import definitions
from tillhouse.monitoring.classification import OUTCOMES
from tillhouse.monitoring.snapshot_monitor import SnapshotMonitor
from tillhouse.monitoring.window_monitor import WHOLE_TABLE, WindowMonitor
from tillhouse.operators.joins import union_all
from tillhouse.sources import schemas
from tillhouse.sources.tables import VERSION
from tillhouse.streaming.medallion import MedallionPipeline


class Monitors:
    """Maintains profile and drift tables for each monitored table under `<path>/<table name>`."""

    def __init__(self, spark: SparkSession, path: str):
        self.facts = WindowMonitor(
            spark,
            f"{path}/fact_orders",
            schemas.FACT_ORDERS,
            definitions.FACT_WINDOWS,
            definitions.FACT_FULL_METRICS,
        )
        self.products = SnapshotMonitor(spark, f"{path}/products_silver", top_values=10)
        self.predictions = WindowMonitor(
            spark,
            f"{path}/return_predictions",
            schemas.INFERENCE_LOG,
            definitions.INFERENCE_WINDOWS,
            definitions.INFERENCE_FULL_METRICS,
        )

    def refresh(self, pipeline: MedallionPipeline) -> None:
        run_concurrently(
            pipeline.spark,
            [
                partial(self.facts.refresh, pipeline.fact_orders),
                partial(self.products.refresh, pipeline.products_silver.read()),
                partial(self.predictions.refresh, pipeline.return_predictions),
            ],
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Return the existing `<table>_profile_metrics` and `<table>_drift_metrics` tables."""
        return {
            f"{name}_{kind}_metrics": df for name, kind, df in self._metric_tables()
        }

    def all_metrics(self) -> DataFrame:
        """Union all metric tables, labelling each row with `table_name` and `metric_table`."""
        return union_all(
            df.select(
                lit(name).alias("table_name"), lit(kind).alias("metric_table"), "*"
            )
            for name, kind, df in self._metric_tables()
        )

    def tallies(self) -> DataFrame:
        """Return the latest unsliced counts as `measure` and `value`, by `table_name` and window.

        The measures are `rows`, a null count named after each column, and the four confusion
        matrix counts.
        """
        window_cols = ["granularity", "window_start"]

        def get_row_and_null_counts(
            profile_df: DataFrame, reference_col: str, *key_cols: str
        ) -> DataFrame:
            row_counts_df = profile_df.filter(col("column_name") == reference_col)
            row_counts_df = row_counts_df.select(
                *key_cols, lit("rows"), "row_count"
            ).toDF(*key_cols, "measure", "value")
            return row_counts_df.union(
                profile_df.select(*key_cols, "column_name", "null_count")
            )

        fact_profile_df = self.facts.profile_metrics.read().filter(
            col("slice_key") == "all"
        )
        model_profile_df = self.predictions.profile_metrics.read().filter(
            col("column_name") == WHOLE_TABLE
        )
        outcomes_df = model_profile_df.groupBy(window_cols).agg(*sum_columns(*OUTCOMES))
        counts_by_table = {
            "fact_orders": get_row_and_null_counts(
                fact_profile_df, "order_id", *window_cols
            ),
            "products_silver": get_row_and_null_counts(
                self.products.latest_profile(), "item"
            ),
            "return_predictions": outcomes_df.unpivot(
                window_cols, list(OUTCOMES), "measure", "value"
            ),
        }
        return union_all(
            df.select(lit(name).alias("table_name"), "*")
            for name, df in counts_by_table.items()
        )

    def _metric_tables(self) -> Iterator[tuple[str, str, DataFrame]]:
        """Yield existing metric tables. Product metrics have a `refresh_no` instead of a window."""
        window_monitors = {
            "fact_orders": self.facts,
            "return_predictions": self.predictions,
        }
        for name, monitor in {
            **window_monitors,
            "products_silver": self.products,
        }.items():
            tables = {
                "profile": monitor.profile_metrics,
                "drift": monitor.drift_metrics,
            }
            for kind, table in tables.items():
                if not table.versions():
                    continue
                if name in window_monitors:
                    yield name, kind, table.read()
                else:
                    yield name, kind, table.appended().withColumnRenamed(
                        VERSION, "refresh_no"
                    )
