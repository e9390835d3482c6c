"""Streaming aggregations over time windows.

Running totals are held in Spark's state store, one small row per window. There is no watermark, so
late rows always update their window. Each micro-batch upserts only the windows it changed.

The state store's shuffle partition count is fixed on the first run; a few partitions are enough.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import HOUR, window_start
from tillhouse.monitoring.classification import (
    confusion_counts,
    with_classification_metrics,
)
from tillhouse.monitoring.windows import explode_windows
from tillhouse.operators.grouping import aggregate_non_null_keys
from tillhouse.plans.sales import with_sales_measures, totals
from tillhouse.plans.silver import clean_orders
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming.flows import Flow, Source


class LiveTable:
    """The materialised result of a streaming aggregation grouped by `key`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ):
        self.table = KeyedTable(spark, path, key)
        self._aggregate = aggregate

    def start(
        self, source: Source, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available rows once or, given `trigger_interval`, run until the query is stopped."""
        return Flow(
            self._aggregate(source.stream()), self.table, self.table.merge
        ).start(trigger_interval)

    def update(self, source: Source) -> None:
        self.start(source).awaitTermination()

    def read(self) -> DataFrame:
        return self.table.read()


def build_live_hourly_sales(spark: SparkSession, path: str) -> LiveTable:
    """Build a live table of sales and text issue counts per hour and channel from raw order lines."""
    key = ["hour_start", "sales_channel"]

    def aggregate(raw_orders: DataFrame) -> DataFrame:
        order_lines = with_sales_measures(clean_orders(raw_orders))
        hour = window_start(col("order_ts"), HOUR)
        agg_exprs = [*totals(), count_if("had_text_issue").alias("issue_lines")]
        return aggregate_non_null_keys(
            order_lines, "hour_start", hour, ["sales_channel"], agg_exprs
        )

    return LiveTable(spark, path, key, aggregate)


def build_live_model_quality(spark: SparkSession, path: str) -> LiveTable:
    """Build a live table of classification metrics per hour, day and model from an inference log."""
    key = ["granularity", "window_start", "model_id"]

    def aggregate(inference_log: DataFrame) -> DataFrame:
        timestamped = inference_log.filter(isnotnull("order_ts"))
        windows = timestamped.select("*", explode_windows(col("order_ts"))).groupBy(
            *key
        )
        return with_classification_metrics(
            windows.agg(*confusion_counts("prediction_label", "label"))
        )

    return LiveTable(spark, path, key, aggregate)
