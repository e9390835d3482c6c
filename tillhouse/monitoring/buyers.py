"""Count distinct buyers per time window. Unlike other totals, these counts are not additive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    min_by,
)
from pyspark.sql.types import StructType

from tillhouse.functions.rows import explode_variants
from tillhouse.functions.statistics import safe_divide
from tillhouse.functions.times import DAY, HOUR, window_start
from tillhouse.functions.totals import money_sum, sum_columns
from tillhouse.monitoring.sketches import distinct_sketch
from tillhouse.monitoring.windows import explode_windows
from tillhouse.operators.grouping import aggregate_non_null_keys
from tillhouse.sources.daily_table import (
    DailyTable,
    to_day_partition,
    collect_distinct_days,
)
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.tables import VERSION, AppendTable

WINDOW_KEY = ["granularity", "window_start"]

_BUYER_HOURLY_SCHEMA = """
    hour_start timestamp_ntz, email string, row_count long, amount decimal(24,2),
    min_amount decimal(14,2), max_amount decimal(14,2), day int
    """


def hourly_buyer_sketches(order_lines: DataFrame, precision: int = 14) -> DataFrame:
    """Per hour, count the order lines with a buyer and build a buyer HLL sketch (at most 16 KB)."""
    hour = window_start(col("order_ts"), HOUR)
    aggregates = [
        count("*").alias("lines"),
        distinct_sketch("email", precision).alias("sketch"),
    ]
    return aggregate_non_null_keys(
        order_lines.filter(isnotnull("email")), "hour_start", hour, [], aggregates
    )


def estimate_distinct_buyers(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct buyers per hour, per day and over all time."""
    hour = col("hour_start")
    window_starts = {
        HOUR: hour,
        DAY: window_start(hour, DAY),
        "all": lit(None).cast("timestamp_ntz"),
    }
    windows = explode_variants(
        {"granularity": lit(name), "window_start": start}
        for name, start in window_starts.items()
    )
    buyer_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
    return (
        hourly_sketches.select(windows, "lines", "sketch")
        .groupBy(WINDOW_KEY)
        .agg(*sum_columns("lines"), buyer_count)
    )


class BuyerMonitor:
    """Incrementally maintains exact buyer counts, amounts and late row counts per hour and day.

    Each refresh aggregates new cleaned order lines by hour and buyer and appends the result. It
    then reads back only the affected day partitions and upserts only the affected windows. A
    refresh is identified by the latest order lines table version it processed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.metrics = KeyedTable(spark, f"{path}/window_metrics", WINDOW_KEY)
        self._visits = DailyTable(
            spark, f"{path}/visits", StructType.fromDDL(_BUYER_HOURLY_SCHEMA)
        )

    def refresh(self, order_lines: AppendTable) -> None:
        version = order_lines.last_version()
        if not self._visits.has_version(version):
            new_lines = order_lines.change_feed(
                self._visits.first_missing_version(), version
            )
            self._visits.append(_visits(new_lines), version)
        if self.metrics.has_version(version):
            return

        start_version = self.metrics.first_missing_version()
        hourly_totals = self._visits.on_days(
            collect_distinct_days(self._visits.appended(start_version))
        )
        metrics = _window_metrics(
            hourly_totals.select("*", explode_windows(col("hour_start")))
        )
        self.metrics.merge(
            metrics.filter(col("last_refresh") >= start_version), version
        )


def _visits(order_lines: DataFrame) -> DataFrame:
    hour = window_start(col("order_ts"), HOUR).alias("hour_start")
    hourly_totals = (
        order_lines.filter(isnotnull("order_ts"))
        .groupBy(hour, "email")
        .agg(
            count("*").alias("row_count"),
            money_sum("order_amount").alias("amount"),
            F.min("order_amount").alias("min_amount"),
            F.max("order_amount").alias("max_amount"),
        )
    )
    return hourly_totals.withColumn("day", to_day_partition(col("hour_start")))


def _window_metrics(hourly_totals: DataFrame) -> DataFrame:
    aggregates = [
        *sum_columns("row_count", "amount"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
    ]
    window_totals = (
        hourly_totals.groupBy(*WINDOW_KEY, VERSION)
        .agg(*aggregates)
        .groupBy(WINDOW_KEY)
        .agg(
            *aggregates,
            F.min(VERSION).cast("int").alias("first_refresh"),
            F.max(VERSION).cast("int").alias("last_refresh"),
            (F.sum("row_count") - min_by("row_count", VERSION)).alias("late_rows"),
        )
    )
    buyer_counts = hourly_totals.groupBy(WINDOW_KEY).agg(
        count_distinct("email").alias("buyers")
    )
    return window_totals.join(buyer_counts, WINDOW_KEY).select(
        *WINDOW_KEY,
        "row_count",
        safe_divide(col("amount"), col("row_count")).alias("mean_amount"),
        *"min_amount max_amount buyers first_refresh last_refresh late_rows".split(),
    )
