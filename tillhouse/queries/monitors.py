"""Queries that refresh a monitor and return its stored metrics."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.times import DAY
from tillhouse.jobs.monitors import Monitors
from tillhouse.monitoring import definitions
from tillhouse.monitoring.alerts import drift_alerts
from tillhouse.monitoring.definitions import FACT_COLUMNS, FACT_WINDOWS, TICKET_COLUMNS
from tillhouse.monitoring.snapshot_monitor import SnapshotMonitor, drift_by_load
from tillhouse.monitoring.window_monitor import MetricConfig, WindowMonitor
from tillhouse.operators.joins import union_all
from tillhouse.plans import silver
from tillhouse.plans.facts import deduplicate_by_ticket
from tillhouse.plans.predictions import return_predictions
from tillhouse.queries.common import clean_lines, clean_products, fact_rows, stored
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import new_scratch_path

_PROFILE = """
    column_name row_count null_count distinct_count min_value max_value mean stddev p25 p50 p75
    mean_length
    """.split()
_COMPARISON = [*FACT_WINDOWS.key, "column_name", "prev_window_start"]


def fact_orders_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every fact column per hour and day, overall and by channel and payment method.

    Returns one row per window, slice and column. All metrics are exact. The same refresh also
    writes drift metrics for all columns.
    """
    monitor = _build_fact_monitor(
        spark, data_dir, MetricConfig(profile=FACT_COLUMNS, drift=FACT_COLUMNS)
    )
    return monitor.profile_metrics.read().select(*FACT_WINDOWS.key, *_PROFILE)


def fact_drift_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure window-over-window drift in the categorical fact columns.

    Each window is compared with the previous non-empty window in its slice, using total variation
    distance, Jensen-Shannon divergence, population stability index and chi-square.
    """
    monitor = _build_fact_monitor(
        spark, data_dir, MetricConfig(drift=definitions.FACT_CATEGORICAL_COLUMNS)
    )
    metrics = ("tv_distance", "js_divergence", "psi", "chi_square")
    return monitor.drift_metrics.read().select(*_COMPARISON, *metrics)


def fact_drift_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure window-over-window drift in the numeric fact columns.

    Each window is compared with the previous non-empty window in its slice. The
    Kolmogorov-Smirnov and Wasserstein distances are exact, without binning.
    """
    monitor = _build_fact_monitor(
        spark, data_dir, MetricConfig(drift=definitions.FACT_NUMERIC_COLUMNS)
    )
    metrics = ("count_delta", "null_rate_delta", "mean_delta", "ks", "wasserstein")
    return monitor.drift_metrics.read().select(*_COMPARISON, *metrics)


def fact_drift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window-over-window drift distance and significance for every fact column.

    Numeric columns and the timestamp (as an offset within its window) use the Kolmogorov-Smirnov
    test. All other columns use total variation distance and the chi-square test. Values are not
    binned or pooled.
    """
    monitor = _build_fact_monitor(spark, data_dir, MetricConfig(drift=FACT_COLUMNS))
    metrics = ("test", "distance", "statistic", "degrees_of_freedom", "p_value")
    return monitor.drift_metrics.read().select(*_COMPARISON, *metrics)


def fact_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of the main fact text columns per window and slice.

    Counts are exact, nulls are excluded, and ties are broken by value in code point order.
    """
    metric_config = MetricConfig(frequent=definitions.FACT_MAIN_TEXT_COLUMNS)
    key_columns = [*FACT_WINDOWS.key, "column_name"]
    profiles = _build_fact_monitor(
        spark, data_dir, metric_config
    ).profile_metrics.read()
    items = profiles.select(
        *key_columns, posexplode("frequent_items").alias("position", "item")
    )
    return items.select(
        *key_columns, (col("position") + 1).alias("value_rank"), "item.*"
    )


def fact_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for large, statistically significant day-over-day drift in fact columns.

    Returns one row per day, slice and column with distance >= 0.05 and p-value < 0.0001.
    Ticket-level columns, such as the store, are tested after deduplicating by ticket.
    """
    windows = replace(FACT_WINDOWS, granularities=(DAY,))
    monitored_columns = (
        definitions.FACT_NUMERIC_COLUMNS + definitions.FACT_CATEGORICAL_COLUMNS
    )
    facts = fact_rows(spark, data_dir, keep=["s_order_id"])
    facts = facts.select(
        "s_order_id", "order_id", windows.time_column, *monitored_columns
    )
    facts = stored(facts, "fact_orders").read()

    def compute_drift(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        path = new_scratch_path(spark, "fact_monitor")
        monitor = WindowMonitor(
            spark, path, df.schema, windows, MetricConfig(drift=columns)
        )
        monitor.absorb(df)
        return monitor.drift_metrics.read()

    tickets = deduplicate_by_ticket(facts, [windows.time_column, *TICKET_COLUMNS])
    line_columns = tuple(
        name for name in monitored_columns if name not in TICKET_COLUMNS
    )
    tasks = [
        partial(compute_drift, tickets, TICKET_COLUMNS),
        partial(compute_drift, facts, line_columns),
    ]
    alerts = drift_alerts(union_all(run_concurrently(spark, tasks)))
    return alerts.select(*_COMPARISON, "test", "distance", "p_value", "mean_delta")


def products_snapshot_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every column in the silver products table.

    Each refresh is appended to the profile table and compared with the previous one.
    """
    monitor = SnapshotMonitor(spark, new_scratch_path(spark, "products_monitor"))
    monitor.refresh(stored(clean_products(spark, data_dir), "products_silver").read())
    return monitor.latest_profile().select(*_PROFILE)


def products_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift that each load introduces in the silver products table.

    Returns one row per column and load after the first. `distance` is Kolmogorov-Smirnov for
    prices and total variation for text.
    """
    raw = read_input(spark, data_dir, "raw_products")
    drift = drift_by_load(
        silver.clean_products(raw, keep=["load_no"]), raw.select("load_no")
    )
    return stored(drift, "products_drift_metrics").read()


def monitor_full_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all profile and drift metrics from the three monitors, with significance tests.

    Products are profiled before and after their latest load to provide a baseline for drift.
    """
    monitors = Monitors(spark, new_scratch_path(spark, "monitors"))
    raw = read_input(spark, data_dir, "raw_products")

    def refresh_products() -> None:
        latest_load = raw.agg(F.max("load_no")).first()[0]
        monitors.products.refresh(
            silver.clean_products(raw.filter(col("load_no") < latest_load))
        )
        monitors.products.refresh(silver.clean_products(raw))

    def refresh_monitor(monitor: WindowMonitor, df: DataFrame, table_name: str) -> None:
        monitor.refresh(stored(df, table_name))

    predictions = return_predictions(clean_lines(spark, data_dir))
    run_concurrently(
        spark,
        [
            partial(
                refresh_monitor,
                monitors.facts,
                fact_rows(spark, data_dir),
                "fact_orders",
            ),
            partial(
                refresh_monitor, monitors.predictions, predictions, "return_predictions"
            ),
            refresh_products,
        ],
    )
    return monitors.all_metrics()


def _build_fact_monitor(
    spark: SparkSession, data_dir: str, cover: MetricConfig
) -> WindowMonitor:
    """Write the required fact columns to a table and return a monitor refreshed from it."""
    required_columns = (FACT_WINDOWS.time_column, *FACT_WINDOWS.slices, *cover.columns)
    facts = stored(
        fact_rows(spark, data_dir).select(*dict.fromkeys(required_columns)),
        "fact_orders",
    )
    path = new_scratch_path(spark, "fact_monitor")
    monitor = WindowMonitor(spark, path, facts.schema, FACT_WINDOWS, cover)
    monitor.refresh(facts)
    return monitor
