import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayname, least, lit, size
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    crashing,
    create_df,
    explain_plan,
    corrupt_parquet_files,
    collect_sorted,
)
from tillhouse.functions.times import DAY, HOUR, WEEK
from tillhouse.monitoring.alerts import drift_alerts
from tillhouse.monitoring.snapshot_monitor import SnapshotMonitor
from tillhouse.monitoring.window_monitor import MetricConfig, WindowMonitor
from tillhouse.monitoring.windows import WindowConfig
from tillhouse.queries import monitors
from tillhouse.sources import schemas
from tillhouse.sources.revisable_table import RevisableTable
from tillhouse.sources.tables import AppendTable

SALES_SCHEMA = (
    "time timestamp_ntz, id string, channel string, colour string, amount int"
)
MONDAY = datetime(2026, 1, 5)
MONITORED_COLUMNS = ("time", "id", "colour", "amount")
FULL_COVERAGE = MetricConfig(
    profile=MONITORED_COLUMNS,
    drift=MONITORED_COLUMNS,
    frequent=MONITORED_COLUMNS,
    top_values=2,
)


def create_sales_df(spark, hours: list[int], seed: int = 0):
    """Create six random sales for each hour offset from MONDAY."""
    choice = random.Random(seed).choice
    records = [
        (
            MONDAY + timedelta(hours=hour, minutes=minute),
            choice([None, f"{seed}-{hour}-{minute}"]),
            choice([None, "web"]),
            choice([None, "", "red", "blue"]),
            choice([None, -2500, 0, 5, 1999]),
        )
        for hour in hours
        for minute in range(6)
    ]
    return create_df(spark, SALES_SCHEMA, records)


def create_monitor(
    spark, path, granularities=(HOUR, DAY), cover=FULL_COVERAGE, slices=("channel",)
):
    window_config = WindowConfig("time", granularities, slices)
    return WindowMonitor(
        spark, path, StructType.fromDDL(SALES_SCHEMA), window_config, cover
    )


def test_incremental_refresh_with_crash_matches_full_refresh(spark, path):
    table = AppendTable(spark, f"{path}/sales")
    granularities = (HOUR, DAY, WEEK)
    incremental = create_monitor(spark, f"{path}/in_steps", granularities)
    table.append(create_sales_df(spark, [30, 31, 100, 200], seed=1))
    incremental.refresh(table)

    # Late-arriving rows: before the first window, between two windows, and in an existing window.
    table.append(create_sales_df(spark, [2, 60, 31], seed=2))
    with crashing(incremental.drift_metrics, "merge"):
        incremental.refresh(table)
    table.append(create_sales_df(spark, [400], seed=3))
    incremental.refresh(table)

    full = create_monitor(spark, f"{path}/at_once", granularities)
    full.refresh(table)
    for metric_table in ("profile_metrics", "drift_metrics"):
        assert_same_rows(
            *(
                getattr(monitor, metric_table).read().toArrow()
                for monitor in (incremental, full)
            )
        )


def test_refresh_rewrites_only_affected_windows_and_their_successors(spark, path):
    table = AppendTable(spark, f"{path}/sales")
    monitor = create_monitor(
        spark, f"{path}/monitor", (HOUR,), MetricConfig(drift=("colour",)), slices=()
    )
    for hours in ([1, 2, 5, 6], [2]):
        table.append(create_sales_df(spark, hours))
        monitor.refresh(table)
    monitor.refresh(table)
    assert monitor.drift_metrics.versions() == [1, 2]
    rewritten_df = spark.read.parquet(monitor.drift_metrics.version_path(2))
    assert collect_sorted(rewritten_df, F.hour("window_start")) == [(2,), (5,)]


def test_refresh_reads_only_required_day_partitions(spark, path):
    table = AppendTable(spark, f"{path}/sales")
    monitor = create_monitor(
        spark, f"{path}/monitor", cover=MetricConfig(drift=("colour",)), slices=()
    )
    table.append(create_sales_df(spark, [24 * day for day in range(7)]))
    monitor.refresh(table)

    monday_epoch_day = (MONDAY - datetime(1970, 1, 1)).days
    for day in (0, 1, 5, 6):
        corrupt_parquet_files(
            Path(monitor.value_counts.version_path(1), f"day={monday_epoch_day + day}")
        )
    corrupt_parquet_files(table.version_path(1))
    table.append(create_sales_df(spark, [24 * 3]))
    monitor.refresh(table)
    changed_df = monitor.drift_metrics.read().filter(
        "granularity = '1 day' AND count_delta != 0"
    )
    assert collect_sorted(changed_df, dayname("window_start"), "count_delta") == [
        ("Fri", -6),
        ("Thu", 6),
    ]


def test_incremental_refresh_after_row_updates_matches_full_refresh(spark, path):
    table = RevisableTable(spark, f"{path}/sales", StructType.fromDDL(SALES_SCHEMA))
    incremental, full = (
        create_monitor(spark, f"{path}/{name}") for name in ("following", "fresh")
    )
    table.append(create_sales_df(spark, [1, 2, 30, 60]))
    incremental.refresh(table)
    red_df = table.stored_rows().filter("colour = 'red' AND day(time) != 6")
    table.revise(
        red_df.union(red_df).withColumns({"colour": lit("green"), "amount": lit(7)}),
        red_df,
    )
    incremental.refresh(table)

    full.absorb(table.read())
    for metric_table in ("profile_metrics", "drift_metrics"):
        assert_same_rows(
            *(
                getattr(monitor, metric_table).read().toArrow()
                for monitor in (incremental, full)
            )
        )


def test_only_significant_drift_raises_alerts(spark, path):
    rng = random.Random(11)

    def generate_day(day_offset: int, num_rows: int, shifted: bool) -> list[tuple]:
        timestamp = MONDAY + timedelta(day_offset)
        colours = "rrrb" if shifted else "rb"
        amounts = (rng.randrange(100) + 30 * shifted for _ in range(num_rows))
        return [
            (timestamp, None, None, rng.choice(colours), amount) for amount in amounts
        ]

    records = (
        generate_day(0, 600, False)
        + generate_day(1, 600, False)
        + generate_day(2, 600, True)
        + generate_day(3, 3, False)
    )
    monitor = create_monitor(
        spark, path, (DAY,), MetricConfig(drift=("colour", "amount")), slices=()
    )
    monitor.absorb(create_df(spark, SALES_SCHEMA, records))
    alerts_df = drift_alerts(monitor.drift_metrics.read())
    assert collect_sorted(
        alerts_df, dayname("window_start"), "column_name", "test"
    ) == [
        ("Wed", "amount", "ks"),
        ("Wed", "colour", "chi_square"),
    ]


def test_fact_drift_alerts_fire_only_on_day_of_price_change(spark, samples):
    alerts_df = monitors.fact_drift_alerts(spark, str(samples / "sf0.1"))
    price_alerts_df = alerts_df.filter(
        "slice_key = 'all' AND column_name = 'unit_price'"
    )
    assert (MONDAY,) in collect_sorted(price_alerts_df, "window_start")
    assert set(
        collect_sorted(alerts_df.filter("slice_key = 'all'"), "window_start")
    ) == {(MONDAY,)}


def test_snapshot_monitor_retains_profile_history_and_computes_drift(spark, path):
    schema = "colour string, price int"
    monitor = SnapshotMonitor(spark, path)
    with crashing(monitor.profile_metrics, "append"):
        monitor.refresh(create_df(spark, schema, [("red", 1), ("gone", 3)]))
    monitor.refresh(
        create_df(spark, schema, [("red", 1), ("red", 2), (None, 5001), ("", None)])
    )

    columns = (
        "commit_version",
        "column_name",
        "row_count",
        "distinct_count",
        "p50",
        "max_length",
    )
    assert collect_sorted(monitor.profile_metrics.appended(), *columns) == [
        (1, "colour", 2, 2, None, 4),
        (1, "price", 2, 2, 1, None),
        (2, "colour", 4, 2, None, 3),
        (2, "price", 4, 3, 2, None),
    ]
    columns = (
        "column_name",
        "count_delta",
        "null_rate_delta",
        "tv_distance",
        "ks",
        "wasserstein",
    )
    assert collect_sorted(monitor.drift_metrics.read(), *columns) == [
        ("colour", 2, 0.25, 0.5, None, None),
        (
            "price",
            2,
            0.25,
            None,
            pytest.approx(1 / 3),
            pytest.approx(1 / 6 + 1 / 6 + 4998 / 3),
        ),
    ]


@pytest.fixture(scope="module")
def metrics(spark, data_dir):
    return monitors.monitor_full_metric_tables(spark, data_dir)


def test_full_metric_tables_cover_every_column_of_all_three_monitors(metrics):
    columns_by_table = {
        "fact_orders": schemas.FACT_ORDERS.names,
        "products_silver": schemas.PRODUCTS_SILVER.names,
        "return_predictions": set(schemas.INFERENCE_LOG.names) - {"model_id"},
    }
    actual_df = metrics.select("table_name", "metric_table", "column_name").distinct()
    assert set(actual_df.collect()) == {("return_predictions", "profile", ":table")} | {
        (table, metric_table, column)
        for table, columns in columns_by_table.items()
        for metric_table in ("profile", "drift")
        for column in columns
    }


def test_every_column_has_distance_p_value_and_frequent_items(metrics):
    drift_df = metrics.filter("metric_table = 'drift'")
    comparable_df = drift_df.filter(
        "test = 'chi_square' OR values_now * values_before > 0"
    )
    is_in_range = col("distance").between(0, 1 + 1e-9) & col("p_value").between(0, 1)
    assert collect_sorted(comparable_df.select(is_in_range).distinct()) == [(True,)]
    columns = ["table_name", "column_name"]
    assert collect_sorted(comparable_df.select(columns).distinct()) == collect_sorted(
        drift_df.select(columns).distinct()
    )

    populated_df = metrics.filter("metric_table = 'profile' AND null_count < row_count")
    has_expected_item_count = size("frequent_items") == least("distinct_count", lit(10))
    assert collect_sorted(populated_df.select(has_expected_item_count).distinct()) == [
        (True,)
    ]


def test_chi_square_includes_every_category_when_counts_are_identical(spark, path):
    ids_by_day = {0: range(200), 1: range(100, 300)}
    records = [
        (MONDAY + timedelta(day), str(n), None, None, 0)
        for day in ids_by_day
        for n in ids_by_day[day]
    ]
    monitor = create_monitor(
        spark, path, (DAY,), MetricConfig(drift=("id",)), slices=()
    )
    monitor.absorb(create_df(spark, SALES_SCHEMA, records))
    columns = ("distance", "statistic", "degrees_of_freedom")
    assert collect_sorted(monitor.drift_metrics.read(), *columns) == [
        pytest.approx((0.5, 200, 299))
    ]
    assert not re.search(r"Keys .*\bvalue#", explain_plan(monitor._measure(since=0)))


def test_numeric_drift_without_broadcast_avoids_shuffling_replicated_values(
    spark, path, without_broadcast
):
    records = [
        (MONDAY + timedelta(day, minutes=n), None, None, None, n)
        for day in (0, 1)
        for n in range(100 * day, 100 * day + 200)
    ]
    monitor = create_monitor(
        spark, path, (DAY,), MetricConfig(drift=("time", "amount")), slices=()
    )
    monitor.absorb(create_df(spark, SALES_SCHEMA, records))
    assert collect_sorted(
        monitor.drift_metrics.read(), "wasserstein", "distance", "statistic"
    ) == [
        pytest.approx((100, 0.5, 5)),
        pytest.approx((6000, 0.5, 5)),
    ]
    assert not re.search(r"Keys .*\bvalue#", explain_plan(monitor._measure(since=0)))
