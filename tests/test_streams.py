"""Stateful streams produce the same tables regardless of batching, replays or failures."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LandingDirectory,
    make_app_change,
    make_app_order,
    crashing,
    create_df,
    make_raw_order_line,
    corrupt_parquet_files,
    collect_sorted,
)
from tillhouse.sources.schemas import (
    APP_ORDER_CHANGES,
    APP_ORDERS,
    INFERENCE_LOG,
    RAW_ORDERS,
)
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.dedupe import DeduplicatedLines
from tillhouse.streaming.late_labels import RevisedModelQuality
from tillhouse.streaming.live_metrics import (
    build_live_hourly_sales,
    build_live_model_quality,
)
from tillhouse.streaming.replica import OrderReplica, StoreTotals

OLD_TIMESTAMP = "Jan 1 1900  12:00AM"


def test_deduplication_drops_late_duplicates_and_keeps_corrections(
    spark, tmp_path, path
):
    lines = [
        make_raw_order_line(),
        make_raw_order_line(order_time=None),
        make_raw_order_line(order_time=OLD_TIMESTAMP),
    ]
    landing_dir = LandingDirectory(spark, tmp_path, RAW_ORDERS)
    landing_dir.deliver(*lines, *lines)
    DeduplicatedLines(spark, path).update(landing_dir)

    duplicate_after_cleaning = make_raw_order_line(email="ANA@shop.example", load_no=5)
    correction = make_raw_order_line(quantity="3")
    late_line = make_raw_order_line(order_ref="L2", order_time=OLD_TIMESTAMP)
    landing_dir.deliver(
        *lines, duplicate_after_cleaning, correction, late_line, late_line
    )
    restarted = DeduplicatedLines(spark, path)
    restarted.update(landing_dir)
    actual = collect_sorted(restarted.read(), "order_id", "quantity")
    assert actual == [("L1", 2), ("L1", 2), ("L1", 2), ("L1", 3), ("L2", 2)]


def test_batch_prunes_day_partitions_and_cleans_up_scratch_files(spark, tmp_path, path):
    landing_dir = LandingDirectory(spark, tmp_path, RAW_ORDERS)
    lines = DeduplicatedLines(spark, path)
    landing_dir.deliver(
        make_raw_order_line(), make_raw_order_line(order_time=OLD_TIMESTAMP)
    )
    lines.update(landing_dir)
    corrupt_parquet_files(*Path(lines.table.version_path(1)).glob("day=-*"))
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())

    landing_dir.deliver(make_raw_order_line(), make_raw_order_line(order_ref="L2"))
    lines.update(landing_dir)
    assert collect_sorted(lines.table.appended(2), "order_id") == [("L2",)]
    assert set(scratch_dir.iterdir()) == paths_before


def test_late_labels_update_windows_exactly_once_in_any_order(spark, tmp_path, path):
    def make_inference(order_id: str, hour: int, label: int | None) -> dict:
        prediction = {
            "order_ts": datetime(2026, 1, 5, hour),
            "model_id": "m",
            "prediction_label": 1,
        }
        return {"order_id": order_id, "label": label} | prediction

    def make_status_update(change_id: int, order_id: str, status: str) -> dict:
        return make_app_change(change_id, "update", order_id, order_status=status)

    landing_dir = LandingDirectory(spark, tmp_path, APP_ORDER_CHANGES)
    interrupted = RevisedModelQuality(spark, path)
    inferences = [
        make_inference("A", 9, None),
        make_inference("B", 10, 0),
        make_inference("C", 11, None),
    ]
    interrupted.load_once(create_df(spark, INFERENCE_LOG, inferences))
    landing_dir.deliver(
        make_status_update(5, "A", "Devolución"),
        make_status_update(6, "B", "Devolución"),
        make_status_update(7, "X", "Venta"),
    )
    with crashing(interrupted.outcomes, "merge"):
        interrupted.update(landing_dir)

    landing_dir.deliver(
        make_status_update(1, "A", "Venta"),
        make_status_update(6, "B", "Devolución"),
        make_status_update(8, "B", "Venta"),
    )
    resumed = RevisedModelQuality(spark, path)
    resumed.update(landing_dir)
    hourly_df = resumed.read().filter("granularity = '1 hour'")
    columns = (
        F.hour("window_start"),
        "tp",
        "fp",
        "unjudged",
        "labels_added",
        "labels_changed",
    )
    assert collect_sorted(hourly_df, *columns) == [
        (9, 1, 0, 0, 1, 0),
        (10, 0, 1, 0, 0, 0),
        (11, 0, 0, 1, 0, 0),
    ]
    assert spark.read.parquet(resumed.metrics.version_path(2)).count() == 2


@pytest.mark.parametrize("when", ["before", "after"])
def test_hourly_sales_count_late_lines_exactly_once_after_crash(
    spark, tmp_path, path, when
):
    landing_dir = LandingDirectory(spark, tmp_path, RAW_ORDERS)
    landing_dir.deliver(
        make_raw_order_line(),
        make_raw_order_line(order_time=OLD_TIMESTAMP),
        make_raw_order_line(order_time=None),
    )
    interrupted = build_live_hourly_sales(spark, path)
    with crashing(interrupted.table, "merge", when):
        interrupted.update(landing_dir)

    landing_dir.deliver(
        make_raw_order_line(order_time=OLD_TIMESTAMP, s_item_name="two  spaces")
    )
    resumed = build_live_hourly_sales(spark, path)
    resumed.update(landing_dir)
    assert collect_sorted(resumed.read()) == [
        (datetime(1900, 1, 1), "offline", 2, 4, 20, 1),
        (datetime(2026, 1, 5, 14), "offline", 1, 2, 10, 0),
    ]


def test_model_quality_is_updated_in_place(spark, tmp_path, path):
    landing_dir = LandingDirectory(spark, tmp_path, INFERENCE_LOG)
    inference = {
        "order_id": "A",
        "order_ts": datetime(2026, 1, 5, 9),
        "model_id": "m",
        "label": 1,
    }
    for prediction in (1, 0, None):
        landing_dir.deliver(inference | {"prediction_label": prediction})
        build_live_model_quality(spark, path).update(landing_dir)
    quality_df = build_live_model_quality(spark, path).read()
    actual = collect_sorted(quality_df, "granularity", "tp", "fn", "unjudged", "recall")
    assert actual == [("1 day", 1, 1, 1, 0.5), ("1 hour", 1, 1, 1, 0.5)]


def test_replica_ignores_stale_changes(spark, tmp_path, path):
    snapshot_df = create_df(
        spark,
        APP_ORDERS,
        [make_app_order("A"), make_app_order("B"), make_app_order("untouched")],
    )
    newer = [
        make_app_change(5, "update", "A", store_name="NEW"),
        make_app_change(6, "delete", "B"),
    ]
    older = [
        make_app_change(1, "update", "A", store_name="OLD"),
        make_app_change(2, "update", "B"),
    ]
    landing_dir = LandingDirectory(spark, tmp_path, APP_ORDER_CHANGES)
    for changes in (newer, older, newer):
        landing_dir.deliver(*changes)
        replica = OrderReplica(spark, path)
        replica.entries.compact_every = 1
        replica.load_once(snapshot_df)
        replica.update(landing_dir)
        actual = collect_sorted(replica.read(), "order_id", "store_name")
        assert actual == [("A", "NEW"), ("untouched", "CENTRO")]


def test_store_totals_retract_old_values_exactly_once(spark, tmp_path, path):
    store_change = make_app_change(
        5, "update", "A", store_name=None, order_amount=Decimal(7)
    )
    landing_dir = LandingDirectory(spark, tmp_path, APP_ORDER_CHANGES)
    landing_dir.deliver(
        store_change, make_app_change(6, "insert", "C", store_name="PASSING")
    )
    interrupted = StoreTotals(spark, path)
    interrupted.load_once(
        create_df(spark, APP_ORDERS, [make_app_order("A"), make_app_order("B")])
    )
    with crashing(interrupted.replica, "apply"):
        interrupted.update(landing_dir)

    landing_dir.deliver(
        store_change,
        make_app_change(1, "delete", "A"),
        make_app_change(7, "delete", "C"),
    )
    resumed = StoreTotals(spark, path)
    resumed.update(landing_dir)
    assert collect_sorted(resumed.read()) == [
        (None, 0, 0, 1, 7),
        ("CENTRO", 2, 20, 1, 10),
    ]
