"""Tests for physical plan properties that affect performance at scale but not query results."""

import hashlib
import re

import pytest

from tests.support import explain_plan
from tillhouse.plans import app_orders
from tillhouse.queries import common, quality, sales
from tillhouse.sources.inputs import read_input

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize("build", [common.clean_lines, common.fact_rows])
def test_cleaning_and_join_codegen_stays_below_jit_limit(
    spark, data_dir, setting, build
):
    setting("spark.sql.adaptive.enabled", False)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(build(spark, data_dir), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_cleaning_uses_no_shuffles_or_python_udfs(spark, data_dir):
    for df in common.load_clean_tables(spark, data_dir):
        assert not re.search("Exchange|Python|Arrow", explain_plan(df))


def test_report_prunes_columns_and_shuffles_only_aggregates(spark, data_dir):
    plan = explain_plan(quality.quality_kpi(spark, data_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = {
        "order_ref",
        "quantity",
        "f_order_amount",
        "s_item_name",
        "s_item_category",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert "IsNotNull(order_ref)" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_joins_respect_broadcast_threshold(spark, data_dir, without_broadcast):
    for df in (common.fact_rows(spark, data_dir), sales.top_stores(spark, data_dir)):
        assert not re.search("Broadcast|Cartesian", explain_plan(df))


def test_latest_change_per_order_applies_group_limit_before_shuffle(spark, data_dir):
    latest_df = app_orders.last_changes(
        read_input(spark, data_dir, "app_order_changes")
    )
    assert re.search(r"WindowGroupLimit .* Partial", explain_plan(latest_df, "simple"))
