import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import create_df, explain_plan, collect_sorted
from tillhouse.monitoring import tallies
from tillhouse.monitoring.profile import frequent_items

COUNTS_SCHEMA = "cell_id long, column_name string, value string, n long, day int"
ROUTES_SCHEMA = "cell_id long, day int, period long, window_id long, is_now boolean"
# Cell 1 maps to window 10 and cell 2 to the next window, 20. Window 30 covers both cells.
TARGETS = [(1, 10, True), (1, 20, False), (2, 20, True), (1, 30, True), (2, 30, True)]


def compute_window_tallies(spark, counts: list[tuple], top_values: int = 0):
    counts = create_df(
        spark, COUNTS_SCHEMA, [(cell, "id", value, n, 0) for cell, value, n in counts]
    )
    routes = create_df(
        spark, ROUTES_SCHEMA, [(cell, 0, 0, *target) for cell, *target in TARGETS]
    )
    return tallies.window_frequency_stats(counts, routes, top_values=top_values)


def test_unique_ids_are_aggregated_per_window(spark):
    result_df = compute_window_tallies(
        spark, [(1 + (n >= 1000), f"{n:04}", 1) for n in range(3000)]
    )
    assert collect_sorted(
        result_df, "window_id", "now", "before", "values", "total_length"
    ) == [
        (10, 1, 0, 1000, 4000),
        (20, 0, 1, 1000, 4000),
        (20, 1, 0, 2000, 8000),
        (30, 1, 0, 3000, 12000),
    ]


def test_frequency_stats_are_exact_across_shards_and_deletes(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(tallies, "_COUNTS_PER_SHARD", 20)
    monkeypatch.setattr(tallies, "_COPIES_AT_ONCE", 8)
    random_choice = random.Random(0).choice
    counts = [
        (random_choice([1, 2]), random_choice([None, "", *"abcdefghijklmnopñ"]), 1)
        for _ in range(300)
    ]
    counts += [(cell, value, -1) for cell, value, _ in counts[:200]]

    def sum_counts(window: int, is_current: bool, value: str | None) -> int:
        return sum(
            n
            for cell, v, n in counts
            if v == value and (cell, window, is_current) in TARGETS
        )

    expected = Counter(
        (
            window,
            sum_counts(window, True, value),
            sum_counts(window, False, value),
            value is None,
        )
        for window in (10, 20, 30)
        for value in {value for _, value, _ in counts}
    )
    result_df = (
        compute_window_tallies(spark, counts)
        .groupBy("window_id", "now", "before", "is_null")
        .sum("values")
    )
    assert {row[:4]: row[4] for row in result_df.collect()} == expected


@pytest.mark.parametrize("large", [9, 2**62])
def test_group_by_keys_handles_small_and_large_keys(large):
    sort_indices, group_starts = tallies._group_by_keys(
        np.array([large, 0, large, 0]), np.array([5, 7, 5, -1])
    )
    assert (sort_indices.tolist(), group_starts.tolist()) == ([3, 1, 0, 2], [0, 1, 2])


def test_frequent_items_are_derived_from_frequency_stats(spark, monkeypatch):
    monkeypatch.setattr(tallies, "_COUNTS_PER_SHARD", 100)
    counts = [
        (1, None, 9),
        (1, "é", 2),
        (2, "é", 1),
        (2, "z", 3),
        (2, "gone", 5),
        (2, "gone", -5),
    ]
    result_df = compute_window_tallies(
        spark, counts + [(1, f"{n:03}", 1) for n in range(300)], top_values=2
    )
    assert result_df.count() < 50
    top_items = frequent_items(result_df, ["window_id"], 2).collect()
    assert {window: list(map(tuple, items)) for window, items in top_items} == {
        10: [("é", 2), ("000", 1)],
        20: [("z", 3), ("é", 1)],
        30: [("z", 3), ("é", 3)],
    }


def test_ids_are_preaggregated_per_cell_before_window_fan_out():
    records = [
        {"cell_id": n % 2, "n": 1, "value": b"%04d" % n, "length": 4}
        for n in range(1000)
    ]
    counts = pa.Table.from_pylist(records).append_column(
        "time", pa.nulls(1000, pa.timestamp("us"))
    )
    cell_ids, _, value_codes, value_stats = tallies._pooled_counts(counts, top_values=2)
    assert cell_ids.tolist() == [0, 0, 0, 1, 1, 1]
    assert value_stats["values"].take(value_codes).to_pylist() == [1, 1, 498] * 2
    assert value_stats["total_length"].take(value_codes).to_pylist() == [4, 4, 1992] * 2
    assert value_stats["value"].to_pylist()[:4] == [b"0000", b"0001", b"0002", b"0003"]


def test_counts_are_sharded_without_joining_on_cell_id(spark):
    result_df = compute_window_tallies(spark, [(3, "in a cell without routes", 1)])
    assert not re.search(r"Left keys .*\bcell_id#", explain_plan(result_df))
    assert result_df.count() == 0


@pytest.mark.parametrize("large", [9, 2**62])
def test_count_unique_keys_handles_small_and_large_keys(large):
    keys, counts = tallies._count_unique_keys(
        np.array([large, 0, large, 0]), np.array([5, 7, 5, -1])
    )
    assert list(zip(*keys, counts)) == [(0, -1, 1), (0, 7, 1), (large, 5, 2)]


def test_equal_numbers_and_time_offsets_are_matched_across_shards(spark, monkeypatch):
    monkeypatch.setattr(tallies, "_COUNTS_PER_SHARD", 2)
    amounts = {1: ["-0.0", "1.5", "NaN", None, "7"], 2: ["0.0", "1.50", "NaN", None]}
    counts = [
        (cell, "amount", value, cell, 0) for cell in amounts for value in amounts[cell]
    ]
    counts += [
        (c, "time", f"1970-01-01 0{c}:0{m}:00.5", c, 0)
        for c in (1, 2)
        for m in range(6)
    ]
    routes = create_df(
        spark, ROUTES_SCHEMA, [(1, 0, 0, 20, False), (2, 0, 0, 20, True)]
    )
    routes = routes.selectExpr(
        "*", "make_timestamp_ntz(1970, 1, 1, cell_id, 0, 0) AS source_start"
    )

    paired_counts = tallies.window_numeric_counts(
        create_df(spark, COUNTS_SCHEMA, counts), routes, ["time"]
    ).collect()
    actual = [
        (row.column_name, str(row.value), row.now, row.before) for row in paired_counts
    ]
    assert sorted(actual) == sorted(
        [("amount", value, 2, 1) for value in ("0.0", "1.5", "nan", "None")]
        + [("amount", "7.0", 0, 1)]
        + [("time", str(60 * minute + 0.5), 2, 1) for minute in range(6)]
    )
