"""Test that approximate and sampling queries stay within their stated bounds of the exact result."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_df,
    index_by_key,
    collect_sorted,
)
from tillhouse.monitoring.sketches import sketch_profile
from tillhouse.operators.frequent import heavy_hitters
from tillhouse.queries import quality, sales


def assert_estimates_within_tolerance(actual, expected, key, column, tolerance):
    assert_same_rows(actual.drop_columns(column), expected.drop_columns(column))
    expected_by_key = index_by_key(expected, *key)
    for row_key, row in index_by_key(actual, *key).items():
        exact = expected_by_key[row_key][column]
        assert abs(row[column] - exact) <= (
            max(2, tolerance * exact) if exact else 0
        ), row_key


@pytest.fixture(params=["odd rows", "many rows"])
def folder(request, data_dir, samples) -> str:
    """Return each data directory, including the largest sample as sketches are exact on small data."""
    return data_dir if request.param == "odd rows" else str(samples / "sf0.1")


def test_raw_profile_is_exact_except_for_distinct_counts(spark, folder):
    actual = quality.raw_orders_profile_approx(spark, folder).toArrow()
    expected = run_reference_query("raw_orders_profile_exact", folder)
    assert_estimates_within_tolerance(
        actual, expected, ["column_name"], "distinct_count", 0.05
    )


def test_empty_table_profile_lists_all_columns(spark):
    profile_df = sketch_profile(create_df(spark, "name string", []))
    counts = collect_sorted(
        profile_df, "column_name", "row_count", "empty_count", "distinct_count"
    )
    assert counts == [("name", 0, 0, 0)]


def test_distinct_buyer_sketches_merge_across_hours(spark, folder):
    actual = sales.distinct_buyers_approx(spark, folder).toArrow()
    expected = run_reference_query("distinct_buyers_exact", folder)
    assert_estimates_within_tolerance(
        actual, expected, ["granularity", "window_start"], "buyers", 0.05
    )


def test_amount_quantiles_are_observed_values_within_rank_error(spark, folder):
    amounts_by_store = defaultdict(list)
    for line in run_reference_query("orders_silver", folder).to_pylist():
        amounts_by_store[line["store_name"]].append(line["order_amount"])

    quantiles = collect_sorted(sales.amount_quantiles_approx(spark, folder))
    assert Counter(store for store, *_ in quantiles) == dict.fromkeys(
        amounts_by_store, 5
    )
    for store, percentile, line_count, amount in quantiles:
        assert line_count == len(amounts_by_store[store])
        ranks = [
            rank
            for rank, value in enumerate(sorted(amounts_by_store[store]), 1)
            if value == amount
        ]
        assert (
            min(abs(rank - line_count * percentile / 100) for rank in ranks)
            <= 0.005 * line_count + 1
        )


def test_frequent_keys_include_all_heavy_hitters(spark, folder):
    estimated = index_by_key(
        quality.frequent_keys_approx(spark, folder).toArrow(), "column_name", "value"
    )
    exact = index_by_key(
        run_reference_query("key_counts_exact", folder), "column_name", "value"
    )
    assert estimated.keys() <= exact.keys()
    for key, exact_row in exact.items():
        count = exact_row["occurrences"]
        total = exact_row["total_rows"]
        if key in estimated:
            assert count >= 0.005 * total
            assert abs(estimated[key]["estimated_count"] - count) <= 0.005 * total
            assert estimated[key]["total_rows"] == total
        else:
            assert count < 0.01 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 100 == 0, "everywhere")
        .when(row_id < 2100, "in one partition")
        .when(row_id % 250 == 1, "too rare")
        .when(row_id % 3 != 0, row_id.cast("string"))
    )
    df = spark.range(200_000, numPartitions=4).select(value.alias("key"))
    estimated = dict(
        collect_sorted(heavy_hitters(df, share=0.01), "value", "estimated_count")
    )
    assert estimated.keys() == {"everywhere", "in one partition"}
    assert abs(estimated["everywhere"] - 2000) <= 500
    assert abs(estimated["in one partition"] - 2079) <= 500


def test_issue_examples_returns_fifty_corrected_rows(spark, data_dir):
    lines = run_reference_query("orders_silver", data_dir).to_pylist()
    reference_counts = Counter(
        (line["text_issue_type"], line["item_name"]) for line in lines
    )
    examples = collect_sorted(quality.issue_examples(spark, data_dir))
    assert len(examples) == 50
    assert Counter(examples) <= reference_counts
    assert all(issue != "limpio" for issue, _ in examples)
