"""Tests that skew-resistant operators match their Spark equivalents and keep partitions balanced."""

import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lead,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.support import create_df, explain_plan, collect_sorted
from tillhouse.functions.rows import fingerprint
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import find_hot_keys, left_join, anti_join_known_keys
from tillhouse.operators.keyed import table_changes
from tillhouse.operators.ordering import dense_index, running_totals
from tillhouse.sources.daily_table import (
    DailyTable,
    to_day_partition,
    collect_distinct_days,
)


def create_skewed_df(spark, num_rows: int, value_column: str, keys: int):
    """Create a DataFrame where a third of the rows have the key 'hot' and a ninth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 9 != 1, (row_id % keys).cast("string")
    )
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), row_id.alias(value_column)
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_partitions(setting, without_broadcast):
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.enabled", False)


@pytest.mark.parametrize("cardinality", ["many_to_one", "one_to_many", "many_to_many"])
def test_salted_join_matches_unsalted_join(spark, without_broadcast, cardinality):
    left_df = create_skewed_df(spark, 300, "a", keys=70)
    right_df = create_skewed_df(spark, 40, "b", keys=50)
    if cardinality == "one_to_many":
        left_df = left_df.groupBy("key").agg(F.min("a").alias("a"))
    if cardinality == "many_to_one":
        right_df = right_df.groupBy("key").agg(F.min("b").alias("b"))
    joined_df = left_join(left_df, {"key": right_df}, cardinality)
    assert collect_sorted(joined_df) == collect_sorted(
        left_df.join(right_df, "key", "left")
    )


def test_salted_join_keeps_unmatched_hot_key_rows_exactly_once(
    spark, without_broadcast
):
    left_df = create_skewed_df(spark, 90, "a", keys=5)
    right_df = create_df(spark, "key string, b int", [("2", 1), ("2", 1)]).coalesce(1)
    joined_df = left_join(left_df, {"key": right_df}, "many_to_many")
    assert collect_sorted(joined_df) == collect_sorted(
        left_df.join(right_df, "key", "left")
    )


@pytest.mark.parametrize("shape", ["one input partition", "identical rows"])
def test_salting_distributes_hot_key_across_partitions(spark, many_partitions, shape):
    df = create_skewed_df(spark, 30_000, "a", keys=997)
    dimension_df = df.select("key", lit(1).alias("b")).distinct()
    df = df.coalesce(1) if shape == "one input partition" else df.drop("a")
    assert max_partition_fraction(df.repartition("key")) > 1 / 3
    assert (
        max_partition_fraction(left_join(df, {"key": dimension_df}, "many_to_one"))
        < 0.15
    )


def test_only_hot_keys_are_salted(spark, many_partitions):
    assert find_hot_keys(
        create_skewed_df(spark, 30_000, "a", keys=997), ["key", "a"]
    ) == {
        "key": {"hot": 43},
        "a": {},
    }


def test_left_join_prefilters_large_dimension_by_batch_keys(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", 10_000)
    batch_df = create_df(spark, "id bigint", [(7,), (7,), (-1,), (None,)])
    dimension_df = spark.range(50_000).withColumn("double", col("id") * 2)
    joined_df = left_join(batch_df, {"id": dimension_df}, "many_to_many")
    assert "LeftSemi, BuildRight" in explain_plan(joined_df, "simple")
    assert collect_sorted(joined_df) == [(None, None), (-1, None), (7, 14), (7, 14)]


def test_anti_join_prefilters_known_keys_by_batch_keys(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", 10_000)
    unmatched_df = anti_join_known_keys(
        create_df(spark, "id bigint", [(7,), (-1,)]), spark.range(50_000), "id"
    )
    assert "LeftSemi, BuildRight" in explain_plan(unmatched_df, "simple")
    assert collect_sorted(unmatched_df) == [(-1,)]


def test_day_filter_prunes_partitions_and_handles_pre_gregorian_dates(spark, path):
    def create_dates_df(dates: list):
        return create_df(spark, "time date", zip(dates)).withColumn(
            "day", to_day_partition(col("time"))
        )

    expected = [None, date(1, 1, 1), date(1582, 10, 10), date(2026, 1, 5)]
    table = DailyTable(spark, path, create_dates_df([]).schema)
    for dates in ([*expected, date(1582, 10, 20)], [date(2026, 1, 6)]):
        table.append(create_dates_df(dates))
    actual_df = table.on_days(collect_distinct_days(create_dates_df(expected)))
    assert "PartitionFilters: [day" in explain_plan(actual_df)
    assert not any("commit_version=2" in file for file in actual_df.inputFiles())
    assert collect_sorted(actual_df, "time") == list(zip(expected))


def test_dense_index_is_contiguous_and_splits_hot_key(spark, many_partitions):
    df = create_skewed_df(spark, 9000, "a", keys=500).select("key")
    indexed = dense_index(df, ["key"])
    assert indexed.size == 9000
    assert collect_sorted(indexed.rows) == [
        (idx, key) for idx, (key,) in enumerate(collect_sorted(df))
    ]
    rows_per_file_df = indexed.rows.groupBy(input_file_name()).count()
    assert max(row_count for _, row_count in rows_per_file_df.collect()) < 1500


@pytest.mark.parametrize("block_width", [1, 37, 10**9])
def test_running_totals_match_window_functions(spark, block_width):
    rng = random.Random(3)
    records = [
        (group, position, rng.choice([None, -2, 1, 5]))
        for group, size in (("large", 200), ("small", 1), ("null only", 0))
        for position in [None, *rng.sample(range(-400, 400), size)]
    ]
    df = create_df(spark, "name string, place int, amount int", records)
    actual_df = running_totals(
        df,
        ["name"],
        "place",
        block_width,
        {"amount": col("amount")},
        look_ahead=["place"],
    )
    group_window = Window.partitionBy("name")
    amount = zeroifnull("amount")
    ordered_window = group_window.orderBy("place")
    expected_cols = (
        F.sum(amount).over(ordered_window),
        F.sum(amount).over(group_window),
        lead("place").over(ordered_window),
    )
    assert collect_sorted(actual_df) == collect_sorted(df, "*", *expected_cols)


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(5).sample(range(300), 300)
    star = range(1000, 1100)
    cycle = [2000, 2001, 2002]
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        list(star),
        cycle,
    ]


def test_table_changes_distinguish_nulls_from_missing_rows_and_empty_strings(spark):
    before_df = create_df(
        spark, "id int, note string", [(1, None), (2, None), (3, None)]
    )
    after_df = create_df(spark, "id int, note string", [(1, None), (2, ""), (4, None)])
    assert collect_sorted(table_changes(before_df, after_df, ["id"])) == [
        (2, "update_postimage", ""),
        (2, "update_preimage", None),
        (3, "delete", None),
        (4, "insert", None),
    ]


def test_fingerprint_is_sensitive_to_column_position(spark):
    records = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
        ("", ""),
        ("x", None),
    ]
    df = create_df(spark, "a string, b string", records)
    assert df.select(fingerprint(df.columns)).distinct().count() == len(set(records))


def test_packed_join_shuffles_strings_as_one_column_and_preserves_bytes(
    spark, without_broadcast
):
    # Synthetic edge cases, including the packing format's control characters and invalid UTF-8.
    edge_cases = [
        None,
        b"",
        b"plain",
        "ñ".encode(),
        b"\x1e",
        b"a\x1fb",
        b"\x00",
        b"\xc3",
        b"\xb1",
    ]
    records = [
        (n % 3, n % 5, a, b) for n, (a, b) in enumerate(product(edge_cases, edge_cases))
    ]
    df = create_df(spark, "key int, other int, a binary, b binary", records)
    df = df.withColumns({name: col(name).cast("string") for name in "ab"})
    first_dim_df = create_df(
        spark, "key int, c string", [(0, ""), (0, None), (1, "\x1f")]
    )
    second_dim_df = create_df(spark, "other int, d string", [(0, "x"), (1, None)])

    joined_df = left_join(
        df,
        {"key": first_dim_df, "other": second_dim_df},
        "many_to_many",
        ["key"],
        packed=True,
    )
    columns = ["key", "other", *(F.hex(name) for name in "abcd")]
    expected_df = df.join(first_dim_df, "key", "left").join(
        second_dim_df, "other", "left"
    )
    assert collect_sorted(joined_df, *columns) == collect_sorted(expected_df, *columns)
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput.*", explain_plan(joined_df))
    )
    assert "_key_texts#" in exchange_inputs and not re.search(
        r"\b[ab]#", exchange_inputs
    )
