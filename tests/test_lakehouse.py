"""Tests for incremental updates, failure recovery and backfills on a small lakehouse."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NOON,
    make_correction,
    crashing,
    create_df,
    make_raw_customer,
    make_raw_order_line,
    make_raw_product,
    corrupt_parquet_files,
    collect_sorted,
)
from tillhouse.jobs.bronze import BatchSizes
from tillhouse.jobs.lakehouse import Lakehouse
from tillhouse.plans import silver
from tillhouse.plans.synthesis import GeneratorRun
from tillhouse.queries import tables
from tillhouse.sources import schemas
from tillhouse.sources.folders import AlreadyRunningError, Folder
from tillhouse.streaming.fact_table import FactTable
from tillhouse.streaming.flows import Flow
from tillhouse.streaming.medallion import (
    ALL_TABLES,
    VALIDATED_TABLES,
    MedallionPipeline,
)

SMALL_BATCH = BatchSizes(orders=30, customers=3, products=2)
TABLES_THROUGH_FACTS = [*VALIDATED_TABLES, "fact_orders"]


def deliver(lakehouse: Lakehouse, **records: list[dict]) -> None:
    raw_schemas = {name: getattr(schemas, f"RAW_{name.upper()}") for name in records}
    batches = {
        name: create_df(lakehouse.spark, raw_schemas[name], records[name]).coalesce(1)
        for name in records
    }
    lakehouse.bronze.append(batches)


@pytest.fixture
def lakehouse(spark, path) -> Lakehouse:
    """Return a lakehouse with one unprocessed customer, product and matching order line in bronze."""
    instance = Lakehouse(spark, path)
    deliver(
        instance,
        orders=[make_raw_order_line()],
        customers=[make_raw_customer()],
        products=[make_raw_product()],
    )
    return instance


@pytest.mark.parametrize("when", ["before", "after"])
def test_rows_are_written_exactly_once_after_crash_around_commit(lakehouse, when):
    deliver(lakehouse, orders=[make_raw_order_line(order_ref="bad", quantity="0")])
    interrupted = lakehouse.medallion
    with crashing(interrupted.orders_silver, "append", when):
        interrupted.update(only=["orders_silver"])
    assert interrupted.orders_silver.read().count() == (when == "after")

    deliver(lakehouse, orders=[make_raw_order_line(order_ref="L2")])
    resumed = lakehouse.medallion
    resumed.update(only=["orders_silver"])
    assert collect_sorted(resumed.orders_silver.read(), "order_id") == [
        ("L1",),
        ("L2",),
    ]
    counts_df = resumed.rule_counts().filter(col("rule") == "positive_quantity")
    assert collect_sorted(counts_df, "commit_version", "passed", "failed") == [
        (1, 1, 1),
        (2, 1, 0),
    ]


def test_external_commit_does_not_cause_skipped_batch(spark, lakehouse):
    lakehouse.medallion.update(only=["orders_silver"])
    external_df = create_df(
        spark, schemas.RAW_ORDERS, [make_raw_order_line(order_ref="by hand")]
    )
    lakehouse.medallion.orders_silver.append(silver.clean_orders(external_df))
    deliver(lakehouse, orders=[make_raw_order_line(order_ref="L2")])
    for _ in range(2):
        lakehouse.medallion.update(only=["orders_silver"])
    actual = collect_sorted(lakehouse.medallion.orders_silver.read(), "order_id")
    assert actual == [("L1",), ("L2",), ("by hand",)]
    assert lakehouse.medallion.rule_counts().count() == 2 * len(silver.ORDER_RULES)


def test_missing_load_number_defaults_to_next_in_sequence(spark, lakehouse):
    deliver(
        lakehouse,
        orders=[make_raw_order_line(load_no=None), make_raw_order_line(load_no=4)],
    )
    lakehouse.bronze.append({"products": create_df(spark, "item string", [("TEA",)])})
    bronze_dfs = lakehouse.bronze.read_all()
    assert collect_sorted(bronze_dfs["orders"], "load_no") == [(0,), (1,), (4,)]
    assert collect_sorted(bronze_dfs["products"], "load_no") == [(0,), (5,)]


def test_generator_run_is_idempotent_after_other_appends(lakehouse):
    lakehouse.generate(GeneratorRun(NOON), SMALL_BATCH)
    deliver(lakehouse, orders=[make_raw_order_line(order_ref="L2")])
    lakehouse.generate(GeneratorRun(NOON), SMALL_BATCH)
    assert lakehouse.bronze.tables["orders"].read().count() == SMALL_BATCH.orders + 2


def test_scheduled_run_skips_old_rows_and_reads_new_lines_once(
    lakehouse, without_broadcast, monkeypatch
):
    lakehouse.run_scheduled(GeneratorRun(NOON), SMALL_BATCH)
    medallion, rows_read = lakehouse.medallion, {}
    raw_orders = lakehouse.bronze.tables["orders"]
    for table in (raw_orders, medallion.orders_silver, medallion.fact_orders):
        corrupt_parquet_files(table.version_path(table.last_version()))
    for table in lakehouse.bronze.tables.values():
        corrupt_parquet_files(table.version_path(1))

    def run_and_count_input_rows(flow: Flow) -> None:
        query = flow.start()
        query.awaitTermination()
        rows_read[flow.table.path] = sum(
            batch.numInputRows for batch in query.recentProgress
        )

    monkeypatch.setattr(Flow, "run", run_and_count_input_rows)
    lakehouse.run_scheduled(GeneratorRun(NOON + timedelta(minutes=15)), SMALL_BATCH)
    assert rows_read[medallion.fact_orders.path] == SMALL_BATCH.orders
    assert collect_sorted(
        lakehouse.sales_dashboard.datasets.read()["sales_kpi"], "lines"
    ) == [(61,)]


def test_backlog_is_split_into_size_limited_commits(spark, lakehouse):
    deliver(lakehouse, orders=[make_raw_order_line(order_ref="L2")])
    medallion = Lakehouse(spark, lakehouse.root, batch_bytes=1000).medallion
    medallion.update(only=["orders_silver"])
    changes_df = medallion.orders_silver.change_feed()
    assert collect_sorted(changes_df, "commit_version", "order_id") == [
        (1, "L1"),
        (2, "L2"),
    ]


def test_update_rejects_unknown_tables(spark, path):
    with pytest.raises(ValueError, match="no such tables: facts"):
        MedallionPipeline(spark, path, raw={}).update(only=["facts"])


def test_backfill_fills_only_missing_dimensions_and_is_idempotent(lakehouse):
    def collect_facts():
        facts_df = lakehouse.medallion.fact_orders.stored_rows()
        return collect_sorted(
            facts_df, "order_id", "customer_id", "product_title", "customer_filled"
        )

    deliver(
        lakehouse,
        orders=[
            make_raw_order_line(order_ref="L2", email="bo@shop.example", item="TEA")
        ],
    )
    lakehouse.medallion.update(only=TABLES_THROUGH_FACTS)
    late_customer = make_raw_customer(
        internal_customer_id="C2", email="bo@shop.example"
    )
    deliver(
        lakehouse,
        customers=[
            late_customer,
            make_raw_customer(internal_customer_id="second account"),
        ],
    )
    lakehouse.medallion.update(only=["customers_silver"])
    assert collect_facts() == [("L1", "C1", "Jabón", False), ("L2", None, None, False)]

    for _ in range(2):
        lakehouse.backfill_facts()
        assert collect_facts() == [
            ("L1", "C1", "Jabón", False),
            ("L2", "C2", None, True),
        ]

    anonymous_order = make_raw_order_line(order_ref="L3", email=None)
    deliver(
        lakehouse,
        orders=[anonymous_order],
        products=[make_raw_product(item="TEA", title="Té")],
    )
    lakehouse.medallion.update(only=TABLES_THROUGH_FACTS)
    assert collect_facts()[1:] == [
        ("L2", "C2", None, True),
        ("L3", None, "Jabón", False),
    ]
    lakehouse.backfill_facts()
    assert collect_facts()[1:] == [
        ("L2", "C2", "Té", True),
        ("L3", None, "Jabón", False),
    ]

    table = lakehouse.medallion.fact_orders
    replayed = Counter()
    assert table.versions() == [1, 2, 3, 4]
    for version in table.versions():
        for _, change_type, *fact in table.change_feed(version, version).collect():
            replayed[tuple(fact)] += 1 if change_type == "insert" else -1
        assert replayed == Counter(collect_sorted(table.read(as_of=version)))
    assert table.change_feed(4).count() == 2


def test_quarantine_release_recovers_from_crash_and_is_idempotent(spark, lakehouse):
    missing_title = make_raw_product(item="TEA", title=None, msrp="9", c_size="XL")
    invalid_price = make_raw_product(item="MUD", price="?")
    deliver(
        lakehouse,
        orders=[make_raw_order_line(item="TEA")],
        products=[missing_title, missing_title, invalid_price],
    )
    lakehouse.update()
    records = [
        make_correction(1, "TEA", title="TÃ©", price="1"),
        make_correction(2, "MUD", price="??"),
    ]
    corrections_df = create_df(spark, schemas.PRODUCT_CORRECTIONS, records)
    with crashing(FactTable, "backfill"):
        lakehouse.release_products(corrections_df)
    lakehouse.release_products(corrections_df)
    versions = [table.versions() for table in lakehouse.medallion.tables.values()]
    lakehouse.release_products(corrections_df)
    assert versions == [
        table.versions() for table in lakehouse.medallion.tables.values()
    ]

    deliver(lakehouse, products=[make_raw_product(item="NEW")])
    lakehouse.update()
    table_dfs = lakehouse.medallion.read_all()
    assert collect_sorted(table_dfs["products_quarantine"], "item") == [("MUD",)]
    products = collect_sorted(table_dfs["products_silver"], "item", "title", "price")
    assert products == [
        ("NEW", "Jabón", 5),
        ("SOAP", "Jabón", 5),
        *2 * [("TEA", "Té", 5)],
    ]
    facts = collect_sorted(
        table_dfs["fact_orders"], "product_title", "product_msrp", "product_size"
    )
    assert facts == [("Jabón", None, None), *2 * [("Té", 9, "XL")]]


def test_failed_full_refresh_keeps_existing_tables_active(lakehouse):
    lakehouse.medallion.update(only=TABLES_THROUGH_FACTS)
    with crashing(FactTable, "append_lines"):
        lakehouse.update(full_refresh=True)
    assert lakehouse.medallion.fact_orders.read().count() == 1


def test_scheduled_run_stops_on_failure_and_completes_on_retry(lakehouse):
    run = GeneratorRun(NOON)
    with crashing(lakehouse.bronze.tables["customers"], "append"):
        lakehouse.run_scheduled(run, SMALL_BATCH)
    assert not lakehouse.medallion.orders_silver.versions()
    assert not lakehouse.sales_dashboard.datasets.versions()

    lakehouse.run_scheduled(run, SMALL_BATCH)
    table_dfs = lakehouse.read_all()
    for name, batch_size in vars(SMALL_BATCH).items():
        assert collect_sorted(table_dfs[name].groupBy("load_no").count()) == [
            (0, 1),
            (1, batch_size),
        ]
    assert collect_sorted(table_dfs["sales_kpi"], "lines") == [(31,)]
    assert collect_sorted(table_dfs["quality_kpi"], "total_lines") == [(31,)]

    lakehouse.generate(run, SMALL_BATCH)
    lakehouse.generate(GeneratorRun(NOON + timedelta(minutes=15)), SMALL_BATCH)
    assert (
        lakehouse.bronze.tables["orders"].read().select("order_ref").distinct().count()
        == 61
    )


def test_concurrent_run_is_rejected(spark, path):
    with Folder(spark, path).lock("tables"), pytest.raises(AlreadyRunningError):
        Lakehouse(spark, path).run_scheduled(GeneratorRun(NOON), SMALL_BATCH)


def test_continuous_update_ingests_new_lines_until_any_stream_stops(spark, lakehouse):
    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not update_future.done()
            time.sleep(0.3)

    fact_table = lakehouse.medallion.fact_orders
    with ThreadPoolExecutor(1) as pool:
        update_future = pool.submit(lakehouse.update_continuously, "200 milliseconds")
        try:
            wait_until(lambda: len(spark.streams.active) == len(ALL_TABLES))
            lakehouse.generate(
                GeneratorRun(NOON), BatchSizes(orders=1, customers=0, products=0)
            )
            wait_until(lambda: fact_table.read().count() == 2)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    update_future.result()
    assert not spark.streams.active
    actual = collect_sorted(fact_table.read(), "order_id", "customer_id")
    assert actual == [("L1", "C1"), ("SYN-20260112120000-000000000", "C1")]


def test_scheduled_run_grows_each_table_by_batch_size(spark, data_dir):
    report = tables.scheduled_run(spark, data_dir).collect()
    rows_before, rows_added = (
        {row[0]: row[column] for row in report} for column in (1, 2)
    )
    line_count = rows_before["orders"]
    assert (
        rows_added["orders"]
        == rows_added["orders_silver"]
        == rows_added["return_predictions"]
        == line_count
    )
    assert rows_added["fact_orders"] >= line_count
    assert rows_added["customers"] == rows_added["customers_silver"] == 10_000
    assert (
        rows_added["products"]
        == rows_added["products_silver"] + rows_added["products_quarantine"]
        == 2000
    )
