"""Queries that build the silver and gold tables and return their stored contents."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.totals import money_sum, sum_columns
from tillhouse.jobs.bronze import RAW_TABLES, BatchSizes
from tillhouse.jobs.current_records import current_customers, current_orders
from tillhouse.jobs.lakehouse import Lakehouse
from tillhouse.jobs.quarantine import QuarantineRelease
from tillhouse.operators.joins import left_join
from tillhouse.plans import facts, silver
from tillhouse.plans.audits import row_counts
from tillhouse.plans.identity import identity_clusters
from tillhouse.plans.synthesis import GeneratorRun
from tillhouse.queries.common import (
    RUN_TIME,
    clean_customers,
    clean_lines,
    read_raw_tables,
    stored,
)
from tillhouse.sources.inputs import open_input, read_input
from tillhouse.sources.revisable_table import ROW_ID
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.dedupe import DeduplicatedLines
from tillhouse.streaming.medallion import (
    VALIDATED_TABLES,
    SILVER_TABLES,
    MedallionPipeline,
)


def customers_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver customers with typed columns, repaired names and places, and lower-case emails.

    Returns one row per raw customer with an id, including duplicates. An email without '@' is kept
    but counted as a warning, and an unparseable date or point balance becomes null.
    """
    return _run_streaming_pipeline(
        spark, data_dir, ["customers_silver"]
    ).customers_silver.read()


def products_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver products with typed columns and repaired text.

    Returns one row per listing with a code, a title and a parseable price, so a relisted product
    has several. Zero and negative prices are allowed. Rows without a title or parseable price go
    to `products_quarantine`.
    """
    return _run_streaming_pipeline(
        spark, data_dir, ["products_silver"]
    ).products_silver.read()


def products_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return products quarantined for an empty title or an unparseable price, with the reason.

    The raw price is preserved so that the rows can be manually corrected and resent.
    """
    return _run_streaming_pipeline(
        spark, data_dir, ["products_quarantine"], run_time
    ).products_quarantine.read()


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and report the release outcome for each quarantined product.

    Rows that become valid move to the silver products table, and unmatched facts for those items
    are backfilled with their attributes. `facts_filled` and `revenue_filled` give the count and
    revenue of those facts.
    """
    pipeline = _run_streaming_pipeline(spark, data_dir, [*SILVER_TABLES, "fact_orders"])
    quarantined = pipeline.products_quarantine.stored_rows()
    base_version = pipeline.fact_orders.last_version()
    release = QuarantineRelease(pipeline)
    release.run(read_input(spark, data_dir, "product_corrections"))

    replaced_facts = pipeline.fact_orders.change_feed(base_version + 1).filter(
        col("change_type") == "delete"
    )
    backfill_totals = replaced_facts.groupBy(col("item_id").alias("item")).agg(
        count("*").alias("facts_filled"),
        money_sum("order_amount").alias("revenue_filled"),
    )
    report_columns = ["title", "price", "msrp", "facts_filled", "revenue_filled"]
    released = left_join(
        release.released.read(), {"item": backfill_totals}, "many_to_one"
    )
    released = released.select(*ROW_ID, lit(True).alias("released"), *report_columns)
    report = quarantined.select(*ROW_ID, "item", "quarantine_reason").join(
        released, ROW_ID, "left"
    )
    return report.drop(*ROW_ID).fillna(
        {"released": False, "facts_filled": 0, "revenue_filled": 0}
    )


def orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver order lines with typed columns, repaired text and a text issue label.

    Returns one row per raw line with an id, a positive quantity and a non-negative amount.
    Duplicates are kept, as are lines with an unparseable timestamp, which get a null `order_ts`.
    """
    return _run_streaming_pipeline(
        spark, data_dir, ["orders_silver"]
    ).orders_silver.read()


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid order line with customer and product attributes.

    Customers are joined on email and products on code. Unmatched dimensions are null, and
    duplicate dimension keys fan the line out into multiple rows.
    """
    return _run_streaming_pipeline(
        spark, data_dir, [*VALIDATED_TABLES, "fact_orders"]
    ).fact_orders.read()


def return_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the mock model's return score, predicted class and true label for every valid line.

    This gives the inference monitor a log with known, reproducible model quality.
    """
    pipeline = _run_streaming_pipeline(
        spark, data_dir, ["orders_silver", "return_predictions"]
    )
    return pipeline.return_predictions.read()


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that passed and failed each quality rule while writing the silver tables.

    Returns one row per table and rule. All rules are evaluated before any row is dropped, so a row
    can fail several. A 'drop' rule removes failing rows; a 'warn' rule only counts them.
    """
    counts = _run_streaming_pipeline(spark, data_dir, VALIDATED_TABLES).rule_counts()
    return counts.groupBy("dataset", "rule", "action").agg(
        *sum_columns("passed", "failed")
    )


def scheduled_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, seed: int = 0
) -> DataFrame:
    """Report table growth for a run that doubles the order lines of an up-to-date lakehouse.

    The run generates a raw batch, updates silver and gold, and refreshes both dashboards.
    """
    lakehouse = Lakehouse(spark, new_scratch_path(spark, "lakehouse"))
    lakehouse.bronze.set_up(read_raw_tables(spark, data_dir, spread=True))
    lakehouse.update(run_time)
    before = lakehouse.bronze.read_all() | lakehouse.medallion.read_all()

    lakehouse.run_scheduled(
        GeneratorRun(run_time, seed), BatchSizes(orders=before["orders"].count())
    )
    after = lakehouse.bronze.read_all() | lakehouse.medallion.read_all()
    table_counts = row_counts(rows_before=before, rows_after=after)
    return table_counts.selectExpr(
        "table_name", "rows_before", "rows_after - rows_before AS rows_added"
    )


def fact_orders_one_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact per order line by joining only the latest customer and product records.

    With no join fan-out, revenue equals that of the valid lines. Raises RuntimeError if the
    written row count differs from the order line count.
    """
    lines = clean_lines(spark, data_dir)
    raw = read_raw_tables(spark, data_dir)
    line_facts = facts.build_line_level_facts(
        lines,
        silver.clean_customers(raw["customers"], keep=["load_no"]),
        silver.clean_products(raw["products"], keep=["load_no"]),
    ).selectExpr(
        "order_id",
        "order_timestamp AS order_ts",
        *"order_amount customer_id product_title product_price".split(),
    )
    table, expected_count = run_concurrently(
        spark, [partial(stored, line_facts, "fact_per_line"), lines.count]
    )
    if (written_count := table.read().count()) != expected_count:
        raise RuntimeError(f"{expected_count} order lines gave {written_count} facts")
    return table.read()


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads and return the latest record for each customer id.

    Records are ranked by load number, then email, then points, all descending. `records` counts
    all rows for the id, and `first_load` is the load in which it first appeared.
    """
    table = current_customers(spark, new_scratch_path(spark, "customers_current"))
    table.update(open_input(spark, data_dir, "raw_customers"))
    return table.read().select(
        "customer_id email member_points load_no records first_load".split()
    )


def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent and corrected order lines and return the latest valid version of each.

    Versions are ranked by load number, then update date, quantity and amount, all descending.
    `records` counts all valid rows for the line id.
    """
    table = current_orders(spark, new_scratch_path(spark, "orders_current"))
    table.update(open_input(spark, data_dir, "raw_orders", spread=True))
    return table.read().select(
        "order_id load_no updatedate quantity order_amount records".split()
    )


def stream_order_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of valid order lines, regardless of how late duplicates arrive.

    A duplicate matches an earlier line in every cleaned column. Corrections differ and are kept.
    """
    lines = DeduplicatedLines(spark, new_scratch_path(spark, "distinct_lines"))
    lines.update(open_input(spark, data_dir, "raw_orders", spread=True))
    return lines.read()


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by clustering customer ids transitively linked by shared emails.

    Returns one row per id, with its cluster's smallest id, id count and email count.
    """
    clusters = identity_clusters(clean_customers(spark, data_dir))
    return clusters.select(
        "customer_id", "cluster_id", "cluster_size", "cluster_emails"
    )


def _run_streaming_pipeline(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str],
    run_time: datetime = RUN_TIME,
) -> MedallionPipeline:
    sources = {
        name: open_input(spark, data_dir, f"raw_{name}", spread=True)
        for name in RAW_TABLES
    }
    pipeline = MedallionPipeline(spark, new_scratch_path(spark, "medallion"), sources)
    pipeline.update(run_time, only=tables)
    return pipeline
