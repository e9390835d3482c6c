"""Data-quality reports and audits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lower

from tillhouse.concurrency import run_concurrently
from tillhouse.jobs.dashboards import QualityDashboard
from tillhouse.monitoring.sketches import sketch_profile
from tillhouse.operators.frequent import heavy_hitters
from tillhouse.operators.reshape import unpivot_datasets
from tillhouse.plans import audits, quality, silver
from tillhouse.queries.common import (
    RUN_TIME,
    clean_lines,
    load_clean_tables,
    read_raw_tables,
    stored,
)
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import new_scratch_path


def quality_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share and count of valid order lines with an issue in their raw text."""
    return quality.quality_kpi(
        quality.with_issue_measures(clean_lines(spark, data_dir))
    )


def quarantine_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined products."""
    return quality.quarantine_count(_quarantine(spark, data_dir))


def issues_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid order lines by the issue type of their raw item name."""
    return quality.issues_by_type(
        quality.with_issue_measures(clean_lines(spark, data_dir))
    )


def issues_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item name issues by hour and issue type.

    A spike in one type shows when a source started corrupting text.
    """
    return quality.issues_by_hour(
        quality.with_issue_measures(clean_lines(spark, data_dir))
    )


def issue_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fifty corrected item names with their original issue types."""
    return quality.issue_examples(clean_lines(spark, data_dir))


def quality_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the quality dashboard from stored tables and return all its metrics.

    Returns one row per dataset, hour, issue type and measure. Examples are reported as a row count.
    """
    lines = clean_lines(spark, data_dir, spread=True)
    sources = {
        "orders_silver": lines.select(*quality.REQUIRED_LINE_COLUMNS),
        "products_quarantine": _quarantine(spark, data_dir),
    }
    tables = run_concurrently(
        spark, (partial(stored, df, name) for name, df in sources.items())
    )
    dashboard = QualityDashboard(spark, new_scratch_path(spark, "quality_dashboard"))
    dashboard.refresh(*tables)

    datasets = dashboard.datasets.read()
    datasets["issue_examples"] = datasets["issue_examples"].agg(
        count("*").alias("rows")
    )
    metrics = unpivot_datasets(datasets)
    return metrics.select(
        "dataset", "hour_start", "text_issue_type", "measure", "value"
    )


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines dropped by the quality rules, with their raw values and failed rules.

    The stored table keeps all raw columns, so that the lines can be corrected and resent.
    """
    rejected = audits.rejected_order_lines(read_input(spark, data_dir, "raw_orders"))
    return (
        stored(rejected, "rejected_order_lines")
        .read()
        .selectExpr(
            *(
                "order_ref",
                "load_no",
                "quantity AS quantity_raw",
                "f_order_amount AS amount_raw",
            ),
            *("bad_quantity", "bad_amount", "bad_order_id"),
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts against kept, quarantined and dropped rows per table and load.

    Dropped rows are not stored in any table, so this report makes their loss visible. Evaluating
    the result fails if the three counts do not sum to the raw row count.
    """
    return audits.layer_reconciliation(**read_raw_tables(spark, data_dir))


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact rows and revenue added by join fan-out per duplicate email or product code.

    This explains why the fact table shows more revenue than the order lines. Each dimension is
    evaluated independently.
    """
    return audits.join_fanout(*load_clean_tables(spark, data_dir))


def unmatched_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join keys on valid order lines that match no customer or product, with the reason.

    The reason is 'null_key', 'rejected' if cleaning removed every row with the key, or 'unknown'.
    The line count and revenue per key help prioritise fixes.
    """
    raw = read_raw_tables(spark, data_dir)
    return audits.unmatched_keys(
        clean_lines(spark, data_dir), raw["customers"], raw["products"]
    )


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw order line ids, whether redeliveries or conflicting versions.

    `versions` counts distinct rows over all raw columns except the load number, so it is 1 for a
    redelivery.
    """
    return audits.duplicate_order_lines(read_input(spark, data_dir, "raw_orders"))


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid order lines whose amount, price and discount are inconsistent.

    Each is labelled with the first matching issue: 'no_price', 'amount_mismatch' or 'bad_discount'.
    """
    return audits.order_amount_audit(clean_lines(spark, data_dir))


def ticket_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose valid lines do not sum to the unit total reported by the point of sale.

    Only the latest version of each line is counted. Missing units indicate rejected or lost lines,
    and a ticket with no valid lines has 0 units.
    """
    return audits.ticket_totals_audit(read_input(spark, data_dir, "raw_orders"))


def rescued_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rescued fields in raw order lines, which indicate schema drift in the source.

    Returns one row per field, with its line count and the first and last load that contained it.
    """
    return audits.rescued_fields(read_input(spark, data_dir, "raw_orders"))


def raw_orders_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, lengths and approximate distinct counts per raw order column.

    Provides a single-pass overview of incoming data. Only `distinct_count` is an estimate, with a
    standard error under 1%.
    """
    raw_orders = read_input(spark, data_dir, "raw_orders", spread=True).drop("load_no")
    output_columns = "column_name row_count null_count empty_count mean_length max_length distinct_count"
    return sketch_profile(raw_orders).select(output_columns.split())


def frequent_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find buyers, items and stores that each account for about `share` or more of the raw lines.

    These heavy hitters cause join skew. Every value with a frequency of at least `share` is
    returned, and none below `share / 2`.
    """
    raw = read_input(spark, data_dir, "raw_orders")
    return heavy_hitters(
        raw.select(lower("email").alias("email"), "item", "s_store_name"), share
    )


def _quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.quarantined_products(
        read_input(spark, data_dir, "raw_products"), RUN_TIME
    )
