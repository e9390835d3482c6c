"""Sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tillhouse.functions.times import format_minute
from tillhouse.jobs.dashboards import SalesDashboard
from tillhouse.monitoring import buyers
from tillhouse.operators.reshape import unpivot_datasets
from tillhouse.plans import sales, sales_analysis
from tillhouse.plans.facts import weighted_lines
from tillhouse.queries.common import clean_lines, load_clean_tables, fact_rows, stored
from tillhouse.sources.inputs import open_input, read_input
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.live_metrics import build_live_hourly_sales


def sales_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact row count, revenue, units and average ticket as a single row.

    As on the rest of the dashboard, returns count as sales and discounts are not subtracted.
    """
    kpis = sales.sales_kpi(_load_sales(spark, data_dir))
    return kpis.select("lines", "revenue", "units", "avg_ticket")


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each hour with sales."""
    return sales.sales_by_hour(_load_sales(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve stores with the highest revenue.

    Facts without a store are left out, and ties go to the first name in code point order.
    """
    return sales.top_stores(_load_sales(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten top-level categories with the highest revenue.

    A line counts under the first level of its own category path, if it has one.
    """
    return sales.top_categories(_load_sales(spark, data_dir))


def orders_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per sales channel, including those with an unknown channel."""
    return sales.orders_by_channel(_load_sales(spark, data_dir))


def orders_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per known payment method."""
    return sales.orders_by_payment(_load_sales(spark, data_dir))


def sales_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales dashboard from the stored fact table and return all its metrics.

    Returns one row per dataset, label and measure, which makes refreshes easy to compare.
    """
    facts = stored(
        fact_rows(spark, data_dir).select(*sales.REQUIRED_FACT_COLUMNS), "fact_orders"
    )
    dashboard = SalesDashboard(spark, new_scratch_path(spark, "sales_dashboard"))
    dashboard.refresh(facts)
    label = coalesce(
        format_minute(col("hour_start")), "category", *sales.MART_DIMENSIONS
    )
    metrics = unpivot_datasets(dashboard.datasets.read())
    return metrics.select("dataset", label.alias("label"), "measure", "value")


def sales_mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up a single stored hourly mart by day, store, channel and payment method.

    Nulls form their own group, so every dimension sums to the 'all' row.
    """
    mart = stored(sales.detailed_mart(_load_sales(spark, data_dir)), "sales_mart")
    return sales.roll_up(mart.read())


def net_sales_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily revenue net of discounts and returns, and its change.

    A return is refunded at its amount less its discount. `net_change` is relative to the store's
    previous day with order lines.
    """
    return sales_analysis.net_sales_by_store_day(clean_lines(spark, data_dir))


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the category hierarchy, with each node's share of its parent.

    Returns one row per path, such as 'Hogar' and 'Hogar > Velas'. Each order line counts towards
    its category and all its ancestors.
    """
    return sales_analysis.category_tree_sales(clean_lines(spark, data_dir))


def member_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue, buyers and price realisation by loyalty tier and state.

    Price realisation is the ratio of the amount charged to revenue at suggested retail prices.
    Facts without a customer are grouped under a null tier and state.
    """
    return sales_analysis.member_sales_summary(*load_clean_tables(spark, data_dir))


def app_and_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales from the point of sale (POS) and the order-entry app.

    Returns one row per day, origin and channel, with its share of the day's revenue. App orders
    must pass the same quality rules as POS order lines.
    """
    app_orders = read_input(spark, data_dir, "app_orders")
    return sales_analysis.app_and_store_sales(clean_lines(spark, data_dir), app_orders)


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of order line amounts per store.

    Each quantile is an amount observed in that store, with a rank error of at most 0.1%.
    """
    return sales_analysis.amount_quantiles(clean_lines(spark, data_dir))


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per hour, per day and overall from stored hourly sketches.

    Sketches are merged, so a buyer active in several hours is counted once per day. The standard
    error is under 1%.
    """
    sketches = stored(
        buyers.hourly_buyer_sketches(clean_lines(spark, data_dir)), "buyer_sketches"
    )
    return buyers.estimate_distinct_buyers(sketches.read())


def stream_sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sales and text issues per channel from a stream of raw order lines.

    A late-arriving line updates its event-time hour regardless of age, and restarts do not
    double-count lines.
    """
    hourly_sales = build_live_hourly_sales(
        spark, new_scratch_path(spark, "hourly_sales")
    )
    hourly_sales.update(open_input(spark, data_dir, "raw_orders", spread=True))
    return hourly_sales.read()


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.with_sales_measures(
        weighted_lines(*load_clean_tables(spark, data_dir)), weight="copies"
    )
