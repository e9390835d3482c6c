"""Sales dashboard datasets and the data mart used for further roll-ups.

All of them aggregate the measures that `with_sales_measures` adds to facts or weighted lines.
Returns count as sales, and discounts are not subtracted; for net figures see `sales_analysis`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    grouping,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.rows import explode_variants
from tillhouse.functions.statistics import safe_divide
from tillhouse.functions.text import top_category
from tillhouse.functions.times import HOUR, window_start
from tillhouse.functions.totals import money_sum, sum_columns
from tillhouse.operators.grouping import aggregate_non_null_keys

MART_DIMENSIONS = ("store_name", "sales_channel", "payment_method")
DASHBOARD_DIMENSIONS = ("order_timestamp", "item_category", *MART_DIMENSIONS)
REQUIRED_FACT_COLUMNS = (*DASHBOARD_DIMENSIONS, "quantity", "order_amount")


def with_sales_measures(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Add `lines`, `units` and `revenue`, scaled by the optional line-count column `weight`."""
    measures = {
        "lines": lit(1),
        "units": col("quantity"),
        "revenue": col("order_amount"),
    }
    if weight:
        measures = {name: measure * col(weight) for name, measure in measures.items()}
    return df.withColumns(measures)


def totals() -> list[Column]:
    """Return the sum expressions for `lines`, `units` and `revenue`."""
    return [*sum_columns("lines", "units"), _revenue()]


def sales_kpi(sales: DataFrame) -> DataFrame:
    average = try_divide("revenue", "lines").cast("decimal(18,6)")
    return sales.agg(*totals()).withColumns(
        {"lines": zeroifnull("lines"), "avg_ticket": average}
    )


def sales_by_hour(sales: DataFrame) -> DataFrame:
    return aggregate_non_null_keys(
        sales, "hour_start", _hour(), [], [_revenue()]
    ).orderBy("hour_start")


def top_stores(sales: DataFrame, count: int = 12) -> DataFrame:
    stores = aggregate_non_null_keys(
        sales, "store_name", col("store_name"), [], [_revenue()]
    )
    return stores.orderBy(desc("revenue"), "store_name").limit(count)


def top_categories(sales: DataFrame, count: int = 10) -> DataFrame:
    category_path = col("item_category")
    category = when(category_path != "", top_category(category_path))
    categories = aggregate_non_null_keys(sales, "category", category, [], [_revenue()])
    return categories.orderBy(desc("revenue"), "category").limit(count)


def orders_by_channel(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sales_channel").agg(*sum_columns("lines"))


def orders_by_payment(sales: DataFrame) -> DataFrame:
    by_method = sales.filter(isnotnull("payment_method")).groupBy("payment_method")
    return by_method.agg(*sum_columns("lines")).orderBy(desc("lines"))


def totals_by_label(facts: DataFrame, weight: str | None = None) -> DataFrame:
    """Aggregate by each of `DASHBOARD_DIMENSIONS` in one pass; `by_<dim>` flags the grouping."""
    hourly = with_sales_measures(facts, weight).withColumn("order_timestamp", _hour())
    grouping_flags = (
        (grouping(dim) == 0).alias(f"by_{dim}") for dim in DASHBOARD_DIMENSIONS
    )
    grouped = hourly.groupingSets(
        [[dim] for dim in DASHBOARD_DIMENSIONS], *DASHBOARD_DIMENSIONS
    )
    return grouped.agg(*grouping_flags, *totals())


def merge_label_totals(parts: DataFrame) -> DataFrame:
    """Merge the partial `totals_by_label` aggregates of several batches of facts."""
    grouping_flags = (f"by_{dim}" for dim in DASHBOARD_DIMENSIONS)
    return parts.groupBy(*DASHBOARD_DIMENSIONS, *grouping_flags).agg(*totals())


def dashboard(summary: DataFrame) -> dict[str, DataFrame]:
    """Build the six dashboard datasets from the output of `totals_by_label`."""
    return {
        "sales_kpi": sales_kpi(summary.filter("by_sales_channel")),
        "sales_by_hour": sales_by_hour(summary.filter("by_order_timestamp")),
        "top_stores": top_stores(summary.filter("by_store_name")),
        "top_categories": top_categories(summary.filter("by_item_category")),
        "orders_by_channel": orders_by_channel(summary.filter("by_sales_channel")),
        "orders_by_payment": orders_by_payment(summary.filter("by_payment_method")),
    }


def detailed_mart(sales: DataFrame) -> DataFrame:
    """Aggregate sales by hour, store, channel and payment method, including null keys."""
    return sales.groupBy(_hour().alias("hour_start"), *MART_DIMENSIONS).agg(*totals())


def roll_up(mart: DataFrame) -> DataFrame:
    """Roll up the detailed mart by day, by each dimension and to a grand total, in one pass."""
    labels = {
        "day": col("hour_start").cast("date").cast("string"),
        **{dim: col(dim) for dim in MART_DIMENSIONS},
        "all": lit(None).cast("string"),
    }
    exploded = explode_variants(
        {"dimension": lit(dim), "label": labels[dim]} for dim in labels
    )
    grouped = mart.select(exploded, "lines", "units", "revenue").groupBy(
        "dimension", "label"
    )
    return grouped.agg(*totals()).withColumn(
        "avg_ticket", safe_divide(col("revenue"), col("lines"))
    )


def _revenue() -> Column:
    return money_sum("revenue").alias("revenue")


def _hour() -> Column:
    return window_start(col("order_timestamp"), HOUR)
