"""Sales reports beyond the dashboard. Window functions here run only on pre-aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lit,
    percentile_approx,
    sequence,
    size,
    split,
    when,
    zeroifnull,
)

from tillhouse.functions.statistics import safe_divide
from tillhouse.functions.text import CATEGORY_SEPARATOR
from tillhouse.functions.totals import MONEY_TYPE, money_sum, sum_if
from tillhouse.operators.expectations import survives
from tillhouse.operators.grouping import aggregate_non_null_keys
from tillhouse.operators.joins import left_join, union_all
from tillhouse.plans.sales import with_sales_measures, totals
from tillhouse.plans.silver import ORDER_RULES, is_return
from tillhouse.sources.scratch import materialise

AMOUNT_PERCENTILES = (25, 50, 75, 95, 99)


def net_sales_by_store_day(lines: DataFrame) -> DataFrame:
    """Compute daily revenue net of discounts and refunds, and its change since the store last traded."""
    amount = col("order_amount")
    discount = zeroifnull("order_discount")
    returned = is_return()
    aggregates = [
        sum_if(~returned, amount).cast(MONEY_TYPE).alias("gross"),
        sum_if(~returned, discount).cast(MONEY_TYPE).alias("discounts"),
        sum_if(returned, amount - discount).cast(MONEY_TYPE).alias("refunds"),
        money_sum(when(returned, discount - amount).otherwise(amount - discount)).alias(
            "net"
        ),
        avg(returned.cast("double")).alias("return_rate"),
    ]
    daily = aggregate_non_null_keys(
        lines, "order_date", _order_date(), ["store_name"], aggregates
    )
    previous_net = lag("net").over(
        Window.partitionBy("store_name").orderBy("order_date")
    )
    net_change = (col("net") - previous_net).cast(MONEY_TYPE).alias("net_change")
    return daily.select("store_name", *daily.drop("store_name").columns, net_change)


def category_tree_sales(lines: DataFrame) -> DataFrame:
    """Compute totals and share of parent revenue for each node of the category hierarchy."""
    leaves = with_sales_measures(lines).groupBy("item_category").agg(*totals())
    levels = split("item_category", CATEGORY_SEPARATOR)

    def build_path(depth: Column) -> Column:
        return array_join(F.slice(levels, 1, depth), CATEGORY_SEPARATOR)

    def build_node_key(depth: Column) -> Column:
        # Include the depth, as the root and a top-level node with an empty name share a path.
        return when(depth >= 0, concat_ws(":", depth, build_path(depth)))

    depth = col("depth")
    nodes = (
        leaves.filter(col("item_category") != "")
        .withColumn("depth", explode(sequence(lit(0), size(levels))))
        .groupBy(
            build_path(depth).alias("path"),
            "depth",
            build_node_key(depth - 1).alias("parent"),
        )
        .agg(*totals())
    )
    nodes = materialise(nodes, "category-tree")
    parents = nodes.select(concat_ws(":", depth, "path"), "revenue").toDF(
        "parent", "whole"
    )
    children = left_join(nodes.filter(depth > 0), {"parent": parents}, "many_to_one")
    parent_share = safe_divide(col("revenue"), col("whole")).alias("parent_share")
    return children.select("path", "depth", "lines", "units", "revenue", parent_share)


def member_sales_summary(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise the fact table's revenue, buyers and price realisation by loyalty tier and state.

    Price realisation is the amount charged divided by the value of the same units at MSRP.
    Lines are pre-aggregated per buyer before the customer join, so the fact table is never built.
    """
    has_msrp = col("msrp") > 0
    listings = products.groupBy("item").agg(
        count("*").alias("listings"),
        count_if(has_msrp).alias("priced_listings"),
        F.sum(when(has_msrp, col("msrp"))).alias("msrp"),
    )
    join_fanout = coalesce("listings", lit(1))
    amount = col("order_amount")
    sales = lines.select("email", "item", "quantity", "order_amount")
    buyer_totals = (
        left_join(sales, {"item": listings}, "many_to_one")
        .groupBy("email")
        .agg(
            F.sum(join_fanout).alias("lines"),
            money_sum(amount * join_fanout).alias("revenue"),
            F.sum(amount * col("priced_listings")).alias("charged"),
            F.sum(col("quantity") * col("msrp")).alias("suggested"),
        )
    )
    members = customers.select("email", "customer_id", "member_type", "state")
    return (
        left_join(buyer_totals, {"email": members}, "one_to_many")
        .groupBy("member_type", col("state").alias("customer_state"))
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("customer_id").alias("customers"),
            money_sum("revenue").alias("revenue"),
            safe_divide(F.sum("charged"), F.sum("suggested")).alias(
                "price_realisation"
            ),
        )
    )


def app_and_store_sales(lines: DataFrame, app_orders: DataFrame) -> DataFrame:
    """Aggregate till lines and app orders by day and channel, under the same quality rules."""
    origins = {"till": lines, "app": app_orders.filter(survives(ORDER_RULES))}
    daily = union_all(
        with_sales_measures(df)
        .groupBy(_order_date(), lit(origin).alias("origin"), "sales_channel")
        .agg(*totals())
        for origin, df in origins.items()
    )
    daily_revenue = F.sum("revenue").over(Window.partitionBy("order_date"))
    return daily.withColumn("day_share", safe_divide(col("revenue"), daily_revenue))


def amount_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate `AMOUNT_PERCENTILES` of line amounts per store (rank error <= 1 / `accuracy`)."""
    probabilities = [percent / 100 for percent in AMOUNT_PERCENTILES]
    stores = lines.groupBy("store_name").agg(
        count("*").alias("lines"),
        lit(list(AMOUNT_PERCENTILES)).alias("quantile_pct"),
        percentile_approx("order_amount", probabilities, accuracy).alias("amount"),
    )
    exploded = stores.select(
        "store_name", "lines", inline(arrays_zip("quantile_pct", "amount"))
    )
    return exploded.select("store_name", "quantile_pct", "lines", "amount")


def _order_date() -> Column:
    return col("order_ts").cast("date").alias("order_date")
