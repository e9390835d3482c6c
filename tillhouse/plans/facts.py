"""Fact tables built by joining clean order lines to the customer and product dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from tillhouse.operators.joins import fits_broadcast, left_join
from tillhouse.operators.keyed import top_per_key
from tillhouse.sources.schemas import FACT_ORDERS
from tillhouse.sources.scratch import materialise

# Column name mappings from each silver table to the fact table.
LINE_NAMES = {"order_ts": "order_timestamp", "item": "item_id"}
CUSTOMER_NAMES = {
    **{name: name for name in ("customer_id", "member_type", "member_points")},
    **{
        name: f"customer_{name}"
        for name in ("first_name", "last_name", "city", "state")
    },
}
PRODUCT_NAMES = {
    name: f"product_{name}"
    for name in ("title", "category", "brand", "msrp", "size", "color")
}

# Columns hashed for salting. They distinguish order lines, and cleaning has to read them anyway.
_LINE_MARKS = ("order_id", "quantity", "order_amount")


def fact_orders(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keep: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Left-join order lines to customers on email and to products on item.

    Unmatched dimension attributes are null, and duplicate dimension keys fan out the line.
    `keep` lists extra line columns to pass through. A micro-batch does not support column pruning,
    so pass stored lines with the same hot keys as `skewed_like`. When all columns are read,
    `packed` reduces the shuffle size.
    """
    dimensions = {
        "email": _select_attributes(customers, {"email": "email", **CUSTOMER_NAMES}),
        "item_id": _select_attributes(products, {"item": "item_id", **PRODUCT_NAMES}),
    }
    skew_reference_df = (
        lines if skewed_like is None else skewed_like
    ).withColumnsRenamed(LINE_NAMES)
    lines = lines.withColumnsRenamed(LINE_NAMES)
    joined_df = left_join(
        lines, dimensions, "many_to_many", _LINE_MARKS, skew_reference_df, packed
    )
    return joined_df.select(*FACT_ORDERS.names, *keep)


def weighted_lines(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each line once, with fact table column names and its join fan-out as `copies`.

    Reports that use no customer or product attributes get the same totals from these rows as from
    the fact table. Only the few duplicate keys are joined, and no line is replicated.
    """
    duplicate_counts = {
        "email": repeated_keys(customers, "email").toDF("email", "customers"),
        "item": repeated_keys(products, "item").toDF("item", "products"),
    }
    # Spark estimates these to be as large as the dimensions. Materialising often enables a broadcast.
    duplicate_counts = {
        key: counts if fits_broadcast(counts) else materialise(counts, "repeated-keys")
        for key, counts in duplicate_counts.items()
    }
    fanout = coalesce("customers", lit(1)) * coalesce("products", lit(1))
    weighted_df = left_join(
        lines, duplicate_counts, "many_to_one", _LINE_MARKS
    ).withColumn("copies", fanout)
    return weighted_df.drop("customers", "products").withColumnsRenamed(LINE_NAMES)


def repeated_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Return a dimension's duplicate non-null keys with their `count`."""
    return (
        dimension.filter(isnotnull(key)).groupBy(key).count().filter(col("count") > 1)
    )


def build_line_level_facts(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build facts like `fact_orders`, joining only the latest customer and product for each key.

    Also adds `product_price`. Both dimensions must include `load_no`.
    """
    customer_mapping = {"email": "email", **CUSTOMER_NAMES}
    product_mapping = {"item": "item_id", "price": "product_price", **PRODUCT_NAMES}

    def get_latest_records(
        dimension: DataFrame, column_mapping: dict[str, str]
    ) -> DataFrame:
        key, *tiebreakers = column_mapping
        order = [desc(name) for name in ("load_no", *tiebreakers)]
        return _select_attributes(
            top_per_key(dimension.filter(isnotnull(key)), [key], order), column_mapping
        )

    dimensions = {
        "email": get_latest_records(customers, customer_mapping),
        "item_id": get_latest_records(products, product_mapping),
    }
    joined_df = left_join(
        lines.withColumnsRenamed(LINE_NAMES), dimensions, "many_to_one", _LINE_MARKS
    )
    return joined_df.select(*FACT_ORDERS.names, "product_price")


def deduplicate_by_ticket(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the first timestamped fact row of each ticket (`s_order_id`).

    A line without an `s_order_id` is treated as its own ticket.
    """
    ticket_key = coalesce(nullif("s_order_id", lit("")), "order_id").alias("ticket")
    sort_cols = ["order_id", *columns]
    timestamped_df = facts.filter(isnotnull("order_timestamp")).select(
        ticket_key, *sort_cols
    )
    return top_per_key(timestamped_df, ["ticket"], list(map(col, sort_cols))).select(
        *columns
    )


def has_all_dimensions() -> Column:
    """Return whether a fact row matched both a customer and a product."""
    return isnotnull("customer_id") & isnotnull("product_title")


def backfill_dimensions(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Backfill missing dimension attributes and return only the facts with a new match.

    Previously matched dimensions are unchanged. `facts` must include the line's `email` and the
    `customer_filled` and `product_filled` flags, which are set when that dimension is backfilled.
    """
    keyed_facts = facts.withColumns(
        {
            "new_email": when(isnull("customer_id"), col("email")),
            "new_item": when(isnull("product_title"), col("item_id")),
        }
    )
    dimensions = {
        "new_email": _select_attributes(
            customers, {"email": "email", **CUSTOMER_NAMES}, prefix="new_"
        ),
        "new_item": _select_attributes(
            products, {"item": "item", **PRODUCT_NAMES}, prefix="new_"
        ),
    }
    attributes = (*CUSTOMER_NAMES.values(), *PRODUCT_NAMES.values())
    backfilled_cols = {
        **{name: coalesce(name, f"new_{name}") for name in attributes},
        "customer_filled": col("customer_filled") | isnotnull("new_customer_id"),
        "product_filled": col("product_filled") | isnotnull("new_product_title"),
    }
    joined_df = left_join(keyed_facts, dimensions, "many_to_many", _LINE_MARKS)
    matched_df = joined_df.filter(
        isnotnull("new_customer_id") | isnotnull("new_product_title")
    )
    return matched_df.withColumns(backfilled_cols).select(*facts.columns)


def _select_attributes(
    dimension: DataFrame, column_mapping: dict[str, str], prefix: str = ""
) -> DataFrame:
    return dimension.select(*column_mapping).toDF(
        *(prefix + name for name in column_mapping.values())
    )
