"""Silver-layer transformations that parse, repair and validate raw rows.

All transformations are row-wise, so they work in both batch and streaming and never shuffle.
`parse_*` converts all rows; `clean_*` also applies the drop rules. `keep` lists raw columns to pass
through. The column lists are cached per process, as building them takes thousands of JVM calls.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lower, when

from tillhouse.functions import parsing, text
from tillhouse.functions.parsing import AMOUNT_TYPE, PRICE_TYPE
from tillhouse.functions.rows import alias_columns, with_codegen_split
from tillhouse.functions.times import time_literal, utc_now
from tillhouse.operators.expectations import Rule, survives
from tillhouse.sources import schemas

CUSTOMER_RULES = (
    Rule("valid_customer_id", "customer_id IS NOT NULL", "drop"),
    Rule("valid_email", "email IS NULL OR contains(email, '@')", "warn"),
)
PRODUCT_RULES = (
    Rule("valid_item", "item IS NOT NULL", "drop"),
    Rule("valid_price", "price IS NOT NULL", "warn"),
)
POSITIVE_QUANTITY = Rule("positive_quantity", "quantity > 0", "drop")
VALID_AMOUNT = Rule("valid_amount", "order_amount >= 0", "drop")
VALID_ORDER_ID = Rule("valid_order_id", "order_id IS NOT NULL", "drop")
ORDER_RULES = (POSITIVE_QUANTITY, VALID_AMOUNT, VALID_ORDER_ID)

# The values of quarantine_reason.
EMPTY_TITLE = "titulo_vacio"
UNREADABLE_PRICE = "precio_invalido"

# The values of order_status.
SALE = "Venta"
RETURN = "Devolución"


def parse_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return raw.select(*_customer_columns(), *keep)


def clean_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parse_customers(raw, keep).filter(survives(CUSTOMER_RULES))


def is_title_missing() -> Column:
    return isnull("title") | (col("title") == "")


def is_price_invalid() -> Column:
    return parsing.safe_decimal(col("price"), PRICE_TYPE).isNull()


def quarantine_reason() -> Column:
    """Return the reason to quarantine a raw product, or null if there is none."""
    return when(is_title_missing(), EMPTY_TITLE).when(
        is_price_invalid(), UNREADABLE_PRICE
    )


def exclude_quarantined_products(raw: DataFrame) -> DataFrame:
    """Filter out the raw products that `quarantined_products` selects."""
    return raw.filter(quarantine_reason().isNull())


def parse_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return raw.select(*_product_columns(), *keep)


def clean_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parse_products(exclude_quarantined_products(raw), keep).filter(
        survives(PRODUCT_RULES)
    )


def quarantined_products(
    raw: DataFrame, run_time: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the products to quarantine, with their text repaired for manual review."""
    derived = {
        **_repair_text_columns("title", "category"),
        "price_raw": col("price"),
        "quarantined_at": time_literal(run_time) if run_time else utc_now(),
        "quarantine_reason": quarantine_reason(),
    }
    products = raw.select(
        *_project_columns(schemas.PRODUCTS_QUARANTINE.names, derived), *keep
    )
    return products.filter(isnotnull("quarantine_reason"))


def parse_orders(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return text.with_clean_name(raw, "s_item_name", "item_name").select(
        *_order_columns(), *keep
    )


def clean_orders(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parse_orders(raw, keep).filter(survives(ORDER_RULES))


def is_return() -> Column:
    """Check whether a cleaned line is a return; a null or malformed status counts as a sale."""
    return col("order_status").eqNullSafe(RETURN)


@cache
def _customer_columns() -> tuple[Column, ...]:
    derived = {
        "customer_id": col("internal_customer_id"),
        "email": lower("email"),
        "registration_date": with_codegen_split(
            parsing.iso_time(col("registration_date"))
        ),
        "gender": parsing.gender_code(col("gender")),
        "member_points": parsing.safe_int(col("member_points")),
        **_repair_text_columns("first_name", "last_name", "city", "state"),
    }
    return _project_columns(schemas.CUSTOMERS_SILVER.names, derived)


@cache
def _product_columns() -> tuple[Column, ...]:
    derived = {
        "price": parsing.safe_decimal(col("price"), PRICE_TYPE),
        "msrp": parsing.safe_decimal(col("msrp"), PRICE_TYPE),
        "sales_channel": col("c_sales_channel"),
        **_repair_text_columns("title", "category"),
        **_repair_text_columns("size", "color", "fit", "style", prefix="c_"),
    }
    return _project_columns(schemas.PRODUCTS_SILVER.names, derived)


@cache
def _order_columns() -> tuple[Column, ...]:
    raw_name = col("s_item_name")
    derived = {
        "order_id": col("order_ref"),
        "email": lower("email"),
        "order_ts": with_codegen_split(parsing.till_time(col("order_time"))),
        "item": col("item"),
        "item_name": col("item_name"),
        "quantity": parsing.safe_int(col("quantity")),
        "unit_price": with_codegen_split(
            parsing.safe_decimal(col("price"), PRICE_TYPE)
        ),
        "order_amount": parsing.safe_decimal(col("f_order_amount"), AMOUNT_TYPE),
        "order_discount": with_codegen_split(
            parsing.safe_decimal(col("f_order_discount"), AMOUNT_TYPE)
        ),
        **_repair_text_columns("store_name", "item_category", prefix="s_"),
        **_repair_text_columns(
            "item_size", "item_color", "item_fit", "item_style", prefix="s_"
        ),
        "text_issue_type": with_codegen_split(text.issue_type(raw_name)),
        "had_text_issue": with_codegen_split(
            text.has_text_issue(raw_name, col("s_item_category"))
        ),
    }
    return _project_columns(schemas.ORDERS_SILVER.names, derived, prefix="s_")


def _repair_text_columns(*names: str, prefix: str = "") -> dict[str, Column]:
    return {
        name: with_codegen_split(text.repair_mojibake(col(prefix + name)))
        for name in names
    }


def _project_columns(
    names: Sequence[str], derived: dict[str, Column], prefix: str = ""
) -> tuple[Column, ...]:
    """Build a table's projection; columns not in `derived` come from the raw `<prefix><name>`."""
    return tuple(
        alias_columns({name: derived.get(name, col(prefix + name)) for name in names})
    )
