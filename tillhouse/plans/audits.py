"""Audit reports on rejected rows, join fan-out, unmatched keys and inconsistent data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    assert_true,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    format_string,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.parsing import safe_int
from tillhouse.functions.rows import fingerprint, explode_variants
from tillhouse.functions.totals import MONEY_TYPE, money_sum
from tillhouse.operators.expectations import survives
from tillhouse.operators.joins import union_all
from tillhouse.plans import silver
from tillhouse.plans.facts import repeated_keys

# The join key from order lines to each dimension.
DIMENSION_KEYS = {"customer": "email", "product": "item"}


def rejected_order_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines that cleaning drops, unmodified, with a violation flag for each rule."""
    parsed_df = silver.parse_orders(
        raw.withColumn("raw", struct(*raw.columns)), keep=["raw"]
    )
    return parsed_df.filter(~survives(silver.ORDER_RULES)).select(
        "raw.*",
        silver.POSITIVE_QUANTITY.broken().alias("bad_quantity"),
        silver.VALID_AMOUNT.broken().alias("bad_amount"),
        silver.VALID_ORDER_ID.broken().alias("bad_order_id"),
    )


def layer_reconciliation(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile each load's raw row count with its silver, quarantined and dropped counts.

    Evaluating the result fails if a row is lost or double-counted. Silver and quarantined rows are
    counted from the actual cleaning output rather than inferred.
    """
    load_cols = ["load_no"]
    parsed_customers = silver.parse_customers(customers, load_cols)
    parsed_products = silver.parse_products(
        silver.exclude_quarantined_products(products), load_cols
    )
    outputs_by_table = {
        "raw_orders": {
            "raw": orders,
            "silver": silver.clean_orders(orders, load_cols),
            "dropped": rejected_order_lines(orders),
        },
        "raw_customers": {
            "raw": customers,
            "silver": silver.clean_customers(customers, load_cols),
            "dropped": parsed_customers.filter(~survives(silver.CUSTOMER_RULES)),
        },
        "raw_products": {
            "raw": products,
            "silver": silver.clean_products(products, load_cols),
            "quarantined": silver.quarantined_products(products, keep=load_cols),
            "dropped": parsed_products.filter(~survives(silver.PRODUCT_RULES)),
        },
    }
    tagged_df = union_all(
        df.select(
            lit(table).alias("source_table"), *load_cols, lit(status).alias("fate")
        )
        for table, outputs in outputs_by_table.items()
        for status, df in outputs.items()
    )
    statuses = ("raw", "silver", "quarantined", "dropped")
    counts = (
        count_if(col("fate") == status).alias(f"{status}_rows") for status in statuses
    )
    load_counts = tagged_df.groupBy("source_table", *load_cols).agg(*counts)
    is_reconciled = expr("raw_rows = silver_rows + quarantined_rows + dropped_rows")
    error_message = format_string(
        "load %d of %s does not add up", "load_no", "source_table"
    )
    return load_counts.filter(assert_true(is_reconciled, error_message).isNull())


def join_fanout(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Report duplicate dimension keys and the extra fact rows and revenue they produce."""
    duplicate_keys = union_all(
        repeated_keys(df, DIMENSION_KEYS[name])
        .select(lit(name), "*")
        .toDF("dimension", "key_value", "dimension_rows")
        for name, df in {"customer": customers, "product": products}.items()
    )
    extra_copies = col("dimension_rows") - 1
    return duplicate_keys.join(
        _sales_per_key(lines), ["dimension", "key_value"], "left"
    ).select(
        *duplicate_keys.columns,
        zeroifnull("lines").alias("order_lines"),
        (zeroifnull("lines") * extra_copies).alias("extra_rows"),
        (zeroifnull("revenue") * extra_copies).cast(MONEY_TYPE).alias("extra_revenue"),
    )


def unmatched_keys(
    lines: DataFrame, raw_customers: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Report join keys with no clean dimension row, classified as null, rejected or unknown."""
    flagged_products = raw_products.withColumn(
        "admitted", silver.quarantine_reason().isNull()
    )
    dimensions = {
        "customer": (
            silver.parse_customers(raw_customers),
            survives(silver.CUSTOMER_RULES),
        ),
        "product": (
            silver.parse_products(flagged_products, keep=["admitted"]),
            col("admitted") & survives(silver.PRODUCT_RULES),
        ),
    }
    source_keys = union_all(
        parsed_df.select(lit(name), DIMENSION_KEYS[name], is_valid).toDF(
            "dimension", "key_value", "kept"
        )
        for name, (parsed_df, is_valid) in dimensions.items()
    )
    known_keys = source_keys.groupBy("dimension", "key_value").agg(
        bool_or("kept").alias("kept")
    )
    reason = (
        when(isnull("key_value"), "null_key")
        .when(isnull("kept"), "unknown")
        .when(~col("kept"), "rejected")
    )
    sales_by_key = _sales_per_key(lines).join(
        known_keys, ["dimension", "key_value"], "left"
    )
    classified_df = sales_by_key.select(
        "dimension", "key_value", reason.alias("reason"), "lines", "revenue"
    )
    return classified_df.filter(isnotnull("reason"))


def duplicate_order_lines(raw: DataFrame) -> DataFrame:
    """Report duplicate line ids, classified as exact redeliveries or conflicting versions.

    Only a fingerprint of each wide row is shuffled.
    """
    content_hash = fingerprint([name for name in raw.columns if name != "load_no"])
    counts_by_id = (
        raw.filter(isnotnull("order_ref"))
        .select("order_ref", "load_no", content_hash.alias("content"))
        .groupBy("order_ref")
        .agg(
            count("*").alias("copies"),
            count_distinct("content").alias("versions"),
            *_load_range_aggregates(),
        )
    )
    duplicate_type = when(col("versions") == 1, "redelivery").otherwise("conflict")
    return counts_by_id.filter(col("copies") > 1).withColumn("kind", duplicate_type)


def order_amount_audit(lines: DataFrame) -> DataFrame:
    """Report clean lines whose price, quantity, amount and discount are inconsistent."""
    amount = col("order_amount")
    difference = (amount - col("unit_price") * col("quantity")).cast(MONEY_TYPE)
    problem = (
        when(isnull("unit_price"), "no_price")
        .when(difference != 0, "amount_mismatch")
        .when(~col("order_discount").between(0, amount), "bad_discount")
    )
    audit_cols = (
        "order_id",
        "quantity",
        "unit_price",
        "order_amount",
        "order_discount",
    )
    classified_df = lines.select(
        *audit_cols, problem.alias("problem"), difference.alias("difference")
    )
    return classified_df.filter(isnotnull("problem"))


def ticket_totals_audit(raw: DataFrame) -> DataFrame:
    """Report tickets whose valid line quantities do not sum to the total declared by the till.

    Only the latest version of each line is counted, so redeliveries and corrections cause no false
    positives. Missing units indicate lines that were rejected or have not arrived. Rejected lines
    still supply the declared total, so a ticket with only rejected lines is reported with 0 units.
    """
    lines = silver.parse_orders(
        raw, ["s_order_id", "i_order_total_items", "load_no", "updatedate"]
    )
    declared = safe_int(col("i_order_total_items")).alias("declared")
    version = struct("load_no", "updatedate", "quantity", declared)
    valid_version = when(survives(silver.ORDER_RULES), version)
    units = col("units")
    declared_units = col("declared_units")
    problem = when(units < declared_units, "units_missing").otherwise("units_extra")
    return (
        lines.filter(col("s_order_id") != "")
        .groupBy(col("s_order_id").alias("ticket_id"), "order_id")
        .agg(F.max(version).alias("newest"), F.max(valid_version).alias("newest_valid"))
        .groupBy("ticket_id")
        .agg(
            count("newest_valid").alias("lines"),
            zeroifnull(F.sum("newest_valid.quantity")).alias("units"),
            F.max("newest.declared").alias("declared_units"),
        )
        .filter(units != declared_units)
        .withColumn("problem", problem)
    )


def rescued_fields(raw: DataFrame) -> DataFrame:
    """Report the line count and load range of each unexpected field in `_rescued_data`.

    A new field that persists across loads indicates schema drift in the source. Values that are
    not JSON objects are counted under a null field.
    """
    fields = explode_outer(array_distinct(json_object_keys("_rescued_data")))
    return (
        raw.filter(isnotnull("_rescued_data"))
        .select(fields.alias("field"), "load_no")
        .groupBy("field")
        .agg(count("*").alias("lines"), *_load_range_aggregates())
    )


def row_counts(**states: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts with one row per `table_name` and one column per state.

    Each keyword argument names a state and must map the same table names to DataFrames.
    """
    counts = [count_if(col("state") == state).alias(state) for state in states]
    return union_all(
        union_all(
            tables[name].select(lit(state).alias("state"))
            for state, tables in states.items()
        ).agg(lit(name).alias("table_name"), *counts)
        for name in next(iter(states.values()))
    )


def _load_range_aggregates() -> list[Column]:
    return [F.min("load_no").alias("first_load"), F.max("load_no").alias("last_load")]


def _sales_per_key(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and revenue per customer key and per product key in a single pass."""
    keys = explode_variants(
        {"dimension": lit(name), "key_value": col(key)}
        for name, key in DIMENSION_KEYS.items()
    )
    return (
        lines.select(keys, "order_amount")
        .groupBy("dimension", "key_value")
        .agg(count("*").alias("lines"), money_sum("order_amount").alias("revenue"))
    )
