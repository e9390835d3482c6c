"""Orders from the order-entry app: submitted requests, the keyed table and its change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from tillhouse.functions.parsing import AMOUNT_TYPE, PRICE_TYPE
from tillhouse.functions.times import time_literal, utc_now
from tillhouse.operators.joins import left_join, union_all, anti_join_known_keys
from tillhouse.operators.keyed import top_per_key
from tillhouse.operators.ordering import running_totals
from tillhouse.sources.schemas import APP_ORDERS

DELETE = "delete"
NULL_KEY = "null_key"
OUT_OF_RANGE = "out_of_range"

RECENT_COLUMNS = (
    "order_id order_ts store_name item_name quantity order_amount payment_method order_status"
).split()

_STORED_TYPES = {"unit_price": PRICE_TYPE, "order_amount": AMOUNT_TYPE}
_LOG_POSITIONS_PER_BLOCK = 1 << 14


def rejection_reason() -> Column:
    """Return the reason a request is rejected, or null if it is valid."""
    reason = when(isnull("order_id"), NULL_KEY)
    for name, target_type in _STORED_TYPES.items():
        overflows = isnotnull(name) & col(name).try_cast(target_type).isNull()
        reason = reason.when(overflows, OUT_OF_RANGE)
    return reason


def new_orders(
    requests: DataFrame, existing_orders: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return the first valid request for each new order id, in the orders table schema.

    A missing timestamp is filled with `run_time`, which defaults to the current time.
    """
    order_ts = coalesce(
        "received_at", time_literal(run_time) if run_time else utc_now()
    )
    first_requests = top_per_key(
        requests.filter(rejection_reason().isNull()), ["order_id"], [col("request_id")]
    )
    casts = {
        name: col(name).cast(target_type) for name, target_type in _STORED_TYPES.items()
    }
    return (
        anti_join_known_keys(first_requests, existing_orders, "order_id")
        .withColumns({**casts, "order_ts": order_ts})
        .select(*APP_ORDERS.names)
    )


def request_outcomes(requests: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Count the requests that `new_orders` would insert, ignore or reject in each upload batch."""
    outcomes = requests.select(
        "order_id", "request_id", "batch_id", rejection_reason().alias("outcome")
    )
    existing_keys = existing_orders.select(
        "order_id", lit("already_stored").alias("known")
    )
    outcomes = left_join(
        outcomes, {"order_id": existing_keys}, "many_to_one"
    ).withColumn("outcome", coalesce("outcome", "known", lit("new")))
    inserts = (
        outcomes.filter(col("outcome") == "new")
        .groupBy("order_id")
        .agg(min_by("batch_id", "request_id").alias("batch_id"), lit(1).alias("wins"))
    )

    def count_outcome(outcome: str) -> Column:
        return count_if(col("outcome") == outcome)

    return (
        union_all([outcomes, inserts])
        .groupBy("batch_id")
        .agg(
            F.count("outcome").alias("requests"),
            *(
                count_outcome(name).alias(name)
                for name in (NULL_KEY, OUT_OF_RANGE, "already_stored")
            ),
            (count_outcome("new") - F.count("wins")).alias("repeated"),
            F.count("wins").alias("inserted"),
        )
    )


def recent_orders(orders: DataFrame, count: int = 50) -> DataFrame:
    """Return the latest orders. Orders in one upload share a timestamp, so the id breaks ties."""
    return (
        orders.select(*RECENT_COLUMNS)
        .orderBy(desc("order_ts"), "order_id")
        .limit(count)
    )


def to_change_log(orders: DataFrame) -> DataFrame:
    """Convert orders to synthetic change log inserts that sort before all real entries."""
    return orders.select(
        lit(None).cast("long").alias("change_id"),
        col("order_ts").alias("committed_at"),
        lit("insert").alias("change_op"),
        *APP_ORDERS.names,
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order.

    Deletes are kept as tombstones so that a late-arriving older change cannot undo them.
    """
    return top_per_key(changes, ["order_id"], [desc_nulls_last("change_id")])


def current_orders(latest_changes: DataFrame) -> DataFrame:
    """Build the current orders snapshot from the output of `last_changes`."""
    return latest_changes.filter(col("change_op") != DELETE).select(*APP_ORDERS.names)


def order_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 order history. A delete closes a version without opening a new one."""
    is_version = col("change_op") != DELETE
    events = running_totals(
        to_change_log(orders).unionByName(changes.distinct()),
        group=["order_id"],
        order="change_id",
        block_width=_LOG_POSITIONS_PER_BLOCK,
        measures={"versions": is_version.cast("long")},
        look_ahead=["committed_at"],
    )
    return events.filter(is_version).select(
        *APP_ORDERS.names,
        col("versions_so_far").cast("int").alias("version_no"),
        col("committed_at").alias("valid_from"),
        col("next_committed_at").alias("valid_to"),
        isnull("next_committed_at").alias("is_current"),
    )
