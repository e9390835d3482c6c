"""Queries on the order-entry app's table, its requests and its change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.times import time_literal
from tillhouse.jobs.intake import OrderIntake
from tillhouse.operators import keyed
from tillhouse.plans import app_orders
from tillhouse.queries.common import RUN_TIME, stored
from tillhouse.sources.inputs import open_input, read_input
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.replica import OrderReplica, StoreTotals


def intake_insert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit all requests, keeping the first per order id, and return the order table.

    Existing orders are never updated. Requests with a null id or an out-of-range amount are
    quarantined in a separate table.
    """
    intake = OrderIntake(spark, new_scratch_path(spark, "intake"))
    intake.orders.create_if_absent(read_input(spark, data_dir, "app_orders"))
    intake.submit(read_input(spark, data_dir, "app_order_requests"))
    return intake.orders.read()


def intake_to_lake_run(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = RUN_TIME,
    second_run: datetime = datetime(2026, 1, 13),
) -> DataFrame:
    """Return the lake replica of the order table after two insert-and-replicate runs.

    The first run submits the requests received before it; the second submits all requests. With
    `received_at` dropped, new orders take their run's timestamp. `run_no` is 0 for older orders.
    """
    intake = OrderIntake(spark, new_scratch_path(spark, "intake"))
    intake.orders.create_if_absent(read_input(spark, data_dir, "app_orders"))
    intake.replicate()
    requests = read_input(spark, data_dir, "app_order_requests")
    first_batch = requests.filter(col("received_at") < time_literal(first_run))
    intake.run(first_batch.drop("received_at"), first_run)
    intake.run(requests.drop("received_at"), second_run)
    return intake.replica.read()


def intake_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, ignored and rejected requests per upload.

    Each request has one outcome: `null_key`, `out_of_range`, `already_stored`, `repeated` or
    `inserted`.
    """
    requests = read_input(spark, data_dir, "app_order_requests")
    return app_orders.request_outcomes(
        requests, read_input(spark, data_dir, "app_orders")
    )


def intake_recent_orders(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the `count` most recent orders."""
    return app_orders.recent_orders(read_input(spark, data_dir, "app_orders"), count)


def intake_replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into the lake replica of the order table and return the replica.

    The change with the highest log position wins for each order, so duplicate and out-of-order
    changes are tolerated.
    """
    replica = OrderReplica(spark, new_scratch_path(spark, "order_replica"))
    replica.load_once(read_input(spark, data_dir, "app_orders"))
    replica.update(open_input(spark, data_dir, "app_order_changes"))
    return replica.read()


def store_sales_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per store, before and after applying the change log incrementally.

    An update or delete retracts the order's old values, even if they belong to another store.
    """
    totals = StoreTotals(spark, new_scratch_path(spark, "store_totals"))
    totals.load_once(read_input(spark, data_dir, "app_orders"))
    totals.update(open_input(spark, data_dir, "app_order_changes"))
    return totals.read()


def table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates between the previous and current order snapshots.

    An update produces two rows, a pre-image and a post-image. Unchanged orders are omitted.
    """
    before, after = (
        read_input(spark, data_dir, t) for t in ("app_orders_prev", "app_orders")
    )
    return keyed.table_changes(before, after, ["order_id"])


def app_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity period (SCD Type 2).

    Supports point-in-time lookups. A delete closes the current version without opening a new one.
    """
    changes = read_input(spark, data_dir, "app_order_changes")
    history = app_orders.order_history(
        read_input(spark, data_dir, "app_orders"), changes
    )
    value_columns = ("store_name", "order_amount", "order_status")
    validity_columns = ("valid_from", "valid_to", "is_current")
    versions = stored(history, "order_history").read()
    return versions.select("order_id", "version_no", *value_columns, *validity_columns)
