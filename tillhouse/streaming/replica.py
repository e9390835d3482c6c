"""Data lake tables maintained from the order-entry app's change data capture (CDC) log.

Change events may be duplicated or arrive out of order; the highest `change_id` per order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.totals import money_sum
from tillhouse.operators.joins import union_all
from tillhouse.plans.app_orders import (
    DELETE,
    to_change_log,
    last_changes,
    current_orders,
)
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import SnapshotTable
from tillhouse.streaming.flows import Flow, Source

# The columns of an order's latest change that are needed to update store totals.
_STORE_TOTALS_INPUT_COLUMNS = [
    "order_id",
    "change_id",
    "change_op",
    "store_name",
    "order_amount",
]


class OrderReplica:
    """A replica of the app's orders table. Each update upserts only the changed orders."""

    def __init__(self, spark: SparkSession, path: str):
        self.entries = KeyedTable(spark, path, ["order_id"], last_changes)

    def load_once(self, orders: DataFrame) -> None:
        """Load the initial snapshot that precedes the change log, unless already loaded."""
        self.entries.create_if_absent(to_change_log(orders))

    def update(self, change_log: Source) -> None:
        Flow(change_log.stream(), self.entries, self.apply).run()

    def apply(self, changes: DataFrame, version: int) -> None:
        self.entries.merge(last_changes(changes), version)

    def read(self) -> DataFrame:
        return current_orders(self.entries.read())


class StoreTotals:
    """Order counts and revenue per store, maintained incrementally from change events.

    Change events carry no before image, so previous values come from a companion replica.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.totals = SnapshotTable(spark, f"{path}/totals")
        self.replica = OrderReplica(spark, f"{path}/orders")

    def load_once(self, orders: DataFrame) -> None:
        """Load the replica and totals from the initial snapshot, unless already loaded."""
        self.replica.load_once(orders)
        initial_deltas = [
            _to_signed_deltas(self.replica.read(), suffix)
            for suffix in ("before", "after")
        ]
        self.totals.create_if_absent(_aggregate_store_totals(initial_deltas))

    def update(self, change_log: Source) -> None:
        Flow(change_log.stream(), self.replica.entries, self._apply).run()

    def read(self) -> DataFrame:
        """Return initial and current totals for each store that had orders initially or has any now."""
        return self.totals.read()

    def _apply(self, changes: DataFrame, version: int) -> None:
        # Commit totals first: they need the previous replica, and the replica commit ends the batch.
        if not self.totals.has_version(version):
            previous = self.replica.entries.read(
                only=changes.select("order_id").distinct()
            )
            previous = materialise(
                previous.select(_STORE_TOTALS_INPUT_COLUMNS), "replaced-orders"
            )
            latest = last_changes(
                previous.union(changes.select(_STORE_TOTALS_INPUT_COLUMNS))
            )
            not_deleted = col("change_op") != DELETE
            retractions = _to_signed_deltas(
                previous.filter(not_deleted), "after", sign=-1
            )
            additions = _to_signed_deltas(latest.filter(not_deleted), "after")
            self.totals.replace(
                _aggregate_store_totals([self.totals.read(), retractions, additions]),
                version,
            )
        self.replica.apply(changes, version)


def _to_signed_deltas(orders: DataFrame, suffix: str, sign: int = 1) -> DataFrame:
    return orders.select(
        "store_name",
        lit(sign).alias(f"orders_{suffix}"),
        (sign * col("order_amount")).alias(f"revenue_{suffix}"),
    )


def _aggregate_store_totals(dfs: list[DataFrame]) -> DataFrame:
    agg_exprs = []
    for suffix in ("before", "after"):
        orders_col = f"orders_{suffix}"
        revenue_col = f"revenue_{suffix}"
        agg_exprs += [
            F.sum(orders_col).alias(orders_col),
            money_sum(revenue_col).alias(revenue_col),
        ]
    store_totals = union_all(dfs).groupBy("store_name").agg(*agg_exprs).fillna(0)
    return store_totals.filter((col("orders_before") > 0) | (col("orders_after") > 0))
