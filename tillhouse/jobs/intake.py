"""Ingest orders submitted through the order-entry app."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import IntegerType, StringType

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.joins import anti_join_known_keys
from tillhouse.plans.app_orders import new_orders, rejection_reason
from tillhouse.sources.schemas import APP_ORDER_REQUESTS, APP_ORDERS, with_columns
from tillhouse.sources.tables import VERSION, AppendTable, conform_to_schema


class OrderIntake:
    """Maintains a table with one immutable row per `order_id` and a table of rejected requests.

    `replica` is the read replica for analysts, with the `run_no` that ingested each order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.orders = AppendTable(spark, f"{path}/orders", APP_ORDERS)
        rejected_schema = with_columns(APP_ORDER_REQUESTS, reason=StringType())
        self.rejected = AppendTable(spark, f"{path}/rejected_requests", rejected_schema)
        replica_schema = with_columns(APP_ORDERS, run_no=IntegerType())
        self.replica = AppendTable(spark, f"{path}/replica", replica_schema)

    def run(self, requests_df: DataFrame, run_time: datetime | None = None) -> None:
        """Submit the requests, then update the replica."""
        self.submit(requests_df, run_time)
        self.replicate()

    def replicate(self) -> None:
        """Copy any unreplicated commits to the replica."""
        version = self.orders.last_version()
        if self.orders.versions() and not self.replica.has_version(version):
            new_df = self.orders.appended(self.replica.first_missing_version(), version)
            replica_df = new_df.withColumnRenamed(VERSION, "run_no").to(
                self.replica.schema
            )
            self.replica.append(replica_df, version)

    def submit(self, requests_df: DataFrame, run_time: datetime | None = None) -> None:
        """Insert the first request for each new ID and write invalid requests to `rejected`.

        Missing columns are null, except the timestamp, which defaults to `run_time` or the current
        time. Resubmitting the same requests adds no rows.
        """
        requests_df = conform_to_schema(requests_df, APP_ORDER_REQUESTS)
        rejected_df = requests_df.withColumn("reason", rejection_reason()).filter(
            isnotnull("reason")
        )
        rejected_df = anti_join_known_keys(
            rejected_df, self.rejected.read(), "request_id"
        )
        run_concurrently(
            self.spark,
            [
                partial(
                    self.orders.append,
                    new_orders(requests_df, self.orders.read(), run_time),
                ),
                partial(self.rejected.append, rejected_df),
            ],
        )
