"""The six silver and gold tables, each written by a stream with its own checkpoint.

customers -> customers_silver ------------------+
products  -> products_silver -------------------+-> fact_orders
          -> products_quarantine                |
orders    -> orders_silver ---------------------+
                           -> return_predictions
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.expectations import Rule, append_with_expectations, rule_counts
from tillhouse.operators.joins import union_all
from tillhouse.plans import silver
from tillhouse.plans.predictions import return_predictions
from tillhouse.sources import schemas
from tillhouse.sources.revisable_table import RevisableTable
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.fact_table import FactTable
from tillhouse.streaming.flows import Flow, Source

VALIDATED_TABLES = ("customers_silver", "products_silver", "orders_silver")
SILVER_TABLES = (*VALIDATED_TABLES, "products_quarantine")
GOLD_TABLES = ("fact_orders", "return_predictions")
ALL_TABLES = SILVER_TABLES + GOLD_TABLES


class MedallionPipeline:
    """Maintains the tables under `path`. `raw` maps orders, customers and products to their sources.

    An update makes one commit per table. A backlog larger than `batch_bytes` is split into several
    micro-batches, so only the last one needs reprocessing after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        raw: Mapping[str, Source],
        batch_bytes: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.raw = raw
        self.batch_bytes = batch_bytes

        def build_table(name: str, schema: StructType) -> AppendTable:
            return AppendTable(spark, f"{path}/{name}", schema)

        self.customers_silver = build_table(
            "customers_silver", schemas.CUSTOMERS_SILVER
        )
        self.products_silver = build_table("products_silver", schemas.PRODUCTS_SILVER)
        # Also store the full raw listing so it can be reprocessed into a product once corrected.
        self.products_quarantine = RevisableTable(
            spark,
            f"{path}/products_quarantine",
            schemas.PRODUCTS_QUARANTINE,
            listing=schemas.RAW_PRODUCTS,
        )
        self.orders_silver = build_table("orders_silver", schemas.ORDERS_SILVER)
        self.fact_orders = FactTable(spark, f"{path}/fact_orders")
        self.return_predictions = build_table(
            "return_predictions", schemas.INFERENCE_LOG
        )
        self.tables: dict[str, AppendTable] = {
            name: getattr(self, name) for name in ALL_TABLES
        }

    def update(
        self, run_time: datetime | None = None, only: Collection[str] = ALL_TABLES
    ) -> None:
        """Incrementally process new input and append the results to each table.

        The silver tables are updated concurrently, followed by the gold tables. An interrupted run
        is completed by the next one. `run_time` is recorded on quarantined products.
        """
        if unknown := set(only) - set(ALL_TABLES):
            raise ValueError(f"no such tables: {', '.join(sorted(unknown))}")
        flow_builders = self._flows(run_time)

        def run_flow(name: str) -> None:
            flow_builders[name]().run()

        for layer in (SILVER_TABLES, GOLD_TABLES):
            run_concurrently(
                self.spark, (partial(run_flow, name) for name in layer if name in only)
            )

    def start(self, trigger_interval: str) -> list[StreamingQuery]:
        """Start all streams with a trigger interval such as '1 minute'; they run until stopped.

        The streams run independently, so more fact rows need a backfill than with `update`.
        """
        return [
            build_flow().start(trigger_interval)
            for build_flow in self._flows(run_time=None).values()
        ]

    def read_all(self) -> dict[str, DataFrame]:
        """Return a snapshot of each table, unaffected by later updates."""
        return {name: table.read() for name, table in self.tables.items()}

    def rule_counts(self) -> DataFrame:
        """Return passed and failed row counts for each data quality rule, per `dataset` and commit."""
        return union_all(
            rule_counts(self.tables[name]).select(lit(name).alias("dataset"), "*")
            for name in VALIDATED_TABLES
        )

    def _flows(self, run_time: datetime | None) -> dict[str, Callable[[], Flow]]:
        return {
            "customers_silver": self._customers,
            "products_silver": self._products,
            "products_quarantine": partial(self._quarantine, run_time),
            "orders_silver": self._orders,
            "fact_orders": self._facts,
            "return_predictions": self._predictions,
        }

    def _customers(self) -> Flow:
        parsed = silver.parse_customers(self._raw_stream("customers"))
        return _build_validated_flow(
            parsed, self.customers_silver, silver.CUSTOMER_RULES
        )

    def _products(self) -> Flow:
        parsed = silver.parse_products(
            silver.exclude_quarantined_products(self._raw_stream("products"))
        )
        return _build_validated_flow(parsed, self.products_silver, silver.PRODUCT_RULES)

    def _quarantine(self, run_time: datetime | None) -> Flow:
        listing = struct(*schemas.RAW_PRODUCTS.names)
        raw = self._raw_stream("products").withColumn("listing", listing)
        quarantined = silver.quarantined_products(raw, run_time, keep=["listing"])
        return Flow(
            quarantined, self.products_quarantine, self.products_quarantine.append
        )

    def _orders(self) -> Flow:
        parsed = silver.parse_orders(self._raw_stream("orders"))
        return _build_validated_flow(parsed, self.orders_silver, silver.ORDER_RULES)

    def _facts(self) -> Flow:
        def commit_batch(order_lines: DataFrame, version: int) -> None:
            customers = self.customers_silver.read()
            products = self.products_silver.read()
            # Detect hot keys from the commits since the last batch, scanning only two Parquet columns.
            latest_version = self.orders_silver.last_version()
            last_seen_version = self.fact_orders.latest_note_with("lines_seen").get(
                "lines_seen", 0
            )
            recent_lines = self.orders_silver.appended(
                min(last_seen_version + 1, latest_version), latest_version
            )
            commit_metadata = {"lines_seen": latest_version}
            self.fact_orders.append_lines(
                order_lines, customers, products, version, recent_lines, commit_metadata
            )

        return Flow(
            self.orders_silver.stream(self.batch_bytes), self.fact_orders, commit_batch
        )

    def _predictions(self) -> Flow:
        predictions = return_predictions(self.orders_silver.stream(self.batch_bytes))
        return Flow(
            predictions, self.return_predictions, self.return_predictions.append
        )

    def _raw_stream(self, name: str) -> DataFrame:
        return self.raw[name].stream(self.batch_bytes)


def _build_validated_flow(
    parsed: DataFrame, table: AppendTable, rules: Sequence[Rule]
) -> Flow:
    return Flow(
        parsed,
        table,
        lambda batch, version: append_with_expectations(table, batch, rules, version),
    )
