"""Setup and synthetic data generation for the three append-only bronze tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.ordering import IndexedRows
from tillhouse.plans import synthesis
from tillhouse.plans.synthesis import GeneratorRun
from tillhouse.sources.scratch import step_scratch
from tillhouse.sources.tables import VERSION, AppendTable, CommitLog, conform_to_schema

RAW_TABLES = ("orders", "customers", "products")

_DIMENSION_POOL_BUILDERS = {
    "customers": synthesis.customer_pool,
    "products": synthesis.product_pool,
}


@dataclass(frozen=True)
class BatchSizes:
    """Number of rows to generate per table in one run."""

    orders: int = 5_000_000
    customers: int = 10_000
    products: int = 2_000


class Bronze:
    """The raw tables under `path`. Source columns and dirty values are preserved as is.

    Each commit stores the table's maximum `load_no` in its metadata, and the dimensions are kept
    indexed for sampling, so the cost of a new load does not grow with the number of earlier loads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = {
            name: AppendTable(spark, f"{path}/{name}") for name in RAW_TABLES
        }
        self._pools = {
            name: AppendTable(spark, f"{path}/{name}_pool")
            for name in _DIMENSION_POOL_BUILDERS
        }
        self._runs = CommitLog(spark, f"{path}/generator_runs")

    def set_up(self, sources: Mapping[str, DataFrame]) -> dict[str, bool]:
        """Create missing tables as copies of their sources and return whether each was created."""
        missing_tables = [
            name for name, table in self.tables.items() if not table.versions()
        ]
        run_concurrently(
            self.spark,
            (partial(self._commit, name, sources[name], 0) for name in missing_tables),
        )
        return {name: name in missing_tables for name in RAW_TABLES}

    def append(self, batches: Mapping[str, DataFrame]) -> None:
        """Append each batch to the table named by its key, matching columns by name.

        Rows without a `load_no` are assigned the next load number.
        """
        load_no = lit(self.next_load())

        def append_batch(name: str, df: DataFrame) -> None:
            load_no_cols = [
                column for column in df.columns if column.lower() == "load_no"
            ]
            self._commit(
                name, df.withColumn("load_no", coalesce(*load_no_cols, load_no))
            )

        run_concurrently(
            self.spark, (partial(append_batch, *batch) for batch in batches.items())
        )

    def append_generated(
        self, run: GeneratorRun, sizes: BatchSizes = BatchSizes()
    ) -> None:
        """Append generated order lines, customers and products, in that order, as one new load.

        Rows are sampled from the table versions recorded when the run first started. Runs are
        idempotent: a retry, however much later, only performs the writes that are still missing.
        """
        if not self._runs.has_version(int(run.stamp)):
            with self._runs.committing(int(run.stamp), note=self._starting_point):
                pass
        run_metadata = self._runs.note(int(run.stamp))
        customers, products = (
            self._pool(name, run_metadata["versions"][name])
            for name in _DIMENSION_POOL_BUILDERS
        )
        batches = {
            "orders": synthesis.generate_order_lines(
                customers, products, sizes.orders, run
            ),
            "customers": synthesis.clone_customers(customers, sizes.customers, run),
            "products": synthesis.clone_products(products, sizes.products, run),
        }
        for name, df in batches.items():
            if not self.tables[name].has_commit_noted(
                "run", run.stamp, run_metadata["versions"][name]
            ):
                load_df = df.withColumn("load_no", lit(run_metadata["load_no"]))
                self._commit(name, load_df, run=run.stamp)

    def next_load(self) -> int:
        """Return the maximum `load_no` across the three tables, plus one."""
        return max(map(_get_max_load_no, self.tables.values())) + 1

    def read_all(self) -> dict[str, DataFrame]:
        """Return a snapshot of each table, unaffected by later appends."""
        return {name: table.read() for name, table in self.tables.items()}

    def _commit(
        self, name: str, df: DataFrame, version: int | None = None, **metadata
    ) -> None:
        table = self.tables[name]
        observation = Observation()
        with table.writing(**metadata):
            df = conform_to_schema(df, table.schema) if table.versions() else df
            max_load_no = greatest(F.max("load_no"), lit(_get_max_load_no(table)))
            observed_df = df.observe(observation, max_load_no.alias("greatest_load"))
            table.append(observed_df, version, note=lambda: observation.get)

    def _starting_point(self) -> dict:
        """Update the sampling pools and return a new run's load number and source versions."""
        versions = {name: table.last_version() for name, table in self.tables.items()}
        steps = (
            partial(self._number, name, versions[name])
            for name in _DIMENSION_POOL_BUILDERS
        )
        run_concurrently(self.spark, steps)
        return {"load_no": self.next_load(), "versions": versions}

    def _number(self, name: str, version: int) -> None:
        """Index a dimension's new rows and append them to its sampling pool."""
        pool = self._pools[name]
        if pool.has_version(version):
            return
        with step_scratch(self.spark):
            new_df = (
                self.tables[name]
                .appended(pool.first_missing_version(), version)
                .drop(VERSION)
            )
            (indexed_df, added_count), pool_size = _DIMENSION_POOL_BUILDERS[name](
                new_df
            ), pool.note().get("size", 0)
            reindexed_df = indexed_df.withColumn("idx", col("idx") + pool_size)
            pool.append(reindexed_df, version, note={"size": pool_size + added_count})

    def _pool(self, name: str, version: int) -> IndexedRows:
        pool = self._pools[name]
        return IndexedRows(pool.read(as_of=version), pool.note(version)["size"])


def _get_max_load_no(table: AppendTable) -> int:
    """Read the maximum `load_no` from commit metadata, scanning only after an external commit."""
    if not table.versions():
        return -1
    if (max_load_no := table.note().get("greatest_load")) is not None:
        return max_load_no
    return table.read().agg(coalesce(F.max("load_no"), lit(-1))).first()[0]
