"""Materialised datasets for the sales and data quality dashboards.

Both are built on small additive aggregates, so a refresh reads only the changes since the last one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.keyed import change_sign
from tillhouse.plans import quality, sales
from tillhouse.sources.tables import (
    AppendTable,
    DatasetGroup,
    SnapshotTable,
    TableState,
)


class IncrementalAggregate:
    """An incrementally maintained aggregate of a table. `merge` combines partial aggregates.

    `summarise` receives change rows weighted by a `copies` column, which is -1 for a delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        summarise: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._stored = SnapshotTable(spark, path)
        self._summarise, self._merge = summarise, merge

    def refresh(self, table: AppendTable, state: TableState) -> DataFrame:
        """Apply the table's changes up to `state`, or recompute after a full refresh."""
        checkpoint = self._stored.note()
        if checkpoint.get("history") == state.history:
            changes_df = table.change_feed(checkpoint["covers"] + 1, state.version)
            increment_df = self._summarise(
                changes_df.withColumn("copies", change_sign())
            )
            summary_df = self._merge(self._stored.read().unionByName(increment_df))
        else:
            summary_df = self._summarise(state.rows.withColumn("copies", lit(1)))
        self._stored.replace(
            summary_df, note={"history": state.history, "covers": state.version}
        )
        return self._stored.read()


class SalesDashboard:
    """Sales KPIs, revenue by hour, store and category, and order lines by channel and payment."""

    def __init__(self, spark: SparkSession, path: str):
        self.datasets = DatasetGroup(spark, f"{path}/datasets")
        summarise = partial(sales.totals_by_label, weight="copies")
        self._totals = IncrementalAggregate(
            spark, f"{path}/totals", summarise, sales.merge_label_totals
        )

    def refresh(self, fact_table: AppendTable) -> None:
        """Atomically replace all six datasets from a single snapshot of the fact table."""
        self.datasets.commit(
            sales.dashboard(self._totals.refresh(fact_table, fact_table.state()))
        )


class QualityDashboard:
    """Text quality issues overall, by type and by hour, plus examples and the quarantine size."""

    def __init__(self, spark: SparkSession, path: str):
        self.datasets = DatasetGroup(spark, f"{path}/datasets")
        self._counts = IncrementalAggregate(
            spark, f"{path}/counts", quality.issue_counts, quality.merge_issue_counts
        )
        self._examples = IncrementalAggregate(
            spark, f"{path}/examples", quality.example_lines, quality.example_lines
        )

    def refresh(self, order_lines: AppendTable, quarantine: AppendTable) -> None:
        """Atomically replace all five datasets from a single snapshot of each table."""
        state = order_lines.state()
        steps = (
            partial(aggregate.refresh, order_lines, state)
            for aggregate in (self._counts, self._examples)
        )
        counts_df, examples_df = run_concurrently(order_lines.spark, steps)
        self.datasets.commit(
            quality.dashboard(counts_df, examples_df, quarantine.read())
        )
