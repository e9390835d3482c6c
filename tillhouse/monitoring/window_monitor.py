"""Incremental, time-windowed monitoring for time series tables and inference logs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import NumericType, StringType, StructType, TimestampNTZType

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.totals import sum_columns
from tillhouse.monitoring import classification, measures
from tillhouse.monitoring.counts import SIZES, count_values_by_cell
from tillhouse.monitoring.tallies import window_numeric_counts, window_frequency_stats
from tillhouse.monitoring.windows import WindowConfig
from tillhouse.operators.joins import union_all
from tillhouse.operators.keyed import change_sign
from tillhouse.sources.daily_table import DailyTable, collect_distinct_days
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.schemas import columns_of_type
from tillhouse.sources.scratch import materialise, step_scratch
from tillhouse.sources.tables import AppendTable, SnapshotTable

# The column_name of profile rows that hold a model's confusion counts and quality metrics.
WHOLE_TABLE = ":table"

_VALUE_COUNTS_SCHEMA = "cell_id long, column_name string, value string, n long, day int"


@dataclass(frozen=True)
class MetricConfig:
    """Configures which metrics a monitor computes.

    - `profile` and `drift`: columns to include in those metric tables. Drift compares distributions
      for numeric columns, distributions of window offsets for timestamps, and relative frequencies
      for all other types.
    - `categorical`: numeric columns, such as class labels, to treat as strings.
    - `frequent`: columns whose `top_values` most frequent values are listed in the profile table.
    - `classifier`: prediction and label columns for the profile table's classification metrics.
    """

    profile: tuple[str, ...] = ()
    drift: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    frequent: tuple[str, ...] = ()
    top_values: int = 10
    classifier: tuple[str, str] | None = None

    @property
    def columns(self) -> list[str]:
        """The deduplicated list of columns that need value counts."""
        return list(dict.fromkeys(self.profile + self.drift + self.frequent))


class WindowMonitor:
    """Incrementally maintains `profile_metrics` and `drift_metrics` for a table with the given `schema`.

    A refresh reads only the changes since the previous one and stores their value counts, with
    deletes counting as -1. From those counts alone, it recomputes the affected windows and the
    windows that use them as a baseline. Metrics for all other windows are unchanged, and counts for
    other days are not read. Deletes must not empty a window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        windows: WindowConfig,
        cover: MetricConfig,
    ):
        self.spark = spark
        self.schema = schema
        self.windows = windows
        self.cover = cover
        key_cols = [*windows.key, "column_name"]
        self.profile_metrics = KeyedTable(spark, f"{path}/profile_metrics", key_cols)
        self.drift_metrics = KeyedTable(spark, f"{path}/drift_metrics", key_cols)
        self.value_counts = DailyTable(
            spark, f"{path}/counts", StructType.fromDDL(_VALUE_COUNTS_SCHEMA)
        )
        self._cells = SnapshotTable(spark, f"{path}/cells")

        self._times = columns_of_type(schema, TimestampNTZType)
        numeric_cols = columns_of_type(schema, NumericType)
        self._numbers = [name for name in numeric_cols if name not in cover.categorical]

    def refresh(self, table: AppendTable) -> None:
        """Process new changes from the table's change feed."""
        if table.versions():
            self._catch_up(table.change_feed, table.last_version())

    def absorb(self, new_rows: DataFrame, version: int = 0) -> None:
        """Ingest rows that are not in a stored table as the next version of the monitored data."""
        self._catch_up(
            lambda *_: new_rows.withColumn("change_type", lit("insert")), version
        )

    def _catch_up(
        self, read_changes: Callable[[int, int], DataFrame], version: int
    ) -> None:
        """Update the state and metric tables to `version`.

        Each table tracks its own version, so an interrupted refresh is safe to rerun.
        """
        updaters = {self.value_counts: self._add_counts, self._cells: self._add_cells}
        steps = (
            partial(
                update,
                self.windows.with_cells(
                    read_changes(table.first_missing_version(), version)
                ),
            )
            for table, update in updaters.items()
            if not table.has_version(version)
        )
        run_concurrently(self.spark, (partial(step, version) for step in steps))

        outputs = {}
        if self.cover.profile or self.cover.frequent or self.cover.classifier:
            outputs[self.profile_metrics] = self._profile_rows
        if self.cover.drift:
            outputs[self.drift_metrics] = self._drift_rows
        stale_tables = [table for table in outputs if not table.has_version(version)]
        if not stale_tables:
            return
        with step_scratch(self.spark):
            metrics = self._measure(
                since=min(table.first_missing_version() for table in stale_tables)
            )
            if len(stale_tables) > 1:
                metrics = materialise(metrics, "window-metrics")
            merges = (
                partial(table.merge, outputs[table](metrics), version)
                for table in stale_tables
            )
            run_concurrently(self.spark, merges)

    @property
    def _totals(self) -> tuple[str, ...]:
        return classification.CONFUSION_COLUMNS if self.cover.classifier else ()

    def _add_counts(self, changes: DataFrame, version: int) -> None:
        signed_changes = changes.withColumn("n", change_sign())
        counts = count_values_by_cell(
            signed_changes, self.cover.columns or self.cover.classifier
        )
        self.value_counts.append(counts.filter(col("n") != 0), version)

    def _add_cells(self, changes: DataFrame, version: int) -> None:
        group_cols = ["cell_id", "day", *self.windows.cell_key]
        count_aggs = [F.sum(change_sign()).alias("row_count")]
        if self.cover.classifier:
            count_aggs += classification.confusion_counts(
                *self.cover.classifier, change_sign()
            )
        cells = changes.groupBy(group_cols).agg(
            *count_aggs, lit(version).alias("changed_in")
        )
        if self._cells.versions():
            merge_aggs = [
                *sum_columns("row_count", *self._totals),
                F.max("changed_in").alias("changed_in"),
            ]
            cells = (
                self._cells.read()
                .unionByName(cells)
                .groupBy(group_cols)
                .agg(*merge_aggs)
            )
        self._cells.replace(cells, version)

    def _measure(self, since: int) -> DataFrame:
        """Compute metrics for every window affected by changes from version `since` onwards.

        A timestamp column gets two rows: one flagged `as_number` for drift, and one for its profile.
        """
        routes = self.windows.routes(
            self._cells.read(), col("changed_in") >= since, self._totals
        )
        routes = materialise(
            routes if self.cover.drift else routes.filter("is_now"), "routes"
        )
        # Spark estimates as many windows as routes. Materialising reveals their much smaller size.
        windows = materialise(
            routes.select("window_id", *SIZES, "about.*").distinct(), "windows"
        )
        counts = (
            self.value_counts.on_days(collect_distinct_days(routes))
            if since
            else self.value_counts.read()
        )

        config = self.cover
        window_key = ["window_id"]
        metric_parts = []
        text_cols = [name for name in config.columns if name not in self._numbers]
        if frequency_cols := [*text_cols, *config.frequent]:
            top_k = config.top_values if config.frequent else 0
            stats = window_frequency_stats(
                counts.filter(_is_one_of(frequency_cols)), routes, self._times, top_k
            )
            stats = stats.filter(_is_one_of(text_cols) | isnotnull("value"))
            stats = materialise(stats, "tallies") if text_cols and top_k else stats
        if text_cols:
            sizes = windows.select(*window_key, *SIZES)
            text_stats = stats.filter(_is_one_of(text_cols)).join(
                sizes, window_key, "left"
            )
            string_cols = columns_of_type(self.schema, StringType)
            metric_parts.append(
                (
                    measures.compute_frequency_metrics(
                        text_stats, window_key, string_cols, self._times
                    ),
                    False,
                )
            )
        if numeric_cols := [
            name for name in config.columns if name in self._numbers + self._times
        ]:
            paired_counts = window_numeric_counts(
                counts.filter(_is_one_of(numeric_cols)), routes, self._times
            )
            metric_parts.append(
                (measures.compute_numeric_metrics(paired_counts, window_key), True)
            )
        if config.classifier:
            model_metrics = classification.with_classification_metrics(
                windows.select(*window_key, *self._totals)
            )
            profile = struct(*model_metrics.drop(*window_key).columns).alias("profile")
            whole_table = lit(WHOLE_TABLE).alias("column_name")
            metric_parts.append(
                (model_metrics.select(*window_key, whole_table, profile), False)
            )

        metrics = union_all(
            df.withColumn("as_number", lit(as_number)) for df, as_number in metric_parts
        )
        if config.frequent:
            top_k_candidates = stats.filter(_is_one_of(config.frequent))
            metrics = measures.with_frequent_items(
                metrics, top_k_candidates, window_key, config.top_values
            )
        return metrics.join(windows.drop("size_before", *self._totals), "window_id")

    def _profile_rows(self, metrics: DataFrame) -> DataFrame:
        selected_df = metrics.filter(
            _is_one_of((*self.cover.profile, *self.cover.frequent, WHOLE_TABLE))
        )
        selected_df = selected_df.filter(~(col("as_number") & _is_one_of(self._times)))
        profile_df = selected_df.select(
            *self.windows.key, "column_name", "profile.*", "size_now"
        )
        return profile_df.withColumn("row_count", col("size_now")).drop("size_now")

    def _drift_rows(self, metrics: DataFrame) -> DataFrame:
        drift_df = metrics.filter(
            _is_one_of(self.cover.drift) & isnotnull("prev_window_start")
        )
        drift_df = drift_df.filter(col("as_number") | ~_is_one_of(self._times))
        return drift_df.select(
            *self.windows.key, "column_name", "prev_window_start", "drift.*"
        )


def _is_one_of(columns: Sequence[str]) -> Column:
    return col("column_name").isin(*columns)
