"""Assignment of monitored rows to time windows and slices.

A row belongs to several windows: its hour and its day, both overall and per slice. To process each
row only once, it is pre-aggregated into a *cell*, the finest grain across these dimensions.
*Routes* then map each cell to the windows and drift comparisons that it contributes to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, isnotnull, lag, lit, struct

from tillhouse.functions.rows import explode_variants, row_hash
from tillhouse.functions.times import DAY, HOUR, epoch_day, window_start
from tillhouse.functions.totals import sum_columns

# Partition windows into periods so that no task processes the full history of a frequent value.
_DAYS_PER_PERIOD = 14


@dataclass(frozen=True)
class WindowConfig:
    """Tumbling windows over a time column, computed overall and separately for each of the `slices`.

    Columns in `by`, such as a model ID, are extra grouping keys for every window and slice.
    """

    time_column: str
    granularities: tuple[str, ...] = (HOUR, DAY)
    slices: tuple[str, ...] = ()
    by: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        """The key columns that identify a window and slice."""
        return ["granularity", "window_start", "slice_key", "slice_value", *self.by]

    @property
    def cell_key(self) -> list[str]:
        """The key columns that identify a cell."""
        return ["cell_start", *(f"cell_{name}" for name in self.slices), *self.by]

    def with_cells(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null timestamp and add the `cell_key` columns, their hash `cell_id`, and `day`.

        Grouping and shuffling by a hash is several times faster than by the original strings.
        With a million cells, the probability of a 64-bit hash collision is 1 in 37 million.
        """
        finest_granularity = HOUR if HOUR in self.granularities else DAY
        cell_cols = {f"cell_{name}": col(name).cast("string") for name in self.slices}
        cell_cols["cell_start"] = window_start(
            col(self.time_column), finest_granularity
        )
        cell_cols["day"] = epoch_day(col(self.time_column))
        timestamped_df = df.filter(isnotnull(self.time_column))
        return timestamped_df.withColumns(cell_cols).withColumn(
            "cell_id", row_hash(self.cell_key)
        )

    def routes(
        self, cells: DataFrame, is_new: Column, total_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Map cells to the windows whose metrics are affected by new rows.

        `cells` has the columns from `with_cells`, a `row_count` and the `total_cols`, with any number
        of rows per cell; `is_new` flags the new ones. A window's metrics depend on its own rows and
        on its baseline, the latest earlier window in the same slice.

        Returns one row per affected window and cell of that window or its baseline: `cell_id`,
        `day`, `is_now` (false for baseline cells), `source_start` (the start of the cell's own
        window), and the affected window's `window_id`, `period`, `size_now` and `size_before`. The
        `about` struct holds that window's `key`, `total_cols` and `prev_window_start`.
        """
        window_cells = self._in_each_window(cells).withColumn(
            "window_id", row_hash(self.key)
        )
        windows = window_cells.groupBy(*self.key, "window_id").agg(
            F.sum("row_count").alias("size_now"),
            bool_or(is_new).alias("changed"),
            *sum_columns(*total_cols),
        )

        series_window = Window.partitionBy(
            *(name for name in self.key if name != "window_start")
        )

        def lag_column(name: str) -> Column:
            return lag(name).over(series_window.orderBy("window_start"))

        windows_with_baseline = windows.withColumns(
            {
                "prev_window_start": lag_column("window_start"),
                "prev_window_id": lag_column("window_id"),
                "size_before": lag_column("size_now"),
                "due": col("changed") | lag_column("changed"),
            }
        )
        targets = windows_with_baseline.filter("due").select(
            *("window_id", "size_now", "size_before"),
            floor(epoch_day(col("window_start")) / _DAYS_PER_PERIOD).alias("period"),
            struct(*self.key, "prev_window_start", *total_cols).alias("about"),
            explode_variants(
                {"source": col(source), "is_now": lit(source == "window_id")}
                for source in ("window_id", "prev_window_id")
            ),
        )
        sources = window_cells.select("window_id", "window_start", "cell_id", "day")
        sources = sources.toDF("source", "source_start", "cell_id", "day")
        return sources.distinct().join(targets, "source").drop("source")

    def _in_each_window(self, cells: DataFrame) -> DataFrame:
        slices = {"all": lit(None).cast("string")}
        slices.update({name: col(f"cell_{name}") for name in self.slices})
        exploded_slices = explode_variants(
            {"slice_key": lit(name), "slice_value": value}
            for name, value in slices.items()
        )
        windowed_df = cells.select(
            "*", explode_windows(col("cell_start"), self.granularities)
        )
        return windowed_df.select("*", exploded_slices)


def explode_windows(
    timestamp: Column, granularities: tuple[str, ...] = (HOUR, DAY)
) -> Column:
    """Explode a timestamp into the `granularity` and `window_start` of each window containing it."""
    return explode_variants(
        {"granularity": lit(name), "window_start": window_start(timestamp, name)}
        for name in granularities
    )
