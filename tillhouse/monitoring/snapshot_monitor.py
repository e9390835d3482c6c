"""Full-table snapshot monitoring for dimension tables without a time column."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.statistics import safe_divide
from tillhouse.functions.totals import sum_if
from tillhouse.monitoring.counts import (
    SIZES,
    with_cumulative_counts,
    pair_counts,
    value_counts,
)
from tillhouse.monitoring.drift import cdf_distance
from tillhouse.monitoring.measures import (
    compute_numeric_metrics,
    compute_text_metrics,
    with_frequent_items,
)
from tillhouse.operators.joins import left_join, union_all
from tillhouse.sources.schemas import columns_of_type
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import VERSION, AppendTable


class SnapshotMonitor:
    """Appends an exact table profile on each refresh, along with drift since the previous refresh.

    In both metric tables, `commit_version` is the refresh number.
    """

    def __init__(self, spark: SparkSession, path: str, top_values: int = 0):
        self.spark, self.top_values = spark, top_values
        self.profile_metrics = AppendTable(spark, f"{path}/profile_metrics")
        self.drift_metrics = AppendTable(spark, f"{path}/drift_metrics")
        self._counts = AppendTable(spark, f"{path}/value_counts")

    def refresh(self, df: DataFrame) -> None:
        """Write metrics for a snapshot, first completing the previous refresh if it was interrupted."""
        self._write_missing_metrics(df.schema)
        global_group = self.spark.range(1, numPartitions=1).drop("id")
        counts = union_all(
            [value_counts(df, [], df.columns), _zero_counts(global_group, df.columns)]
        )
        self._counts.append(counts, note={"rows": df.count()})
        self._write_missing_metrics(df.schema)

    def latest_profile(self) -> DataFrame:
        return self.profile_metrics.appended(self.profile_metrics.last_version()).drop(
            VERSION
        )

    def _write_missing_metrics(self, schema: StructType) -> None:
        version = self._counts.last_version()
        stale_tables = {}
        if version > 0 and not self.profile_metrics.has_version(version):
            stale_tables["profile"] = self.profile_metrics
        if version > 1 and not self.drift_metrics.has_version(version):
            stale_tables["drift"] = self.drift_metrics
        if not stale_tables:
            return

        metrics = self._measure(version, schema)
        if len(stale_tables) > 1:
            metrics = materialise(metrics, "snapshot-metrics")
        appends = (
            partial(
                table.append, metrics.select("column_name", f"{metric_type}.*"), version
            )
            for metric_type, table in stale_tables.items()
        )
        run_concurrently(self.spark, appends)

    def _measure(self, version: int, schema: StructType) -> DataFrame:
        sizes = {
            name: lit(self._counts.note(version - offset).get("rows")).cast("long")
            for offset, name in enumerate(SIZES)
        }
        counts = self._counts.appended(version - 1, version).withColumns(sizes)
        paired_counts = pair_counts(counts, [], col(VERSION) == version)
        numeric_counts, text_counts = _split_by_type(paired_counts, schema)
        text_metrics = compute_text_metrics(
            text_counts, [], columns_of_type(schema, StringType)
        )
        metrics = union_all([compute_numeric_metrics(numeric_counts, []), text_metrics])
        if self.top_values:
            metrics = with_frequent_items(metrics, paired_counts, [], self.top_values)
        return metrics


def drift_by_load(df: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute the drift that a refresh after each load would report, in one pass over the table.

    `df` has a `load_no` column; `loads` lists every `load_no`, including loads that added no rows.
    `distance` is Kolmogorov-Smirnov for numeric columns and total variation for the others.
    """
    columns = [name for name in df.columns if name != "load_no"]
    load_counts = union_all(
        [
            value_counts(df, ["load_no"], columns),
            _zero_counts(loads.distinct(), columns),
        ]
    )
    load_counts = materialise(load_counts, "counts-per-load")
    load_stats = materialise(_cumulative_load_stats(load_counts), "load-states")

    # Compute each value's cumulative count before and after every load that contains it.
    first_column_stats = load_stats.filter(col("column_name") == columns[0])
    steps = first_column_stats.select("load_no", "step", "last_step", *SIZES)
    value_window = Window.partitionBy("column_name", "value").orderBy("step")
    running_counts = left_join(
        load_counts.filter("n > 0"), {"load_no": steps}, "many_to_one"
    ).withColumns(
        {
            "now": F.sum("n").over(value_window),
            "before": F.sum("n").over(value_window) - col("n"),
            "holds_until": coalesce(lead("step").over(value_window) - 1, "last_step"),
        }
    )
    numeric_counts, text_counts = _split_by_type(running_counts, df.schema)
    distances = union_all(
        [_ks_distances(numeric_counts), _total_variation_distances(text_counts)]
    )
    # Null counts as a category, but is excluded from numeric distributions.
    no_numeric_baseline = _is_numeric(df.schema) & (col("values_before") == 0)
    is_comparable = (col("size_before") > 0) & ~no_numeric_baseline
    return (
        load_stats.filter(col("step") > 1)
        .join(distances, ["step", "column_name"], "left")
        .withColumn("distance", when(is_comparable, zeroifnull("distance")))
        .select("load_no", "column_name", "count_delta", "null_rate_delta", "distance")
    )


def _cumulative_load_stats(load_counts: DataFrame) -> DataFrame:
    """Compute the sequence number (`step`) and cumulative row and null stats per load and column."""
    load_totals = load_counts.groupBy("load_no", "column_name").agg(
        F.sum("n").alias("count_delta"), sum_if(isnull("value"), "n").alias("nulls")
    )
    running_window = Window.partitionBy("column_name").orderBy("load_no")
    size = F.sum("count_delta").over(running_window)
    nulls = F.sum("nulls").over(running_window)
    size_before = size - col("count_delta")
    nulls_before = nulls - col("nulls")
    return load_totals.withColumns(
        {
            "step": row_number().over(running_window),
            "last_step": count("*").over(Window.partitionBy("column_name")).cast("int"),
            "size_now": size,
            "size_before": size_before,
            "values_before": size_before - nulls_before,
            "null_rate_delta": safe_divide(nulls, size)
            - safe_divide(nulls_before, size_before),
        }
    )


def _total_variation_distances(running_counts: DataFrame) -> DataFrame:
    """Compute total variation distance as the sum of increases in relative frequency.

    Only values present in a load can increase, so the others are not needed.
    """
    delta = safe_divide(col("now"), col("size_now")) - safe_divide(
        col("before"), col("size_before")
    )
    return running_counts.groupBy("step", "column_name").agg(
        sum_if(delta > 0, delta).alias("distance")
    )


def _ks_distances(running_counts: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per step and column.

    The CDF needs every value seen so far, so counts are forward-filled to later steps.
    """
    forward_filled = running_counts.filter(isnotnull("value")).select(
        *("column_name", "value", "now", "before"),
        posexplode(sequence("step", "holds_until")).alias("age", "step"),
    )
    count_before = when(col("age") == 0, col("before")).otherwise(col("now"))
    cdf_counts = with_cumulative_counts(
        forward_filled.withColumn("before", count_before), ["step"]
    )
    return cdf_counts.groupBy("step", "column_name").agg(
        F.max(cdf_distance()).alias("distance")
    )


def _zero_counts(groups: DataFrame, columns: list[str]) -> DataFrame:
    """Build zero-count placeholders so that columns without values still get a metrics row."""
    return groups.select(
        "*", explode(lit(columns)).alias("column_name"), lit(0).alias("n")
    )


def _is_numeric(schema: StructType) -> Column:
    return col("column_name").isin(columns_of_type(schema, NumericType))


def _split_by_type(
    counts: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split counts into numeric and non-numeric columns, casting numeric values to double."""
    numeric_counts = counts.filter(_is_numeric(schema))
    numeric_counts = numeric_counts.withColumn("value", col("value").try_cast("double"))
    return numeric_counts, counts.filter(~_is_numeric(schema))
