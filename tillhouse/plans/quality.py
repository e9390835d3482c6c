"""Data quality dashboard datasets, built from clean order lines and quarantined products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide, xxhash64, zeroifnull

from tillhouse.functions.text import CLEAN
from tillhouse.functions.times import HOUR, window_start
from tillhouse.functions.totals import sum_columns
from tillhouse.operators.grouping import aggregate_non_null_keys

MAX_EXAMPLES = 50
REQUIRED_LINE_COLUMNS = (
    "order_id",
    "order_ts",
    "item_name",
    "text_issue_type",
    "had_text_issue",
)


def with_issue_measures(lines: DataFrame) -> DataFrame:
    """Add the additive measures `lines` and `issue_lines`. A null flag counts as no issue."""
    has_issue = col("had_text_issue").eqNullSafe(True)
    return lines.withColumns({"lines": lit(1), "issue_lines": has_issue.cast("int")})


def quality_kpi(measures_df: DataFrame) -> DataFrame:
    """Compute line totals and the text issue percentage from `with_issue_measures` output."""
    counts = measures_df.agg(
        zeroifnull(F.sum("lines")).alias("total_lines"), *sum_columns("issue_lines")
    )
    # Use decimal arithmetic so that a percentage ending in exactly 5 rounds up.
    issue_pct = try_divide(
        col("issue_lines").cast("decimal(16,0)") * 100, "total_lines"
    )
    return counts.select(F.round(issue_pct, 1).cast("double").alias("issue_pct"), "*")


def quarantine_count(quarantine_df: DataFrame) -> DataFrame:
    return quarantine_df.agg(F.count("*").alias("quarantined"))


def issues_by_type(measures_df: DataFrame) -> DataFrame:
    """Count lines per issue type, including clean lines, from `with_issue_measures` output."""
    return (
        measures_df.groupBy("text_issue_type")
        .agg(*sum_columns("lines"))
        .orderBy(desc("lines"))
    )


def issues_by_hour(measures_df: DataFrame) -> DataFrame:
    """Count lines with text issues per hour and issue type from `with_issue_measures` output."""
    issue_lines = _filter_issue_lines(measures_df)
    hourly_counts = aggregate_non_null_keys(
        issue_lines, "hour_start", _hour(), ["text_issue_type"], sum_columns("lines")
    )
    return hourly_counts.orderBy("hour_start")


def example_lines(lines: DataFrame, count: int = MAX_EXAMPLES) -> DataFrame:
    """Sample lines with text issues by hash, so the sample is varied but stable across refreshes."""
    hash_ordered_df = _filter_issue_lines(lines).orderBy(
        xxhash64("order_id"), "text_issue_type", "item_name"
    )
    return hash_ordered_df.limit(count).select(
        "order_id", "text_issue_type", "item_name"
    )


def issue_examples(lines: DataFrame, count: int = MAX_EXAMPLES) -> DataFrame:
    """Return the issue type and corrected item name for each row of `example_lines`."""
    return example_lines(lines, count).drop("order_id")


def issue_counts(lines: DataFrame) -> DataFrame:
    """Count total lines and issue lines per hour and issue type."""
    return merge_issue_counts(
        with_issue_measures(lines).withColumn("order_ts", _hour())
    )


def merge_issue_counts(parts: DataFrame) -> DataFrame:
    """Sum the partial `issue_counts` of multiple batches."""
    return parts.groupBy("order_ts", "text_issue_type").agg(
        *sum_columns("lines", "issue_lines")
    )


def dashboard(
    counts: DataFrame, examples: DataFrame, quarantine_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the five datasets from `issue_counts`, `example_lines` and the quarantined products."""
    return {
        "quality_kpi": quality_kpi(counts),
        "quarantine_count": quarantine_count(quarantine_df),
        "issues_by_type": issues_by_type(counts),
        "issues_by_hour": issues_by_hour(counts),
        "issue_examples": issue_examples(examples),
    }


def _hour() -> Column:
    return window_start(col("order_ts"), HOUR)


def _filter_issue_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("text_issue_type") != CLEAN)
