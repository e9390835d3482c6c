"""Compute column profile and drift metrics from current and baseline data.

Each function returns one row per comparison and `column_name` with two structs: the `profile` of
the current data and its `drift` from the baseline. Both are computed in the same pass, and Spark
prunes whichever is unused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from tillhouse.functions.rows import alias_columns
from tillhouse.monitoring import drift, profile
from tillhouse.monitoring.counts import with_cumulative_counts
from tillhouse.monitoring.tallies import to_frequency_stats


class _MetricExpressions:
    """Profile and drift aggregate expressions, and the significance tests derived from them."""

    def __init__(
        self,
        profile_aggs: Mapping[str, Column],
        drift_aggs: Mapping[str, Column],
        tests: Mapping[str, Column],
    ):
        self._aggregates = alias_columns({**profile_aggs, **drift_aggs})
        self._structs = alias_columns(
            {
                "profile": struct(*profile_aggs),
                "drift": struct(*drift_aggs, *alias_columns(tests)),
            }
        )

    def of(self, df: DataFrame, comparison_key: Sequence[str]) -> DataFrame:
        group_key = [*comparison_key, "column_name"]
        return (
            df.groupBy(*group_key)
            .agg(*self._aggregates)
            .select(*group_key, *self._structs)
        )


def compute_numeric_metrics(
    paired_counts: DataFrame, comparison_key: Sequence[str]
) -> DataFrame:
    """Compute metrics from paired counts of double values."""
    return _numeric_metrics().of(
        with_cumulative_counts(paired_counts, comparison_key), comparison_key
    )


def compute_text_metrics(
    paired_counts: DataFrame,
    comparison_key: Sequence[str],
    strings: Sequence[str],
    times: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics from paired counts of values cast to string.

    `strings` and `times` list the string and temporal columns.
    """
    return compute_frequency_metrics(
        to_frequency_stats(paired_counts, times), comparison_key, strings, times
    )


def compute_frequency_metrics(
    frequency_stats: DataFrame,
    comparison_key: Sequence[str],
    strings: Sequence[str],
    times: Sequence[str],
) -> DataFrame:
    """Like `compute_text_metrics`, but from frequency stats with `size_now` and `size_before`."""
    return _text_metrics(tuple(strings), tuple(times)).of(
        frequency_stats, comparison_key
    )


def with_frequent_items(
    metrics: DataFrame,
    paired_counts: DataFrame,
    comparison_key: Sequence[str],
    count: int,
) -> DataFrame:
    """Add `frequent_items` to the profile of each column present in `paired_counts`."""
    join_key = [*comparison_key, "column_name"]
    joined_df = metrics.join(
        profile.frequent_items(paired_counts, join_key, count), join_key, "left"
    )
    joined_df = joined_df.withColumn("profile", struct("profile.*", "frequent_items"))
    return joined_df.drop("frequent_items")


@cache
def _numeric_metrics() -> _MetricExpressions:
    return _MetricExpressions(
        profile.of_numbers(), drift.numeric_aggregates(), drift.numeric_tests()
    )


@cache
def _text_metrics(
    strings: tuple[str, ...], times: tuple[str, ...]
) -> _MetricExpressions:
    return _MetricExpressions(
        profile.text_aggregates(strings, times),
        drift.categorical_aggregates(),
        drift.categorical_tests(),
    )
