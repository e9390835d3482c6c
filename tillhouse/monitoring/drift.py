"""Distance metrics and significance tests for column drift, as aggregates over paired counts.

Deltas are current (`now`) minus baseline (`before`). Every comparison reports a `test` name, a
`distance` between 0 and 1, a `statistic` and a `p_value`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    log2,
    sqrt,
    try_divide,
    when,
)

from tillhouse.functions.statistics import (
    chi_square_p_value,
    kolmogorov_p_value,
    safe_divide,
)
from tillhouse.functions.totals import sum_if

# Proportions are clipped to this minimum to keep the population stability index (PSI) finite.
PSI_MIN_PROPORTION = 1e-6


def categorical_aggregates() -> dict[str, Column]:
    """Return aggregates that compare proportions in frequency stats. Null is its own category."""
    p = safe_divide(col("now"), col("size_now"))
    q = safe_divide(col("before"), col("size_before"))

    def entropy_term(proportion: Column) -> Column:
        return when(proportion == 0, 0.0).otherwise(
            proportion * log2(try_divide(2 * proportion, p + q))
        )

    def clip(proportion: Column) -> Column:
        return when(proportion < PSI_MIN_PROPORTION, PSI_MIN_PROPORTION).otherwise(
            proportion
        )

    def weighted_sum(term: Column) -> Column:
        return F.sum(num_values * term)

    size_product = col("size_now").cast("double") * col("size_before")
    num_values = col("values")
    occurrences = col("now") + col("before")
    return {
        **_deltas(col("is_null"), num_values),
        "tv_distance": weighted_sum(F.abs(p - q)) / 2,
        "l_infinity_distance": F.max(F.abs(p - q)),
        "js_divergence": weighted_sum(entropy_term(p) + entropy_term(q)) / 2,
        "psi": weighted_sum((clip(p) - clip(q)) * log(clip(p) / clip(q))),
        # Pearson's chi-square statistic, simplified for a two-row contingency table.
        "chi_square": weighted_sum(
            try_divide(size_product * (p - q) * (p - q), occurrences)
        ),
        "degrees_of_freedom": greatest(sum_if(occurrences > 0, num_values) - 1, lit(0)),
    }


def categorical_tests() -> dict[str, Column]:
    """Return the chi-square test columns, computed from the output of `categorical_aggregates`."""
    return {
        "test": lit("chi_square"),
        "distance": col("tv_distance"),
        "statistic": col("chi_square"),
        "p_value": chi_square_p_value(col("chi_square"), col("degrees_of_freedom")),
    }


def numeric_aggregates() -> dict[str, Column]:
    """Return aggregates over cumulative counts that compare non-null means and exact CDFs."""
    value, cdf_diff = col("value"), cdf_distance()

    def mean(side: str) -> Column:
        return safe_divide(F.sum(value * col(side)), F.max(f"{side}_total"))

    return {
        **_deltas(value.isNull(), lit(1)),
        "zero_rate_delta": _rate_delta(value == 0, lit(1)),
        "mean_delta": mean("now") - mean("before"),
        "ks": F.max(cdf_diff),
        "wasserstein": F.sum(cdf_diff * (coalesce("next_value", value) - value)),
        "values_now": F.max("now_total"),
        "values_before": F.max("before_total"),
    }


def numeric_tests() -> dict[str, Column]:
    """Return Kolmogorov-Smirnov test columns, computed from the output of `numeric_aggregates`."""
    current_size = col("values_now").cast("double")
    baseline_size = col("values_before")
    statistic = col("ks") * sqrt(
        safe_divide(current_size * baseline_size, current_size + baseline_size)
    )
    return {
        "test": lit("ks"),
        "distance": col("ks"),
        "statistic": statistic,
        "p_value": kolmogorov_p_value(statistic),
    }


def cdf_distance() -> Column:
    """Return the absolute difference between the two CDFs at each value, from cumulative counts."""
    current_cdf, baseline_cdf = (
        safe_divide(col(f"{s}_so_far"), col(f"{s}_total")) for s in ("now", "before")
    )
    return F.abs(current_cdf - baseline_cdf)


def _deltas(is_null: Column, num_values: Column) -> dict[str, Column]:
    def count_distinct(side: str) -> Column:
        return sum_if(~is_null & (col(side) > 0), num_values)

    return {
        "count_delta": F.sum(num_values * (col("now") - col("before"))),
        "distinct_count_delta": count_distinct("now") - count_distinct("before"),
        "null_rate_delta": _rate_delta(is_null, num_values),
    }


def _rate_delta(condition: Column, num_values: Column) -> Column:
    row_counts = (num_values * col(side) for side in ("now", "before"))
    current_rate, baseline_rate = (
        safe_divide(sum_if(condition, count), F.sum(count)) for count in row_counts
    )
    return current_rate - baseline_rate
