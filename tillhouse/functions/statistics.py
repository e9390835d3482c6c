"""Safe division and p-values for drift tests."""

from __future__ import annotations

import json
import math

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    from_json,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

# All but 1e-12 of the chi distribution's mass is within this distance of sqrt(degrees of freedom).
_CHI_INTEGRATION_RANGE = 7.0
_QUADRATURE_NODES = 40
# Cutoff between the two fast-converging series for the Kolmogorov distribution.
_KOLMOGOROV_SERIES_CUTOFF = 1.18


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` / `denominator` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with `dof` degrees of freedom.

    The statistic's square root has a smooth density of about the same width for any `dof`, so one
    Gauss-Legendre quadrature on each side of the observed value is always accurate to 1e-9.
    """
    centre = sqrt(dof)
    lower_bound = greatest(centre - _CHI_INTEGRATION_RANGE, lit(0.0))
    observed = greatest(sqrt(statistic), lower_bound)
    nodes, weights = leggauss(_QUADRATURE_NODES)
    quadrature = json.dumps(
        [{"at": (node + 1) / 2, "weight": w} for node, w in zip(nodes, weights)]
    )
    quadrature = from_json(lit(quadrature), "array<struct<at: double, weight: double>>")

    def make_interval(start: Column, stop: Column) -> Column:
        # Shift and scale by the centre to preserve precision for any degrees of freedom.
        offset = try_divide(start - centre, centre)
        width = try_divide(stop - start, centre)
        return struct(
            offset.alias("first"), width.alias("width"), (1.0 * dof).alias("k")
        )

    def integrate(interval: Column) -> Column:
        def add_term(acc: Column, node: Column) -> Column:
            x = interval["first"] + interval["width"] * node["at"]
            log_density = (interval["k"] - 1) * log1p(x) - interval["k"] * x * (
                1 + 0.5 * x
            )
            return acc + node["weight"] * exp(log_density)

        return zeroifnull(interval["width"] * aggregate(quadrature, lit(0.0), add_term))

    lower_tail = make_interval(
        lower_bound, least(observed, centre + _CHI_INTEGRATION_RANGE)
    )
    upper_tail = make_interval(
        observed, greatest(observed, centre) + _CHI_INTEGRATION_RANGE
    )
    # Bind the intervals and integrals to lambda variables so that each is evaluated only once.
    integrals = array(transform(array(lower_tail, upper_tail), integrate))
    p_value = transform(
        integrals, lambda tails: try_divide(tails[1], tails[0] + tails[1])
    )[0]
    return when(statistic.isNull(), None).when(dof == 0, 1.0).otherwise(p_value)


def kolmogorov_p_value(x: Column) -> Column:
    """Return the asymptotic upper-tail p-value of the scaled Kolmogorov-Smirnov statistic."""
    small_x_series = sum(exp(-((k * math.pi) ** 2) / 8 / x**2) for k in (1, 3, 5))
    large_x_series = sum(-((-1) ** k) * 2 * exp(-2 * k * k * x**2) for k in (1, 2, 3))
    return (
        when(x == 0, 1.0)
        .when(
            x < _KOLMOGOROV_SERIES_CUTOFF,
            1 - math.sqrt(2 * math.pi) / x * small_x_series,
        )
        .otherwise(large_x_series)
    )
