import math

import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_df
from tillhouse.functions.statistics import chi_square_p_value, kolmogorov_p_value


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the upper-tail probability from the power series of the lower incomplete gamma function."""
    shape, x = dof / 2, statistic / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(9000)
    )
    return 1 - math.fsum(map(math.exp, log_terms))


def test_chi_square_p_values(spark):
    cases = [
        (dof * factor, dof)
        for dof in (1, 2, 3, 4, 5, 6, 47, 200, 201, 400, 401, 1500)
        for factor in (0.1, 0.9, 1.0, 1.2, 3.0, 8.0)
    ]
    df = create_df(spark, "statistic double, freedom bigint", cases)
    p_value = chi_square_p_value(col("statistic"), col("freedom"))
    for statistic, dof, actual in df.withColumn("p", p_value).collect():
        assert actual == pytest.approx(chi_square_tail(statistic, dof), abs=1e-9)


def test_chi_square_converges_to_normal_for_large_degrees_of_freedom(spark):
    dof = 8 * 10**12
    df = create_df(spark, "z double", [(-8.0,), (-1.0,), (0.0,), (2.5,), (1e4,)])
    p_value = chi_square_p_value(dof + col("z") * math.sqrt(2 * dof), lit(dof))
    for z, actual in df.withColumn("p", p_value).collect():
        assert actual == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, abs=1e-6)


def test_chi_square_handles_zero_and_null_statistics(spark):
    df = create_df(
        spark, "statistic double, freedom bigint", [(0.0, 0), (0.0, 5), (None, 5)]
    )
    actual = df.select(chi_square_p_value(col("statistic"), col("freedom"))).collect()
    assert [p for (p,) in actual] == [1.0, pytest.approx(1.0), None]


def test_kolmogorov_smirnov_p_values(spark):
    df = create_df(spark, "gap double", [(step / 200,) for step in range(1, 80)])
    p_value = kolmogorov_p_value(col("gap") * 10)
    for distance, actual in df.withColumn("p", p_value).collect():
        terms = (
            (-1) ** (k - 1) * math.exp(-2 * (k * distance * 10) ** 2)
            for k in range(1, 2000)
        )
        assert actual == pytest.approx(2 * math.fsum(terms), abs=1e-12)
