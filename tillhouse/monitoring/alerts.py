"""Filter a drift table to the rows that warrant an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def drift_alerts(
    drift_df: DataFrame, min_distance: float = 0.05, significance: float = 1e-4
) -> DataFrame:
    """Return the comparisons whose drift is both large and statistically significant.

    Either condition alone would raise too many alerts: small windows differ widely by chance, and
    in large windows even negligible changes are significant. The tests assume independent rows, so
    a column whose value is shared by a group of rows must be monitored on one row per group.
    """
    return drift_df.filter(
        (col("distance") >= min_distance) & (col("p_value") < significance)
    )
