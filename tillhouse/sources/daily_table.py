"""An append-only table partitioned by day, so reads can skip unrelated days."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillhouse.functions.times import epoch_day
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import AppendTable

_NULL_DAY_PARTITION = -(2**31) + 1


def to_day_partition(timestamp: Column) -> Column:
    """Return the `day` partition value. Null timestamps map to a sentinel partition."""
    return coalesce(epoch_day(timestamp), lit(_NULL_DAY_PARTITION))


def collect_distinct_days(df: DataFrame) -> list[int]:
    """Collect the distinct `day` values. One value per calendar day keeps the result small."""
    return [day for (day,) in df.select("day").distinct().collect()]


class DailyTable(AppendTable):
    """A table partitioned by `day`. Commit metadata tracks each day's first and last version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)

    def append(
        self, df: DataFrame, version: int | None = None, note: dict | None = None
    ) -> None:
        version = self.last_version() + 1 if version is None else version
        day_index = self.note().get("days", {})
        with self.committing(version, {**(note or {}), "days": day_index}) as path:
            df.to(self.schema).write.mode("append").partitionBy("day").parquet(path)
            for day in map(str, Folder(self.spark, path).numbers("day")):
                day_index[day] = [day_index.get(day, [version])[0], version]

    def on_days(self, days: Collection[int]) -> DataFrame:
        """Read the given day partitions, including the `commit_version` column."""
        day_index = self.note().get("days", {})
        ranges = [day_index[day] for day in map(str, days) if day in day_index]
        versions = [
            v
            for v in self.versions()
            if any(first <= v <= last for first, last in ranges)
        ]
        return self._read(versions).filter(col("day").isin(list(days)))
