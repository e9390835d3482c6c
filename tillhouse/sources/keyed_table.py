"""A table with one row per key, maintained by batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.keyed import top_per_key
from tillhouse.sources.tables import VERSION, Table

_COMPACTION_THRESHOLD_RATIO = 0.25


class KeyedTable(Table):
    """A merge-on-read table: upserts are stored as deltas and combined with the base on read.

    `combine` reduces rows tagged with `commit_version` to one per key, keeping the latest by
    default. Merges periodically compact the deltas so that a read needs at most `compact_every`
    commits. The base is also rewritten once the deltas reach `_COMPACTION_THRESHOLD_RATIO` of its
    row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 16,
    ):
        super().__init__(spark, path)
        self.key = key
        self.combine = combine or partial(top_per_key, key=key, order=[desc(VERSION)])
        self.compact_every = compact_every

    def merge(
        self, df: DataFrame, version: int | None = None, note: dict | None = None
    ) -> None:
        """Upsert a batch, which must already be deduplicated by key."""
        version = self.last_version() + 1 if version is None else version
        live_versions = self._live_versions()
        if len(live_versions) >= self.compact_every:
            base_df = self._read(live_versions[:1])
            recent_df = self._read(live_versions[1:])
            delta_df = recent_df.unionByName(
                df.withColumn(VERSION, lit(version).cast("long"))
            )
            if (
                live_versions[1:]
                and recent_df.count() < _COMPACTION_THRESHOLD_RATIO * base_df.count()
            ):
                df = self.combine(delta_df).select(*self.schema.names)
                live_versions = live_versions[:1]
            else:
                df = self._combined(base_df, delta_df)
                live_versions = []
        self._write(df, version, {**(note or {}), "builds_on": live_versions})

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `only`."""
        live_versions = self._live_versions()
        if only is not None:
            matched_df = self._by_keys(self._read(live_versions), only, "left_semi")
            return self.combine(matched_df).select(*self.schema.names)
        if len(live_versions) <= 1:
            return self._read(live_versions).drop(VERSION)
        return self._combined(
            self._read(live_versions[:1]), self._read(live_versions[1:])
        )

    def _combined(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge deltas into the base. Broadcastable deltas avoid shuffling unmatched base rows."""
        columns = self.schema.names
        if not fits_broadcast(delta_df):
            return self.combine(base_df.unionByName(delta_df)).select(*columns)
        merged_df = self.combine(
            self._by_keys(base_df, delta_df, "left_semi").unionByName(delta_df)
        )
        unchanged_df = self._by_keys(base_df, delta_df, "left_anti")
        return unchanged_df.select(*columns).union(merged_df.select(*columns))

    def _by_keys(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.select(*(col(name).alias(f"_{name}") for name in self.key))
        join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in self.key]
        return df.join(keys_df, join_condition, how)

    def _live_versions(self) -> list[int]:
        """Return the versions that make up the current snapshot, starting with the base."""
        latest = self.versions()[-1:]
        return self.note(*latest).get("builds_on", []) + latest
