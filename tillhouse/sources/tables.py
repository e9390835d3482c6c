"""Versioned tables stored as plain Parquet under `<table>/commit_version=N`.

Each commit is written to a hidden staging directory and renamed when complete, so readers never
see partial writes. A rerun can check the version number to skip completed work. Commits are never
overwritten or deleted. The table types differ only in which commits form the current snapshot.
Concurrent writers are serialised by the lock acquired in `writing`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import stream_files
from tillhouse.sources.schemas import with_columns

VERSION = "commit_version"
# Commits are retained indefinitely, so favour compression ratio over write speed.
COMPRESSION = "zstd"
_COMMIT_METADATA_PATH = "_note/note.json"

CommitMetadata = dict | Callable[[], dict] | None

_log = logging.getLogger(__name__)


class TableState(NamedTuple):
    """A table snapshot at a version. Snapshots with the same `history` share a change feed."""

    rows: DataFrame
    version: int
    history: str


class CommitLog:
    """A sequence of atomically published directories. Version 0 is reserved for initial data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._origin: dict = {}

    def versions(self) -> list[int]:
        return self._folder.numbers(VERSION)

    def last_version(self) -> int:
        return max(self.versions(), default=0)

    def first_missing_version(self) -> int:
        """Return the version to resume from, for a table that mirrors its source's versions."""
        return max(self.versions(), default=-1) + 1

    def has_version(self, version: int) -> bool:
        return self._folder.has(f"{VERSION}={version}")

    def version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION}={version}"

    @contextmanager
    def writing(self, **writer_metadata) -> Iterator[None]:
        """Wait for the exclusive write lock and add `writer_metadata` to commits made under it."""
        with self._folder.lock("writer", wait=True):
            self._origin = writer_metadata
            try:
                yield
            finally:
                self._origin = {}

    @contextmanager
    def committing(
        self, version: int | None = None, note: CommitMetadata = None
    ) -> Iterator[str]:
        """Yield a staging path and, on success, commit it as `version` (by default the next).

        `note` is commit metadata, published with the data as a small JSON file. If it is a
        callable, it is evaluated after the data is written.
        """
        version = self.last_version() + 1 if version is None else version
        with self._folder.publishing(f"{VERSION}={version}") as path:
            yield path
            if metadata := (note() if callable(note) else note or {}) | self._origin:
                Folder(self.spark, path).write_json(
                    _COMMIT_METADATA_PATH, {**metadata, VERSION: version}
                )
        _log.info("committed %s", self.version_path(version))

    def note(self, version: int | None = None) -> dict:
        """Return the metadata of a commit (by default the latest), or an empty dict if absent."""
        name = f"{VERSION}={self.last_version() if version is None else version}/{_COMMIT_METADATA_PATH}"
        return self._folder.read_json(name) if self._folder.has(name) else {}

    def latest_note_with(self, key: str) -> dict:
        """Return the latest commit metadata containing `key`, or an empty dict if there is none."""
        return next(
            (note for note in map(self.note, reversed(self.versions())) if key in note),
            {},
        )

    def has_commit_noted(self, key: str, value: object, after_version: int) -> bool:
        """Return whether any commit after `after_version` has metadata `key` set to `value`."""
        return any(
            self.note(v).get(key) == value for v in self.versions() if v > after_version
        )

    def notes(self, schema: str) -> DataFrame:
        """Read all commit metadata. If there are commits, at least one must have metadata."""
        paths = (
            [f"{self.path}/{VERSION}=*/{_COMMIT_METADATA_PATH}"]
            if self.versions()
            else []
        )
        return self.spark.read.schema(f"{VERSION} bigint, {schema}").json(paths)

    def _newest(self) -> int:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return versions[-1]

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(with_columns(schema, **{VERSION: LongType()}))
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )


class Table(CommitLog):
    """A commit log whose rows share one schema, inferred from the files if not declared."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self._schema = schema
        self._partition_by = partition_by

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            self._schema = self.spark.read.parquet(
                self.version_path(self._newest())
            ).schema
        return self._schema

    @property
    def progress_path(self) -> str:
        """The streaming checkpoint location. The table and checkpoint are only valid together."""
        return f"{self.path}/_progress"

    def create_if_absent(self, df: DataFrame) -> bool:
        """Write `df` as version 0 unless the table exists. Return whether it was created."""
        if self.versions():
            return False
        self._write(df, 0, None)
        return True

    def _write(self, df: DataFrame, version: int | None, note: CommitMetadata) -> None:
        with self.committing(version, note) as path:
            writer = df.write.mode("append").partitionBy(*self._partition_by)
            writer.parquet(path, compression=COMPRESSION)
        self._schema = self._schema or df.schema

    def _read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions with `commit_version`. Later commits do not affect the result."""
        return self._scan(
            self.schema, [self.version_path(version) for version in versions]
        )


class AppendTable(Table):
    """An append-only table whose commits also serve as its change feed."""

    def append(
        self, df: DataFrame, version: int | None = None, note: CommitMetadata = None
    ) -> None:
        self._write(df, version, note)

    def append_by_name(self, df: DataFrame, note: CommitMetadata = None) -> None:
        """Append a batch, allowing reordered or missing columns; see `conform_to_schema`."""
        self.append(conform_to_schema(df, self.schema), note=note)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version `as_of`, by default the latest."""
        return self.appended(last=as_of).drop(VERSION)

    def state(self) -> TableState:
        version = self.last_version()
        return TableState(self.read(as_of=version), version, history=self.path)

    def appended(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read versions `first` to `last`, inclusive, with the `commit_version` column."""
        versions = self.versions()
        selected_versions = [
            v for v in versions if first <= v and (last is None or v <= last)
        ]
        if len(selected_versions) > 1 and selected_versions[0] == versions[0]:
            return self._scan(self.schema, [self.path]).filter(
                col(VERSION) <= selected_versions[-1]
            )
        return self._read(selected_versions)

    def change_feed(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return the rows from `appended` as change feed inserts."""
        df = self.appended(first, last)
        return df.select(
            VERSION, lit("insert").alias("change_type"), *self.schema.names
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read committed rows as a streaming DataFrame."""
        return stream_files(
            self.spark, f"{self.path}/{VERSION}=*", self.schema, batch_bytes
        )


class SnapshotTable(Table):
    """A table in which each commit is a full snapshot that supersedes the previous one."""

    def replace(
        self, df: DataFrame, version: int | None = None, note: CommitMetadata = None
    ) -> None:
        self._write(df, version, note)

    def read(self) -> DataFrame:
        return self._read([self._newest()]).drop(VERSION)


class DatasetGroup(CommitLog):
    """A group of named datasets that are committed atomically."""

    def commit(
        self, datasets: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        schemas = {name: df.schema.jsonValue() for name, df in datasets.items()}
        with self.committing(version, {"schemas": schemas}) as path:
            run_concurrently(
                self.spark,
                (
                    partial(df.write.parquet, f"{path}/{name}")
                    for name, df in datasets.items()
                ),
            )

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """Read the datasets at `version`, by default the latest."""
        version = self._newest() if version is None else version
        path = self.version_path(version)
        reader = self.spark.read
        return {
            name: reader.schema(StructType.fromJson(schema)).parquet(f"{path}/{name}")
            for name, schema in self.note(version)["schemas"].items()
        }


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`, resolving names case-insensitively.

    Missing columns are filled with nulls. Unknown or duplicate columns raise `ValueError` to
    prevent data loss.
    """
    columns = [name.lower() for name in df.columns]
    target_names = {name.lower(): name for name in schema.names}
    invalid_columns = sorted(
        {
            name
            for name in columns
            if name not in target_names or columns.count(name) > 1
        }
    )
    if invalid_columns:
        raise ValueError(
            f"the batch has unknown or repeated columns: {', '.join(invalid_columns)}"
        )
    return df.toDF(*(target_names[name] for name in columns)).to(schema.toNullable())
