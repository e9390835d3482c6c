"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    regexp_extract_all,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.rows import alias_columns
from tillhouse.sources.scratch import new_scratch_path, step_scratch

WORD = r"[^\x20\x09-\x0D]+"

_LOW_DISK_USAGE_CONF = {
    # A step's shuffle files are never read again once its output is materialised.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def to_valid_utf8(column: str = "text") -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8, which Python tasks cannot read, with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Return all matches of the word pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def row_key(*columns: str) -> Column:
    """Hash the column values into a 128-bit row key that tolerates null or duplicate ids.

    Including an id column gives duplicate texts different keys, which avoids skew.
    """
    column_hashes = (
        coalesce(md5(col(name).cast("string")), lit("-")) for name in columns
    )
    return unhex(md5(concat(*column_hashes)))


def with_carried_columns(
    rows: DataFrame, keep: Sequence[str], **inputs: Column
) -> DataFrame:
    """Select an operator's inputs and pack the pass-through columns `keep` into a `carried` struct."""
    return rows.select(
        struct(*map(_quote_identifier, keep)).alias("carried"), *alias_columns(inputs)
    )


def deliver(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the `carried` struct and append the result columns, which override any of the same name."""
    reserved_names = {name.lower() for name in result_columns}
    passthrough = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in reserved_names
    ]
    return rows.select(
        *(col("carried")[name].alias(name) for name in passthrough), *result_columns
    )


def bounded_sample(rows: DataFrame, max_rows: int, *key: str) -> DataFrame:
    """Sample close to, but at most, `max_rows` rows by key hash. Keep all rows if within the limit."""
    hash_fraction = pmod(xxhash64(*key), lit(1 << 53)) / (1 << 53)
    # Filter before the limit so that no single task has to merge the top rows of every partition.
    return (
        rows.where(hash_fraction < max_rows / max(rows.count(), 1))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame embedded in the query plan, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialise_and_clean_up(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build` and delete its intermediate tables and shuffle files."""
    path = new_scratch_path(spark, label)
    with working_space(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each job in this context ends, and scratch tables on exit."""
    with step_scratch(spark), _settings(spark, _LOW_DISK_USAGE_CONF):
        yield


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
