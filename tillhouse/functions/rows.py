"""Row-level column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, inline, spark_partition_id, struct
from pyspark.sql.types import LongType, StructType

FINGERPRINT_TYPE = StructType().add("high", LongType()).add("low", LongType())


def row_hash(columns: Iterable[str], seed: str = "") -> Column:
    """Return a 64-bit hash of the given columns, treating null as a distinct value."""
    # Spark's hash skips nulls, so without the isnull flags (x, null) and (null, x) would collide.
    hash_args = (f"isnull(`{name}`), `{name}`" for name in columns)
    return F.expr(f"xxhash64('{seed}', {', '.join(hash_args)})")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the given columns, used as a compact shuffle or index key."""
    hashes = {
        field: with_codegen_split(row_hash(columns, seed=field))
        for field in FINGERPRINT_TYPE.names
    }
    return struct(*alias_columns(hashes))


def salt_key(count: int = 256) -> Column:
    """Return a salt key for a global aggregation, so that no single task merges every sketch."""
    return spark_partition_id() % count


def with_codegen_split(expr: Column) -> Column:
    """Make codegen evaluate `expr` in a separate method, without changing its value.

    Spark inlines a whole stage into one Java method, except for common subexpressions. The
    JVM is slow to compile a long method and leaves one of over 8,000 bytes interpreted, which
    makes a projection of many large expressions several times slower.
    """
    return greatest(expr, expr)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each row into one row per variant. All variants must have the same keys."""
    return inline(array(*(struct(*alias_columns(variant)) for variant in variants)))
