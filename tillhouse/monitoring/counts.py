"""Exact, additive value counts used to compute profile and drift metrics.

Plain counts hold the frequency `n` of each `value` in a column. Paired counts have one row per
value found on either side of a comparison, with its current (`now`) and baseline (`before`) counts,
and each side's total row count (`size_now`, `size_before`). Null is counted like any other value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, octet_length, when

from tillhouse.functions.rows import alias_columns, with_codegen_split
from tillhouse.functions.totals import sum_if
from tillhouse.operators.ordering import running_totals

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZES = ("size_now", "size_before")

# Amounts have two decimal places, so a block holds at most 100,000 distinct values.
_BLOCK_WIDTH = 1000.0
_BYTES_AT_ONCE = 64 << 20


def unpivot_columns(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Cast `columns` to string and unpivot them into `column_name` and `value`."""
    string_df = rows.withColumns({name: col(name).cast("string") for name in columns})
    return string_df.unpivot(list(group), list(columns), "column_name", "value")


def value_counts(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each value per group, for all `columns` in a single pass."""
    unpivoted_df = unpivot_columns(rows, group, columns)
    return unpivoted_df.groupBy(*group, "column_name", "value").agg(
        count("*").alias("n")
    )


def count_values_by_cell(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum `n` by `cell_id`, `day`, `column_name` and `value` (cast to string).

    Rows are shuffled once by cell rather than once per column. Tasks aggregate in chunks of bounded
    size, so a value in a large cell may have several partial counts that sum to its total.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield from _count_chunk(chunk, columns)

    cell_columns = ["cell_id", "day", "n"]
    value_columns = {
        f"value_{i}": col(name).cast("string") for i, name in enumerate(columns)
    }
    # One concatenated string per row is cheaper to shuffle and send to Python than many columns.
    # Cast it to binary so that invalid UTF-8 also reaches the task.
    concatenated = with_codegen_split(
        concat_ws("", *value_columns).cast("binary")
    ).alias("texts")
    lengths = with_codegen_split(F.array(*map(octet_length, value_columns))).alias(
        "lengths"
    )
    packed_df = rows.select(*cell_columns, *alias_columns(value_columns)).select(
        *cell_columns, concatenated, lengths
    )
    # Unlike repartition, the rebalance hint lets Spark split a skewed cell across tasks.
    rebalanced_df = packed_df.hint("rebalance", "cell_id").sortWithinPartitions(
        "cell_id"
    )
    schema = "cell_id long, day int, n long, column_name string, value binary"
    counts = rebalanced_df.mapInArrow(count_partition, schema)
    return counts.withColumn("value", col("value").cast("string"))


def pair_counts(
    counts: DataFrame, comparison_key: Sequence[str], is_now: Column
) -> DataFrame:
    """Pivot counts into `now` and `before`. Requires the `comparison_key` and `SIZES` columns."""
    grouped = counts.groupBy(*comparison_key, *SIZES, "column_name", "value")
    return grouped.agg(
        sum_if(is_now, "n").alias("now"), sum_if(~is_now, "n").alias("before")
    )


def with_cumulative_counts(
    paired_counts: DataFrame, comparison_key: Sequence[str]
) -> DataFrame:
    """Compute the current and baseline cumulative distributions from paired numeric counts.

    Adds `next_value` and the `running_totals` of `now`, `before` and `mass` over non-null values.
    `mass` is `value * now`, so its total is the sum of the current values.
    """
    value = col("value")
    measures = {side: when(value.isNotNull(), col(side)) for side in ("now", "before")}
    measures["mass"] = value * col("now")
    group_key = [*comparison_key, "column_name"]
    return running_totals(
        paired_counts, group_key, "value", _BLOCK_WIDTH, measures, look_ahead=["value"]
    )


def _count_chunk(rows: pa.Table, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Count values in a chunk sorted by cell, where `texts` holds the concatenated columns."""
    cell_id, day, n = (rows[name].to_numpy() for name in ("cell_id", "day", "n"))
    is_cell_start = np.append(
        True, (cell_id[1:] != cell_id[:-1]) | (day[1:] != day[:-1])
    )
    cell_idx = np.cumsum(is_cell_start) - 1
    cell_id = cell_id[is_cell_start]
    day = day[is_cell_start]
    n = n.astype(np.int64)
    unpacked = [
        _split_by_lengths(batch["texts"], batch["lengths"].flatten())
        for batch in rows.to_batches()
    ]
    for col_idx, name in enumerate(columns):
        values = [
            array.take(np.arange(col_idx, len(array), len(columns)))
            for array in unpacked
        ]
        encoded = pa.concat_arrays(values).dictionary_encode(null_encoding="encode")
        cardinality = len(encoded.dictionary)
        keys, totals = _sums(cell_idx * cardinality + encoded.indices.to_numpy(), n)
        key_cell_idx, key_value_idx = np.divmod(keys, cardinality)
        yield pa.record_batch(
            {
                "cell_id": cell_id[key_cell_idx],
                "day": day[key_cell_idx],
                "n": totals,
                "column_name": pa.repeat(name, len(keys)),
                "value": encoded.dictionary.take(key_value_idx),
            }
        )


def _split_by_lengths(concatenated: pa.Array, lengths: pa.Array) -> pa.Array:
    """Split the bytes of all rows into values of the given lengths. A null length yields null."""
    concatenated = concatenated.cast(pa.binary())
    _, offsets, data = concatenated.buffers()
    start = np.frombuffer(offsets, np.int32, 1, 4 * concatenated.offset)
    value_offsets = np.cumsum(
        np.append(start, lengths.fill_null(0).to_numpy()), dtype=np.int32
    )
    validity_bitmap = np.packbits(lengths.is_valid().to_numpy(False), bitorder="little")
    buffers = [pa.py_buffer(validity_bitmap), pa.py_buffer(value_offsets), data]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of `values` for each. Keys must be non-negative."""
    if keys.max() < len(keys):
        is_present = np.bincount(keys) > 0
        distinct_keys = np.flatnonzero(is_present)
        group_idx = (np.cumsum(is_present) - 1)[keys]
    else:
        encoded = pa.array(keys).dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy()
        group_idx = encoded.indices.to_numpy()
    totals = np.zeros(len(distinct_keys), np.int64)
    np.add.at(totals, group_idx, values)
    return distinct_keys, totals


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
