"""Helpers for slicing Arrow batches to a bounded size and viewing them as NumPy arrays in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.frames import deliver

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]
# Equal-length Arrow arrays, NumPy arrays or lists, one per schema column.
Columns = Sequence

# Intermediate arrays take tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20


def map_batches(
    df: DataFrame,
    process_partition: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields column arrays, casting them to `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def build_record_batches(batches: Batches) -> Batches:
        for columns in process_partition(batches):
            if len(columns[0]):
                arrays = [
                    _to_typed_array(values, field.type)
                    for values, field in zip(columns, arrow_schema)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(build_record_batches, schema)


def map_rows(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to size-bounded slices and return its output with the passthrough columns."""
    result_schema = StructType.fromDDL(schema)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, size_col, slice_bytes):
            yield batch["carried"], *compute(batch)

    mapped_df = map_batches(
        df, process_partition, StructType([df.schema["carried"], *result_schema])
    )
    return deliver(mapped_df, *result_schema.names)


def lazy_per_task(factory: Callable[[], T]) -> Callable[[], T]:
    """Lazily initialise an expensive or non-serialisable object on its first use in a task."""
    cache = []

    def get_or_create() -> T:
        if not cache:
            cache.append(factory())
        return cache[0]

    return get_or_create


def slices(batches: Batches, size_col: str, target_size: int = SLICE_BYTES) -> Batches:
    """Split batches so a string or list column exceeds `target_size` by at most one row."""
    for batch in batches:
        column = batch[size_col]
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        for start, stop in split_ranges_by_size(
            length_fn(column).fill_null(0).to_numpy(), target_size
        ):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(batches: Batches, key: Sequence[str]) -> Batches:
    """Rebatch input sorted by a numeric key so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = group_bounds(*(batch[name].to_numpy() for name in key))[-2]
        continues_group = pending and all(
            pending[-1][name][-1] == batch[name][0] for name in key
        )
        if last_group_start or (pending and not continues_group):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each exceeding `target_size` by at most its last item."""
    start_offsets = lengths_to_offsets(sizes)[:-1]
    return pairwise(group_bounds(start_offsets // target_size).tolist())


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than `np.unique` for integers."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[group_bounds(sorted_values)[:-1]]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, j)` with `j < counts[i]`, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the slices of `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(column: pa.Array) -> np.ndarray:
    """Return the list offsets into the flattened values, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())


def _to_typed_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
