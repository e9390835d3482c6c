"""Executor-side vector helpers and exact reranking of the candidates found by query probes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    Batches,
    Columns,
    expand_counts,
    group_bounds,
    list_offsets,
    split_ranges_by_size,
    slices,
    align_batches_to_groups,
)

_VALUES_PER_BATCH = 1 << 20
# Well above the floating-point error of a matrix product.
_ROUNDING_TOLERANCE = 1e-9


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padding shorter ones.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def as_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = as_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rerank_tiles(batches: Batches, count: int) -> Iterator[Columns]:
    """Yield each query's top `count` candidates in a task's tiles as (query id, row id, cosine).

    A query appears in many tiles, so their results are merged locally while they fit in memory.
    """
    buffer, buffered_rows = [], 0
    for scored in _score_candidates(batches, count):
        buffer.append(scored)
        buffered_rows += len(scored[0])
        if buffered_rows > _VALUES_PER_BATCH:
            buffer = [_top_k_per_query(buffer, count)]
            buffered_rows = len(buffer[0][0])
            if 2 * buffered_rows > _VALUES_PER_BATCH:
                yield buffer.pop()
                buffered_rows = 0
    if buffer:
        yield _top_k_per_query(buffer, count)


def _top_k_per_query(partial_results: list[Columns], count: int) -> Columns:
    """Return each query's top `count` distinct rows by descending cosine, then ascending id."""
    query_ids, row_ids, cosines = map(np.concatenate, zip(*partial_results))
    order = np.lexsort([row_ids, -cosines, query_ids])
    order = order[group_bounds(query_ids[order], row_ids[order])[:-1]]
    order = order[expand_counts(np.diff(group_bounds(query_ids[order])))[1] < count]
    return query_ids[order], row_ids[order], cosines[order]


def _score_candidates(batches: Batches, count: int) -> Iterator[Columns]:
    """Yield exact cosine similarities for each query's shortlisted candidates in each tile.

    Within a tile, indexed rows come first, sorted by `buckets`, followed by the queries. A row is a
    candidate for every query whose `buckets` bitmask has the row's bit set.
    """
    tile_columns = ["cell", "row_part", "query_part"]
    for batch in align_batches_to_groups(
        slices(batches, "vector", _VALUES_PER_BATCH), tile_columns
    ):
        vectors = as_matrix(batch["vector"])
        ids, buckets, is_query = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("id", "buckets", "is_query")
        )
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        for start, stop in pairwise(
            group_bounds(*(batch[name].to_numpy() for name in tile_columns))
        ):
            query_start = stop - np.count_nonzero(is_query[start:stop])
            rows = np.arange(start, query_start)
            step = _VALUES_PER_BATCH // max(query_start - start, 1) + 1
            for chunk_start in range(query_start, stop if len(rows) else 0, step):
                queries = np.arange(chunk_start, min(chunk_start + step, stop))
                query_idx, row_idx = _shortlist(
                    unit_vectors, ids, buckets, queries, rows, count
                )
                cosines = _dot_products(vectors, query_idx, row_idx) / (
                    norms[query_idx] * norms[row_idx]
                )
                yield ids[query_idx], ids[row_idx], cosines


def _shortlist(
    unit_vectors: np.ndarray,
    ids: np.ndarray,
    buckets: np.ndarray,
    queries: np.ndarray,
    rows: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that may be in a query's top `count`, using one matrix product per bucket."""
    cosines = np.full((len(queries), len(rows)), -np.inf)
    for start, stop in pairwise(group_bounds(buckets[rows])):
        probing_idx = np.flatnonzero(buckets[queries] & buckets[rows[start]])
        cosines[probing_idx, start:stop] = (
            unit_vectors[queries[probing_idx]] @ unit_vectors[rows[start:stop]].T
        )
    cosines[ids[queries, None] == ids[rows]] = -np.inf
    kth = max(len(rows) - count, 0)
    threshold = np.partition(cosines, kth, axis=1)[:, kth, None]
    query_idx, row_idx = np.nonzero(cosines > threshold - _ROUNDING_TOLERANCE)
    return queries[query_idx], rows[row_idx]


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute dot products pair by pair, so equal vectors get bit-identical scores in any tile."""
    dots = np.empty(len(left))
    for start, stop in split_ranges_by_size(
        np.full(len(left), vectors.shape[1]), _VALUES_PER_BATCH
    ):
        dots[start:stop] = (vectors[left[start:stop]] * vectors[right[start:stop]]).sum(
            axis=1
        )
    return dots
