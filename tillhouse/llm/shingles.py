"""Executor-side word shingling for MinHash signatures and exact overlap counts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.batches import (
    Columns,
    to_binary_array,
    distinct,
    expand_counts,
    group_bounds,
    lengths_to_offsets,
)
from tillhouse.llm.hashing import BASE, splitmix64
from tillhouse.llm.words import Words, split_lowercase_words

# MinHash values are stored in 16 bits, so different minima collide with probability 1/65,536.
MINHASH_TYPE = np.dtype("<u2")

_MATRIX_COLUMNS = 4096


def compute_minhash_signatures(
    texts: pa.Array, shingle_words: int, num_hashes: int
) -> Columns:
    """Return each text's shingle count, 128-bit shingle digest and MinHash signature."""
    words = _split_words(texts)
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    columns, offsets = _build_shingles(
        word_hashes[words.numbers], words.offsets, shingle_words
    )
    shingles = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        shingles = shingles * np.uint64(BASE) + column
    shingles = splitmix64(shingles + 1)
    starts = offsets[:-1]

    halves = (shingles, splitmix64(shingles))
    digests = np.stack([np.add.reduceat(half, starts) for half in halves], 1)
    hashes32 = shingles.astype(np.uint32) | 1
    multipliers = (
        np.random.default_rng(0).integers(1 << 32, size=num_hashes, dtype=np.uint32) | 1
    )
    minima = np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ],
        1,
    )
    signatures = splitmix64(minima.astype(np.uint64)).astype(MINHASH_TYPE)
    return np.diff(offsets), _rows_to_binary(digests), _rows_to_binary(signatures)


def encode_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode all shingles and return their collision-free ids and each text's offset."""
    words = _split_words(texts)
    columns, offsets = _build_shingles(words.numbers + 1, words.offsets, shingle_words)
    return (
        _rows_to_binary(np.stack(columns, 1)).dictionary_encode().indices.to_numpy(),
        offsets,
    )


def count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct shingles shared by each pair in a small set of texts.

    The diagonal of the returned matrix holds each text's own distinct shingle count.
    """
    num_texts = len(offsets) - 1
    text_idx, _ = expand_counts(np.diff(offsets))
    pair_keys = (
        shingles[offsets[0] : offsets[-1]].astype(np.int64) * num_texts + text_idx
    )
    shingle_ids, text_idx = np.divmod(distinct(pair_keys), num_texts)
    distinct_counts = np.bincount(text_idx, minlength=num_texts)

    doc_freq = np.diff(group_bounds(shingle_ids))
    text_idx = text_idx[np.repeat(doc_freq > 1, doc_freq)]
    column_idx, _ = expand_counts(doc_freq[doc_freq > 1])
    shared_counts = np.zeros((num_texts, num_texts), np.int64)
    for start, stop in pairwise(group_bounds(column_idx // _MATRIX_COLUMNS)):
        chunk_columns = column_idx[start:stop] % _MATRIX_COLUMNS
        incidence = np.zeros((num_texts, chunk_columns[-1] + 1), np.float32)
        incidence[text_idx[start:stop], chunk_columns] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(shared_counts, distinct_counts)
    return shared_counts


def _split_words(texts: pa.Array) -> Words:
    return split_lowercase_words(
        texts, lambda data: (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def _build_shingles(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[list, np.ndarray]:
    """Return shingles as one array per word position, along with each text's shingle offset.

    A text with fewer than `size` words produces a single zero-padded shingle.
    """
    counts = np.maximum(np.diff(offsets) - size + 1, 1)
    text_idx, position = expand_counts(counts)
    start, stop, values = (
        offsets[text_idx] + position,
        offsets[text_idx + 1],
        np.pad(values, (0, size)),
    )
    return [
        values[start + n] * (start + n < stop) for n in range(size)
    ], lengths_to_offsets(counts)


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
