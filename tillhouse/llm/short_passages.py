"""Find duplicate passages that meet the word threshold but fall below the byte threshold.

As in `repeat_runs`, identical windows share a minimiser: here, the sequence of interior words with
the lowest hash. Windows are compared only if their minimiser occurs more than once and at least one
of them is not already a known duplicate.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, collect_set, count, struct

from tillhouse.llm.batches import (
    Batches,
    Columns,
    flatten_bytes,
    group_bounds,
    map_batches,
    slices,
)
from tillhouse.llm.hashing import PrefixHashes
from tillhouse.llm.repeat_runs import (
    CHUNK_BYTES,
    minimiser_positions,
    flatten_spans,
    merge_spans,
    run_widths,
)
from tillhouse.sources.scratch import materialise

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = _IS_WORD_BYTE & ~np.isin(np.arange(256), list(string.punctuation.encode()))
_HOT_KEY_MIN_ROWS = 1024


def repeated_short_passages(
    texts: DataFrame, known: DataFrame, words: int, under_bytes: int
) -> DataFrame:
    """Return the short duplicate `passages` of `words` words for each `row` that has any.

    Passages may overlap, and those covered by their row's `known` spans may be omitted. Words are
    split on whitespace. A passage may also start or end at ASCII punctuation inside a word, so
    quotes or a full stop do not prevent a match. Passages are identified by a 128-bit hash.
    """
    map_fn = partial(_extract_cores, words=words, under_bytes=under_bytes)
    schema = "row binary, key long, several boolean, settled boolean"
    minimisers = materialise(
        map_batches(texts.join(known, "row", "left"), map_fn, schema), "word-cores"
    )
    is_candidate = ((count("*") > 1) | bool_or("several")) & ~bool_and("settled")
    candidate_keys = (
        _filter_groups(minimisers, "key", is_candidate)
        .groupBy("row")
        .agg(collect_set("key").alias("keys"))
    )

    map_fn = partial(_extract_passages, words=words, under_bytes=under_bytes)
    schema = "row binary, start long, stop long, digest binary"
    passages = materialise(
        map_batches(texts.join(candidate_keys, "row"), map_fn, schema), "short-passages"
    )
    duplicates = _filter_groups(passages, "digest", count("*") > 1).groupBy("row")
    return duplicates.agg(collect_set(struct("start", "stop")).alias("passages"))


def _filter_groups(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Return the rows whose group satisfies the aggregate `condition`.

    Hot keys are split off before the shuffle to avoid skew.
    """
    groups = df.groupBy(key).agg(condition.alias("met"), count("*").alias("members"))
    groups = materialise(groups.filter("met"), "groups")
    hot_keys = materialise(
        groups.filter(col("members") > _HOT_KEY_MIN_ROWS), "crowded-groups"
    )
    unskewed_rows = df.join(hot_keys, key, "left_anti").join(groups, key, "left_semi")
    return df.join(hot_keys, key, "left_semi").unionByName(unskewed_rows)


def _extract_cores(batches: Batches, words: int, under_bytes: int) -> Iterator[Columns]:
    """Yield one row per run of consecutive windows with the same minimiser key.

    `several` is true if the minimiser occurs at multiple positions, and `settled` is true if every
    window is covered by a known span.
    """
    for batch in slices(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        _, known_starts, known_stops = merge_spans(
            *flatten_spans(batch["spans"], offsets)
        )
        covered_until = np.append(0, known_stops)
        for row_idx, start, stop, minimiser_pos, key in _iter_window_chunks(
            data, offsets, words, under_bytes
        ):
            bounds = group_bounds(row_idx, key)
            first, last = bounds[:-1], bounds[1:] - 1
            is_covered = (
                stop <= covered_until[np.searchsorted(known_starts, start, "right")]
            )
            all_covered = np.logical_and.reduceat(is_covered, first)
            yield batch["row"].take(row_idx[first]), key[first], minimiser_pos[
                first
            ] != minimiser_pos[last], all_covered


def _extract_passages(
    batches: Batches, words: int, under_bytes: int
) -> Iterator[Columns]:
    for batch in slices(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        buffer, candidate_keys = data.tobytes(), np.sort(
            batch["keys"].flatten().to_numpy()
        )
        for row_idx, start, stop, _, key in _iter_window_chunks(
            data, offsets, words, under_bytes
        ):
            is_candidate = (
                candidate_keys.take(np.searchsorted(candidate_keys, key), mode="clip")
                == key
            )
            row_idx = row_idx[is_candidate]
            start = start[is_candidate]
            stop = stop[is_candidate]
            bounds = zip(start.tolist(), stop.tolist())
            digests = [
                xxhash.xxh3_128_digest(buffer[begin:end]) for begin, end in bounds
            ]
            yield batch["row"].take(row_idx), start - offsets[row_idx], stop - offsets[
                row_idx
            ], digests


def _iter_window_chunks(
    data: np.ndarray, offsets: np.ndarray, words: int, under_bytes: int
) -> Iterator[Columns]:
    """Yield the row index, start, stop, minimiser position and key of each chunk's short windows."""
    for chunk_start in range(0, len(data), CHUNK_BYTES):
        # Include the preceding byte to detect whether a word starts at the chunk boundary.
        shift = max(chunk_start - 1, 0)
        chunk = data[shift : chunk_start + CHUNK_BYTES + under_bytes]
        chunk_offsets = (offsets - shift).clip(0, len(chunk))
        start, stop, minimiser_pos, key = _find_short_windows(
            chunk, chunk_offsets, words, under_bytes
        )
        start, stop = start + shift, stop + shift
        row_idx = np.searchsorted(offsets, start, "right") - 1
        in_bounds = (
            (start >= chunk_start)
            & (start < chunk_start + CHUNK_BYTES)
            & (stop <= offsets[row_idx + 1])
        )
        yield row_idx[in_bounds], start[in_bounds], stop[in_bounds], minimiser_pos[
            in_bounds
        ], key[in_bounds]


def _find_short_windows(
    data: np.ndarray, offsets: np.ndarray, words: int, under_bytes: int
) -> Columns:
    """Return the start, stop, minimiser position and key of word windows under `under_bytes`.

    Each window is considered both in full and trimmed at punctuation in its first and last words.
    """
    word_starts, word_stops = _find_byte_runs(_IS_WORD_BYTE[data], offsets)
    part_starts, part_stops = _find_byte_runs(_IS_LETTER[data], offsets)
    last_part_start = np.append(0, part_starts)[
        np.searchsorted(part_starts, word_stops)
    ]
    first_part_stop = np.append(part_stops, len(data))[
        np.searchsorted(part_stops, word_starts, "right")
    ]

    stop = np.column_stack([word_stops, np.minimum(word_stops, first_part_stop)])[
        words - 1 :
    ]
    start = np.column_stack([word_starts, np.maximum(word_starts, last_part_start)])[
        : len(stop)
    ]
    length = stop - start
    is_short = length < under_bytes
    is_short[:, 1] &= length[:, 1] < length[:, 0]
    if not is_short.any():
        return np.empty((4, 0), np.int64)

    width = run_widths(words - 1)[0]
    num_gaps = words - width
    hashes = PrefixHashes(data).of(
        word_stops[:-num_gaps], word_starts[num_gaps:] - word_stops[:-num_gaps]
    )
    minimiser_pos = np.repeat(minimiser_positions(hashes, width), is_short.sum(axis=1))
    return (
        start[is_short],
        stop[is_short],
        minimiser_pos,
        hashes[minimiser_pos].view(np.int64),
    )


def _find_byte_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of each run of true values in `mask`, split at text boundaries."""
    continues_run = np.append(False, mask) & np.append(mask, False)
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
