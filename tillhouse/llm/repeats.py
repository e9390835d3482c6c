"""Remove exact duplicate substrings from a corpus using a distributed sparse suffix sort."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    to_binary_array,
    flatten_bytes,
    group_bounds,
    to_list_array,
    map_batches,
    map_rows,
    lengths_to_offsets,
    slices,
    align_batches_to_groups,
)
from tillhouse.llm.frames import (
    with_carried_columns,
    row_key,
    materialise_and_clean_up,
    text_or_empty,
)
from tillhouse.llm.repeat_runs import (
    CHUNK_BYTES,
    Matcher,
    Runs,
    flatten_spans,
    merge_spans,
    run_widths,
)
from tillhouse.llm.short_passages import repeated_short_passages
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import materialise

# Tasks emit both confirmed duplicate spans (null key) and unresolved runs.
_MATCHES_SCHEMA = "row binary, start long, stop long, core long, key long, settled boolean, bytes binary"
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, stop: long>>, remaining binary"
)
_BYTE_REMOVAL_SCHEMA = (
    "byte_spans array<struct<start: long, stop: long>>, byte_remaining binary"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    keep: Sequence[str] = ("doc_id",),
    whole_characters: bool = True,
    group_runs: int = 1024,
    min_words: int | None = None,
    both_cuts: bool = False,
) -> DataFrame:
    """Remove from each `text` all substrings of at least `min_bytes` that repeat in the corpus.

    Every occurrence is removed, including overlapping ones and those within a single text. Returns
    `n_bytes`, the maximal removed `spans` and the `remaining` bytes. With `whole_characters`, spans
    are expanded to character boundaries so that the output is valid UTF-8. With `min_words`,
    repeated passages of that many words are also removed, regardless of byte length (see
    `short_passages`). With `both_cuts`, the extra columns `byte_spans` and `byte_remaining` hold
    the result of applying `min_bytes` alone.

    The first pass shuffles one hash per run of windows (see `repeat_runs`); bytes are shuffled only
    for runs with a duplicate hash. To handle skew, a group with more than `group_runs` runs is
    salted across several tasks, which deduplicate locally and emit the rest under finer keys.

    Null texts are treated as empty, and texts below both thresholds are unchanged. Duplicate rows
    count as repeats, and each is returned. `doc_id` is only used to distribute the work and may be
    null or non-unique.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    df = with_carried_columns(
        docs, keep, row=row_key("doc_id", "text"), text=text_or_empty().cast("binary")
    )
    texts = df.drop("carried")
    search_fn = partial(_find_repeated_spans, texts, min_bytes, group_runs)
    spans = materialise_and_clean_up(docs.sparkSession, "repeated-spans", search_fn)
    df = df.join(spans, "row", "left")
    span_columns = ["spans"]
    if min_words:
        search_fn = partial(repeated_short_passages, texts, spans, min_words, min_bytes)
        passages = materialise_and_clean_up(
            docs.sparkSession, "repeated-passages", search_fn
        )
        # Force a sort-merge join: overlapping passages compress so well that their size on disk
        # could trigger a broadcast.
        df = df.join(passages.hint("merge"), "row", "left")
        span_columns = ["spans", "passages"]

    cuts, schema = [span_columns], _RESULT_SCHEMA
    if both_cuts:
        cuts = [span_columns, ["spans"]]
        schema = f"{_RESULT_SCHEMA}, {_BYTE_REMOVAL_SCHEMA}"
    map_fn = partial(_remove_batch_spans, cuts=cuts, whole_characters=whole_characters)
    return map_rows(df, map_fn, schema, slice_bytes=4 * SLICE_BYTES)


def _find_repeated_spans(texts: DataFrame, window: int, group_runs: int) -> DataFrame:
    """Return the duplicate `spans` for each `row` that has any. Spans may overlap."""
    schema = "row binary, key long, runs int"
    minimisers = map_batches(texts, partial(_list_minimisers, window=window), schema)
    minimisers = materialise(minimisers, "cores")
    duplicate_keys = (
        minimisers.groupBy("key")
        .agg(F.sum("runs").alias("runs"))
        .filter(col("runs") > 1)
    )
    candidate_keys = minimisers.join(duplicate_keys, "key", "left_semi").groupBy("row")
    candidate_keys = candidate_keys.agg(collect_set("key").alias("keys"))
    candidates = map_batches(
        texts.join(candidate_keys, "row"),
        partial(_extract_candidate_runs, window=window),
        _MATCHES_SCHEMA,
    )
    matches = [materialise(candidates, "runs")]

    widths = run_widths(window)
    for level in range(len(widths) + 1):
        runs = matches[-1].filter(isnotnull("key"))
        if runs.isEmpty():
            break
        # No salting after the last level: a group has only one window per task it was split across.
        partitioned_runs = _partition_runs(
            runs, group_runs if level < len(widths) else None
        )
        map_fn = partial(_match_runs, window=window, narrower=widths[level + 1 :])
        matches.append(
            materialise(map_batches(partitioned_runs, map_fn, _MATCHES_SCHEMA), "runs")
        )

    spans = union_all(matches).filter(isnull("key"))
    return spans.groupBy("row").agg(collect_set(struct("start", "stop")).alias("spans"))


def _partition_runs(runs: DataFrame, group_runs: int | None) -> DataFrame:
    """Repartition and sort runs by key, salting hot keys. Unsalted groups have `part` -1."""
    salt = lit(-1)
    if group_runs:
        salt_counts = runs.groupBy("key").agg(
            ceil(count("*") / group_runs).alias("parts")
        )
        hot_keys = materialise(salt_counts.filter(col("parts") > 1), "crowded-cores")
        runs = runs.join(hot_keys, "key", "left")
        salt = coalesce(pmod(xxhash64("row", "start"), "parts"), salt)
    partition_columns = ["key", "part"]
    return (
        runs.withColumn("part", salt)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns)
    )


def _iter_chunks(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """Yield the bytes, relative text offsets, matcher and runs for each overlapping chunk."""
    data, offsets = flatten_bytes(batch["text"])
    for start in range(0, len(data) - window + 1, CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES + window - 1]
        chunk_offsets = offsets - start
        matcher = Matcher(chunk, window)
        yield chunk, chunk_offsets, matcher, matcher.runs_of(
            chunk_offsets, run_widths(window)[0]
        )


def _list_minimisers(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in slices(batches, "text"):
        for *_, runs in _iter_chunks(batch, window):
            bounds = group_bounds(runs.owner, runs.key)
            first_runs = runs.take(bounds[:-1])
            yield batch["row"].take(first_runs.owner), first_runs.key, np.diff(bounds)


def _extract_candidate_runs(batches: Batches, window: int) -> Iterator[Columns]:
    """Extract runs with a candidate key. Comparing them here limits output for periodic text."""
    for batch in slices(batches, "text"):
        candidate_keys = np.sort(batch["keys"].flatten().to_numpy())
        for chunk, offsets, matcher, runs in _iter_chunks(batch, window):
            nearest_keys = candidate_keys.take(
                np.searchsorted(candidate_keys, runs.key), mode="clip"
            )
            runs = matcher.compare(runs.take(nearest_keys == runs.key))
            yield from _emit_matches(batch["row"], -offsets, chunk, matcher, runs)


def _match_runs(
    batches: Batches, window: int, narrower: list[int]
) -> Iterator[Columns]:
    for batch in align_batches_to_groups(
        slices(batches, "bytes", 2 * SLICE_BYTES), ["key", "part"]
    ):
        data, offsets = flatten_bytes(batch["bytes"])
        start, minimiser_pos, key, salt, settled = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("start", "core", "key", "part", "settled")
        )
        shift = start - offsets[:-1]
        runs = Runs(
            np.arange(len(batch)),
            offsets[:-1],
            minimiser_pos - shift,
            offsets[1:],
            key,
            settled,
        )

        matcher = Matcher(data, window)
        matcher.finish(runs.take(salt < 0), narrower)
        unresolved = matcher.compare(runs.take(salt >= 0))
        if narrower:
            unresolved = matcher.compare(matcher.narrow(unresolved, narrower[0]))
        yield from _emit_matches(batch["row"], shift, data, matcher, unresolved)


def _emit_matches(
    row_keys: pa.Array,
    shift: np.ndarray,
    data: np.ndarray,
    matcher: Matcher,
    runs: Runs,
) -> Iterator[Columns]:
    """Yield confirmed spans, then unresolved runs.

    Each row's `shift` converts positions in `data` to positions in its original text.
    """
    row_idx, *bounds = matcher.spans()
    yield row_keys.take(row_idx), *(bound + shift[row_idx] for bound in bounds), *[
        pa.nulls(len(row_idx))
    ] * 4

    buffer = data.tobytes()
    run_bytes = [
        buffer[start:stop]
        for start, stop in zip(runs.start.tolist(), runs.stop.tolist())
    ]
    positions = (pos + shift[runs.owner] for pos in (runs.start, runs.stop, runs.core))
    yield row_keys.take(runs.owner), *positions, runs.key, runs.settled, run_bytes


def _remove_batch_spans(
    batch: pa.RecordBatch, cuts: list[list[str]], whole_characters: bool
) -> Columns:
    """Return the text sizes, then the removal result for each list of span columns in `cuts`."""
    data, offsets = flatten_bytes(batch["text"])
    results = [np.diff(offsets)]
    for span_columns in cuts:
        flat_spans = np.hstack(
            [flatten_spans(batch[name], offsets) for name in span_columns]
        )
        results += _remove_spans(data, offsets, flat_spans, whole_characters)
    return results


def _remove_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    flat_spans: np.ndarray,
    whole_characters: bool,
) -> Columns:
    row_idx, start, stop = flat_spans
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        for _ in range(3):
            start = start - is_continuation[start]
            stop = stop + is_continuation[stop]
    row_idx, start, stop = merge_spans(row_idx, start, stop)

    bounds = np.concatenate([[0], np.column_stack([start, stop]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    removed_before = lengths_to_offsets(stop - start)[span_offsets]
    relative_bounds = [start - offsets[row_idx], stop - offsets[row_idx]]
    spans = to_list_array(
        pa.StructArray.from_arrays(relative_bounds, ["start", "stop"]), span_offsets
    )
    return spans, to_binary_array(data[keep_mask], offsets - removed_before)
