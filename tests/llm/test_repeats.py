import hashlib
import random
import re
import string
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, random_text
from tests.support import create_df, collect_sorted
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.hashing import BASE, PrefixHashes
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.repeat_runs import CHUNK_BYTES, Matcher, run_widths
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.short_passages import repeated_short_passages
from tillhouse.llm.suffix_sort import Suffixes, find_adjacent_suffixes

WORD_PART = re.compile(rf"[^\s{re.escape(string.punctuation)}]+".encode())


def brute_force_repeat_masks(texts: list[bytes], window: int) -> list[np.ndarray]:
    def sliding_windows(text: bytes) -> list[bytes]:
        return [text[start : start + window] for start in range(len(text) - window + 1)]

    counts = Counter(ngram for text in texts for ngram in sliding_windows(text))
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for start, ngram in enumerate(sliding_windows(text)):
            if counts[ngram] > 1:
                mask[start : start + window] = True
    return masks


def repeat_masks_with_passages(
    texts: list[bytes], window: int, words: int
) -> list[np.ndarray]:
    def find_passage_spans(text: bytes) -> set[tuple[int, int]]:
        matches = list(re.finditer(rb"\S+", text))
        spans = set()
        for first, last in zip(matches, matches[words - 1 :]):
            *_, head = first, *WORD_PART.finditer(text, *first.span())
            tail = WORD_PART.search(text, *last.span()) or last
            spans |= {(first.start(), last.end()), (head.start(), tail.end())}
        return spans

    counts = Counter(
        text[start:stop] for text in texts for start, stop in find_passage_spans(text)
    )
    masks = brute_force_repeat_masks(texts, window)
    for text, mask in zip(texts, masks):
        for start, stop in find_passage_spans(text):
            if counts[text[start:stop]] > 1:
                mask[start:stop] = True
    return masks


def remaining(text: bytes, covered: np.ndarray) -> bytes:
    return np.frombuffer(text, np.uint8)[~covered].tobytes()


def summarise_removal(text: bytes, covered: np.ndarray) -> tuple[int, int, str]:
    span_count = np.sum(np.diff(covered * 1, prepend=0) == 1)
    return (
        covered.sum(),
        span_count,
        hashlib.sha256(remaining(text, covered)).hexdigest(),
    )


@pytest.mark.parametrize("base", [BASE, 1], ids=["sound hash", "colliding hash"])
@given(st.text("ab", min_size=1, max_size=60).map(str.encode))
@settings(max_examples=50)
def test_suffix_sort_is_correct_despite_hash_collisions(base, text):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    suffixes = Suffixes(0 * starts, starts, np.full(len(text), len(text)))
    pairs = find_adjacent_suffixes(
        data, PrefixHashes(data, base), suffixes, np.array([0, len(text)])
    )
    order = sorted(starts, key=lambda start: text[start:])
    assert (list(pairs.earlier), list(pairs.later)) == (order[:-1], order[1:])
    for a, b, common_suffix_len, common_prefix_len in zip(*pairs):
        assert common_prefix_len == len(commonprefix([text[a:], text[b:]]))
        assert common_suffix_len == len(commonprefix([text[:a][::-1], text[:b][::-1]]))


@given(st.randoms(use_true_random=True), st.sampled_from([1, 2, 7, 40, 64]))
@settings(max_examples=150)
def test_single_task_matches_brute_force(rng, window):
    phrases = [bytes(rng.choices(b"ab", k=rng.randint(1, window))) for _ in range(4)]
    texts = [b"".join(rng.choices(phrases, k=rng.randint(0, 8))) for _ in range(9)]
    texts.append(bytes(window))
    matcher = Matcher(np.frombuffer(b"".join(texts), np.uint8), window)
    widest, *narrower = run_widths(window)
    matcher.finish(
        matcher.runs_of(lengths_to_offsets(list(map(len, texts))), widest), narrower
    )
    expected = np.concatenate(brute_force_repeat_masks(texts, window))
    actual = np.zeros_like(expected)
    for _, start, stop in zip(*matcher.spans()):
        actual[start:stop] = True
    assert np.array_equal(actual, expected)


def test_query_matches_brute_force(spark, corpus_dir):
    table = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    texts = [(text or "").encode() for text in table["text"]]
    masks = brute_force_repeat_masks(texts, 400), repeat_masks_with_passages(
        texts, 400, 51
    )
    expected = [
        (
            doc_id,
            len(text),
            *summarise_removal(text, byte_mask),
            *summarise_removal(text, combined_mask),
        )
        for doc_id, text, byte_mask, combined_mask in zip(
            table["doc_id"], texts, *masks
        )
    ]
    assert collect_sorted(repeated_passages(spark, corpus_dir)) == expected


def test_query_reports_removed_bytes_with_and_without_passages_over_fifty_words(
    spark, tmp_path
):
    passage, fifty_words = (
        " ".join(map(str, nums)) for nums in (range(1000, 1051), range(2000, 2050))
    )
    long_text = f"{passage} {'=' * 150}"
    cases = [
        (f"one {passage} two", 0, 254),
        (f'three: "{passage}".', 0, 254),
        *2 * [(long_text, 405, 405)],
        (f"four {fifty_words} five", 0, 0),
        (f"six {fifty_words} seven", 0, 0),
        (None, 0, 0),
    ]
    docs = documents(spark, [(n, text) for n, (text, *_) in enumerate(cases)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = repeated_passages(spark, str(tmp_path))
    expected = [(n, *removed) for n, (_, *removed) in enumerate(cases)]
    assert (
        collect_sorted(result_df, "doc_id", "n_removed", "n_removed_with_passages")
        == expected
    )


@pytest.mark.parametrize("words", [2, 5, 12])
def test_byte_and_passage_deduplication_match_brute_force(
    spark, without_broadcast, words
):
    rng, window = random.Random(words), 9 * words
    phrases = [random_text(rng.randint(1, 2 * words), n) for n in range(150)]
    separators = [" ", " ", "  ", "\n", ".", '" ', " - "]
    texts = [
        "".join(
            rng.choice(phrases) + rng.choice(separators)
            for _ in range(rng.randint(0, 6))
        )
        for _ in range(100)
    ]
    rows = [
        *2 * [(None, "q " * words)],
        *enumerate([*texts, "y " * words, "z " * (words + 1)]),
    ]
    docs = documents(spark, rows)
    texts = [text.encode() for _, text in rows]
    deduped_df = remove_repeats(
        docs, window, whole_characters=False, min_words=words, both_cuts=True
    )
    by_bytes = map(remaining, texts, brute_force_repeat_masks(texts, window))
    with_passages = map(
        remaining, texts, repeat_masks_with_passages(texts, window, words)
    )
    expected = list(zip((doc_id for doc_id, _ in rows), by_bytes, with_passages))
    assert (
        collect_sorted(deduped_df, "doc_id", "byte_remaining", "remaining") == expected
    )


def test_chunk_boundaries_cause_no_missed_or_false_matches(spark):
    text = bytearray(random_text(500_000).replace("é", "r").encode())
    for n in range(1, 21):
        passage = f" x{n}x y{n} z{n}z ".encode()
        text[n * CHUNK_BYTES - n + 3 : n * CHUNK_BYTES - n + 3 + len(passage)] = passage
    duplicates = [f"x{n}x y{n} z{n}z" for n in range(1, 21)]
    partial_matches = [f"{n}x y{n} z{n}z" for n in range(1, 21)]
    docs = documents(spark, enumerate([text.decode(), *duplicates, *partial_matches]))
    deduped_df = remove_repeats(docs, min_words=3)
    expected = [
        re.sub("|".join(duplicates), "", text.decode()),
        *20 * [""],
        *partial_matches,
    ]
    assert collect_sorted(
        deduped_df, "doc_id", deduped_df.remaining.cast("string")
    ) == list(enumerate(expected))


def test_removes_both_frequent_and_rare_short_passages(spark):
    passages = [*1500 * ["said by very many"], *2 * ["said by only two"]]
    docs = documents(
        spark, [(n, f"{n} {passage} {n}") for n, passage in enumerate(passages)]
    )
    deduped_df = remove_repeats(docs, min_words=4)
    expected = [(n, f"{n}  {n}") for n in range(len(passages))]
    assert (
        collect_sorted(deduped_df, "doc_id", deduped_df.remaining.cast("string"))
        == expected
    )


def test_skips_short_passages_inside_known_repeats(spark):
    text = random_text(1000).encode()
    texts_df = create_df(spark, "row binary, text binary", [(b"a", text), (b"b", text)])
    full_span = [{"start": 0, "stop": len(text)}]
    schema = "row binary, spans array<struct<start: long, stop: long>>"
    known_spans_df = create_df(spark, schema, [(b"a", full_span), (b"b", full_span)])
    assert repeated_short_passages(texts_df, known_spans_df, 51, 400).isEmpty()


def test_deduplication_is_exact_when_skewed_groups_are_split(
    spark, setting, without_broadcast
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    passage = random_text(20)[:56]

    def random_context() -> str:
        return "".join(rng.choices("xy", k=9))

    texts = [random_context() + passage + random_context() for _ in range(120)] + 40 * [
        random_text(30, "copy")
    ]
    docs = documents(spark, enumerate(texts))
    deduped_df = remove_repeats(docs, 70, whole_characters=False, group_runs=4)
    texts = [text.encode() for text in texts]
    expected = list(
        enumerate(map(remaining, texts, brute_force_repeat_masks(texts, 70)))
    )
    assert collect_sorted(deduped_df, "doc_id", "remaining") == expected


def test_preserves_character_boundaries_in_long_periodic_and_edge_case_texts(spark):
    passage = random_text(90, "passage")
    long_text = random_text(100_000)
    duplicate_text = random_text(90, "twice")
    rows = [
        (1, f"{long_text} é{passage}é"),
        (1, f"©{passage}è!"),
        (2, "a" * 300_000 + "b"),
        (3, None),
        *2 * [(None, duplicate_text)],
        *2 * [(4, "short")],
    ]
    deduped_df = remove_repeats(documents(spark, rows))
    assert collect_sorted(
        deduped_df, "doc_id", deduped_df.remaining.cast("string")
    ) == [
        *2 * [(None, "")],
        *[(1, "!"), (1, f"{long_text} "), (2, "b"), (3, "")],
        *2 * [(4, "short")],
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
