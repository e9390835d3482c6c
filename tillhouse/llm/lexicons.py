"""Match lexicon terms in texts, and mine new terms from labelled texts.

A term is a lower-case word, or a stem followed by the wildcard `*`, matching one or more letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, least, lit, log

from tillhouse.llm.batches import (
    Batches,
    Columns,
    expand_counts,
    group_bounds,
    map_batches,
    slices,
)
from tillhouse.llm.words import Words, split_lowercase_words

_STEM_LENGTHS = range(3, 9)
# Added to the word count when computing rates, so that one word cannot dominate a short text.
_SMOOTHING_WORDS = 100
# Cap on the evidence that one text contributes, however often it uses a term.
_MAX_EVIDENCE = 2.0
# Minimum log-likelihood ratio. Many terms are tested, so lower scores may be due to chance.
_MIN_SIGNIFICANCE = 3.0
_MIN_DOC_FREQUENCY = 3
# Drop a stem ("tra*") if one longer term ("trash") accounts for at least this share of its usage.
_DOMINANT_TERM_THRESHOLD = 0.85


class TermMatches(NamedTuple):
    """The text index and term index of each lexicon match."""

    text: np.ndarray
    term: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenise texts into runs of letters and digits, in any script."""
    words = split_lowercase_words(texts, _word_mask)
    return words._replace(distinct=words.distinct.cast(pa.string()))


def rate_per_hit(words: Words) -> np.ndarray:
    """Return how much one occurrence adds to each text's smoothed rate per hundred words."""
    return 100 / (np.diff(words.offsets) + _SMOOTHING_WORDS)


def find_terms(words: Words, lexicon: Sequence[str]) -> TermMatches:
    """Match words against the lexicon. If a word matches several terms, use the first listed."""
    terms = pa.array(lexicon, pa.string())
    matches = [
        pc.index_in(variant, terms).fill_null(len(terms)).to_numpy()
        for variant in _term_variants(words)
    ]
    term_ids = np.minimum.reduce(matches)[words.numbers]
    positions = np.flatnonzero(term_ids < len(terms))
    return TermMatches(
        np.searchsorted(words.offsets, positions, "right") - 1, term_ids[positions]
    )


def mine_terms(examples: DataFrame, precision: float = 0.8) -> list[str]:
    """Return the terms significantly associated with label 1, given `text` and a `label` in [0, 1].

    At least `precision` of a term's usage must be in texts with that label. Terms are ranked by
    significance. All that qualify are collected to the driver, so pass a bounded sample.
    """
    base_rate = examples.agg(avg("label")).first()[0]
    if not base_rate or base_rate >= precision:
        return []
    schema = "term string, texts long, use double, toxic_use double"
    totals = map_batches(
        examples.select("text", "label"), _count_term_usage, schema
    ).groupBy("term")
    totals = totals.agg(
        *(F.sum(name).alias(name) for name in ("texts", "use", "toxic_use"))
    )
    share = least(col("toxic_use") / col("use"), lit(1 - 1e-9))
    kl_divergence = share * log(share / base_rate) + (1 - share) * log(
        (1 - share) / (1 - base_rate)
    )
    significance = F.round(col("use") * kl_divergence, 6)
    is_significant = (col("texts") >= _MIN_DOC_FREQUENCY) & (
        significance >= _MIN_SIGNIFICANCE
    )
    ranked = totals.filter(is_significant & (share >= precision)).orderBy(
        significance.desc(), "term"
    )
    return _drop_redundant_terms({row.term: row.toxic_use for row in ranked.collect()})


def _drop_redundant_terms(usage: dict[str, float]) -> list[str]:
    """Drop stems dominated by one longer term, then terms covered by a higher-ranked stem."""

    def covering_stems(term: str) -> list[str]:
        stems = (f"{term[:length]}*" for length in range(len(term.rstrip("*"))))
        return [stem for stem in stems if stem in usage]

    dominated_stems = {
        stem
        for term in usage
        for stem in covering_stems(term)
        if usage[term] >= _DOMINANT_TERM_THRESHOLD * usage[stem]
    }
    selected: dict[str, None] = {}
    for term in usage:
        if term not in dominated_stems and selected.keys().isdisjoint(
            covering_stems(term)
        ):
            selected[term] = None
    return list(selected)


def _word_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )
    # Exclude Latin-1 symbols and the Unicode blocks for general punctuation and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[
            np.add.outer(np.flatnonzero(data == lead_byte), np.arange(length))
        ] = False
    return is_word_byte


def _term_variants(words: Words) -> Iterator[pa.Array]:
    """Yield the distinct words, then their stems of each length (null if a word is too short)."""
    yield words.distinct
    lengths = pc.utf8_length(words.distinct)
    for stem_length in _STEM_LENGTHS:
        wildcard = pc.if_else(
            pc.greater(lengths, stem_length), "*", pa.scalar(None, pa.string())
        )
        stems = pc.utf8_slice_codeunits(words.distinct, 0, stem_length)
        yield pc.binary_join_element_wise(stems, wildcard, "")


def _count_term_usage(batches: Batches) -> Iterator[Columns]:
    for batch in slices(batches, "text"):
        words, labels = split_words(batch["text"]), batch["label"].to_numpy()
        word_text_ids, _ = expand_counts(np.diff(words.offsets))
        for variant in _term_variants(words):
            terms = variant.dictionary_encode()
            term_ids = (
                terms.indices.fill_null(-1).to_numpy().astype(np.int64)[words.numbers]
            )
            pair_keys = np.sort((term_ids * len(batch) + word_text_ids)[term_ids >= 0])
            bounds = group_bounds(pair_keys)
            term_ids, text_ids = np.divmod(pair_keys[bounds[:-1]], len(batch))
            usage = np.minimum(
                np.diff(bounds) * rate_per_hit(words)[text_ids], _MAX_EVIDENCE
            )
            totals = (
                np.bincount(term_ids, weights)
                for weights in (None, usage, usage * labels[text_ids])
            )
            yield terms.dictionary, *totals
