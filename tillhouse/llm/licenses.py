"""Detect license notices, including reworded or rewrapped ones, without Python UDFs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.containment import containment_join
from tillhouse.llm.frames import (
    with_carried_columns,
    deliver,
    create_local_df,
    materialise_and_clean_up,
    text_or_empty,
    extract_words,
)
from tillhouse.llm.license_templates import PHRASES, TEMPLATES, Template

# Digits, lower-case letters and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Label each `text` with the licenses that it names or whose notice it contains.

    Texts are split into blocks twice as long as the longest notice, with 50% overlap, so every
    notice fits within one block. A block matches if it contains at least `threshold` of a
    template's word bigrams. Matching ignores ASCII case, ASCII punctuation and line breaks.

    Returns `n_words`; `phrase_starts`, the word positions of all phrases; `phrase_labels`;
    `labels`, which also includes matched template labels; and `score`, the highest containment of
    a match or 0. Arrays are sorted, and empty for null or empty texts. Duplicate rows are kept.
    """
    spark = docs.sparkSession
    bigram_sets = [_word_bigrams(template.notice) for template in templates]
    scanned = _scan(
        with_carried_columns(docs, keep, text=text_or_empty()),
        phrases,
        sorted(set().union(*bigram_sets)),
    )
    scanned = materialise_and_clean_up(spark, "license-scan", lambda: scanned)

    stride = max((len(_tokenise(template.notice)) for template in templates), default=1)
    block_index = floor(col("start") / stride)
    tokens = scanned.select("row", inline("pairs"))
    tokens = tokens.withColumn("number", explode(array(block_index - 1, block_index)))
    tokens = tokens.filter(col("number") >= 0).withColumn(
        "block", struct("row", "number")
    )

    markers = [
        (i, template.label, sorted(_word_bigrams(template.mark)))
        for i, template in enumerate(templates)
    ]
    markers = create_local_df(
        spark, markers, "template int, label string, mark array<string>"
    )
    matches = (
        containment_join(tokens, bigram_sets, threshold)
        .join(broadcast(markers), "template")
        .filter(size(array_except("mark", "shared")) == 0)
        .groupBy("block.row")
        .agg(collect_set("label").alias("matched"), F.max("containment").alias("score"))
    )

    phrase_labels = array_distinct("phrases.label")
    output_columns = {
        "phrase_starts": sort_array("phrases.start"),
        "phrase_labels": sort_array(phrase_labels),
        "labels": sort_array(array_union(phrase_labels, coalesce("matched", array()))),
        "score": coalesce("score", lit(0.0)),
    }
    return deliver(
        scanned.join(matches, "row", "left").withColumns(output_columns),
        "n_words",
        *output_columns,
    )


def _scan(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: Sequence[str]
) -> DataFrame:
    """Extract the positions of license phrases and template bigrams from each text."""
    words = col("words")
    first_words = {_tokenise(ngram)[0] for ngram in [*phrases, *vocabulary]}
    candidate_starts = transform(
        words, lambda word, start: when(word.isin(sorted(first_words)), start)
    )

    def find_phrase(phrase: str, label: str) -> Column:
        def matches_at(start: Column) -> Column:
            indexed_words = enumerate(_tokenise(phrase))
            return reduce(
                and_, (get(words, start + i) == word for i, word in indexed_words)
            )

        return transform(
            F.filter("openings", matches_at),
            lambda start: struct(
                start.cast("long").alias("start"), lit(label).alias("label")
            ),
        )

    def bigram_at(start: Column) -> Column:
        token = concat(words[start], lit(" "), get(words, start + 1))
        return struct(start.alias("start"), token.alias("token"))

    empty_matches = array().cast("array<struct<start: long, label: string>>")
    phrase_matches = concat(
        empty_matches, *(find_phrase(*item) for item in phrases.items())
    )
    bigrams = F.filter(
        transform("openings", bigram_at),
        lambda bigram: bigram["token"].isin(vocabulary),
    )
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    return (
        docs.withColumn("words", extract_words(lowercased, _WORD))
        .withColumn("openings", array_compact(candidate_starts))
        .select(
            # These ids are non-deterministic, but the scan is materialised before they are used.
            monotonically_increasing_id().alias("row"),
            "carried",
            size(words).cast("long").alias("n_words"),
            phrase_matches.alias("phrases"),
            bigrams.alias("pairs"),
        )
    )


def _tokenise(text: str) -> list[str]:
    return re.findall(
        _WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _word_bigrams(text: str) -> set[str]:
    return {" ".join(pair) for pair in pairwise(_tokenise(text))}
