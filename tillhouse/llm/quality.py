"""Rule-based quality checks for documents and their hosts. No Python runs on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    WORD,
    with_carried_columns,
    deliver,
    materialise_and_clean_up,
    text_or_empty,
    extract_words,
)
from tillhouse.operators.joins import left_join
from tillhouse.sources.scratch import materialise

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)

_WINDOW_WORDS = 3
_POSITION_BITS = 32
# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. Per-document proportions are percentages."""

    min_words: int = 50
    max_repeated_words: int = 50
    max_repeated_lines: int = 50
    max_symbols_per_100_words: int = 10
    max_capital_words: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5

    def broken(self) -> Column:
        """Return an array column naming the rules that each row's signals violate."""
        n_words = col("n_words")
        n_chars = col("word_chars")
        min_length, max_length = self.mean_word_length

        def exceeds(signal: str, max_percent: int, total: Column = n_words) -> Column:
            return 100 * col(signal) > max_percent * total

        checks = {
            "too_short": n_words < self.min_words,
            "repeated_words": exceeds("n_repeat_words", self.max_repeated_words),
            "repeated_lines": exceeds(
                "n_dup_lines", self.max_repeated_lines, col("n_lines")
            ),
            "symbols": exceeds("n_symbols", self.max_symbols_per_100_words),
            "capitals": exceeds("n_capitals", self.max_capital_words),
            "word_length": ~n_chars.between(min_length * n_words, max_length * n_words),
        }
        return array_compact(
            array(*(when(failed, name) for name, failed in checks.items()))
        )


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate."""

    alpha: float
    beta: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (n_failures + self.alpha) / (n_documents + self.alpha + self.beta)


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    keep: Sequence[str] = ("doc_id",),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Check each `text` against the quality rules and each host against the failure rate limit.

    Returns the `SIGNALS`, `broken_rules`, `host_failure_rate`, `host_rejected` and `kept`, which is
    true if the document passes every rule and its host is not rejected. Rates are shrunk towards
    the mean across hosts, so two failing pages do not reject a host but two thousand do.

    Null and empty texts fail as `too_short`. Every row is counted and returned, including
    duplicates. Rows with a null host are not grouped together: their rate is null and only the
    document rules apply.
    """
    signals_df = _with_signals(
        with_carried_columns(docs, keep, host=col(host_col), text=text_or_empty())
    )
    checked_df = signals_df.select(
        "carried", "host", *SIGNALS, rules.broken().alias("broken_rules")
    )
    checked_df = materialise_and_clean_up(
        docs.sparkSession, "quality-signals", lambda: checked_df
    )
    checked_df = checked_df.withColumn("failed", size("broken_rules") > 0)

    lookups = {"host": host_failure_rates(checked_df)}
    is_rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    result_df = left_join(checked_df, lookups, "many_to_one", SIGNALS).withColumns(
        {"host_rejected": is_rejected, "kept": ~col("failed") & ~is_rejected}
    )
    return deliver(
        result_df,
        *SIGNALS,
        "broken_rules",
        "host_failure_rate",
        "host_rejected",
        "kept",
    )


def host_failure_rates(checked_df: DataFrame) -> DataFrame:
    """Compute the smoothed fraction of `failed` rows per `host`, as `host_failure_rate`."""
    counts = checked_df.filter(isnotnull("host")).groupBy("host")
    counts = counts.agg(
        F.count("*").alias("documents"), count_if("failed").alias("failures")
    )
    counts = materialise(counts.hint("rebalance"), "host-failures")
    rate = fit_prior(counts).shrink(col("failures"), col("documents"))
    return counts.select("host", rate.alias("host_failure_rate"))


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to the hosts' `failures` and `documents` by the method of moments.

    Hosts are weighted equally, so a very large host does not dominate the prior.
    """
    rate = col("failures") / col("documents")
    moments_df = counts.agg(avg(rate), var_samp(rate), avg(1 / col("documents")))
    mean, variance, sampling_noise = moments_df.first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if mean is None:
        return BetaPrior(min_strength / 2, min_strength / 2)
    # The observed variance includes both real differences between hosts and sampling noise.
    overdispersion = variance / (mean * (1 - mean)) - sampling_noise if variance else 0
    strength = (
        (1 - sampling_noise) / overdispersion - 1
        if overdispersion > 0
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _with_signals(df: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    df = _with_repeat_starts(
        df.withColumns({"words": extract_words(text), "lines": lines_with_words})
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeat_starts")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}{2,}")),
    }
    return df.withColumns({name: count.cast("long") for name, count in counts.items()})


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add the sorted start positions of the n-grams that occur more than once in `words`.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by a hash
    packed with their position, and only those with equal hashes are compared as strings. Each array
    gets its own projection because an expression inside a lambda is re-evaluated for every element.
    """
    words = col("words")
    position_mask = (1 << _POSITION_BITS) - 1

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    first_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    candidates = _filter_duplicate_keys(
        col("hashed"), lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeats = _filter_duplicate_keys(
        col("suspects"), lambda candidate: candidate["text"]
    )
    return (
        df.withColumn("hashed", sort_array(transform(first_words, pack_ngram)))
        .withColumn("suspects", sort_array(transform(candidates, unpack_ngram)))
        .withColumn("repeat_starts", sort_array(repeats["start"]))
    )


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key equals that of an adjacent element."""

    def is_duplicate(item: Column, index: Column) -> Column:
        prev_item = get(sorted_array, index - 1)
        next_item = get(sorted_array, index + 1)
        return (key(item) == key(prev_item)) | (key(item) == key(next_item))

    return F.filter(sorted_array, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return least(lit(_WINDOW_WORDS), start - get(starts, index - 1))

    return aggregate(transform(starts, count_new_words), lit(0), lambda acc, n: acc + n)
