"""Mix sources to target weights, as shuffled shards of fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.frames import (
    WORD,
    with_carried_columns,
    deliver,
    row_key,
    create_local_df,
    materialise_and_clean_up,
    text_or_empty,
    extract_words,
)
from tillhouse.llm.shards import sample_slots
from tillhouse.operators.joins import left_join
from tillhouse.operators.ordering import dense_index
from tillhouse.sources.scratch import materialise

Source = str | None
# A source-to-weight mapping, a column expression, or a function from all sources to a mapping.
Weights = (
    Mapping[Source, float]
    | Column
    | Callable[[Sequence[Source]], Mapping[Source, float]]
)

_POOLS_PER_DOUBLING = 64
_WORDS_PER_BUCKET = 1 << 15
_MAX_BUCKETS = 1 << 20
# A word and its trailing whitespace, so that rejoining words preserves the layout.
_SPACED_WORD = WORD + r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class Mix:
    """A sampled mix that references texts by position and reads them lazily.

    `packed` has one row per document, with its word `offset` within its source. `excerpts` has one
    row per slot and document, covering the document's word range [`first_word`, `stop_word`).
    """

    docs: DataFrame
    packed: DataFrame
    excerpts: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size` and words `taken`, with its source's size and `target`."""
        word_count = F.sum(col("stop_word") - col("first_word"))
        join_keys = ["source_no", "offset", "size"]
        sampled_counts = self.excerpts.groupBy(*join_keys).agg(
            word_count.alias("taken")
        )
        return self.packed.join(sampled_counts, join_keys, "left").select(
            *"doc_id size source_size target".split(),
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the `text` of each `shard` and `slot`, with documents separated by newlines."""
        texts = self._texts(self.excerpts, ["source"], "shard", "slot", "offset")
        sorted_excerpts = sort_array(collect_list(struct("offset", "text")))
        blocks = texts.groupBy("shard", "slot", "carried.source")
        return blocks.agg(array_join(sorted_excerpts["text"], "\n").alias("text"))

    def documents(self, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the mix as documents, with one `text` row per contiguous span in each epoch.

        A document sampled in full is unchanged, and appears once for each time it is sampled.
        """
        boundaries = self.excerpts.groupBy("row", "offset", "epoch").agg(
            collect_list("first_word").alias("firsts"),
            collect_list("stop_word").alias("stops"),
        )
        spans = arrays_zip(
            sort_array(array_except("firsts", "stops")).alias("first_word"),
            sort_array(array_except("stops", "firsts")).alias("stop_word"),
        )
        return deliver(
            self._texts(boundaries.select("row", inline(spans)), keep), "text"
        )

    def _texts(
        self, spans: DataFrame, keep: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        """Extract the text of each span, shuffling and tokenising each document only once."""
        doc_spans = collect_list(struct("first_word", "stop_word", *extra_columns))
        doc_spans = spans.groupBy("row").agg(doc_spans.alias("wanted"))
        texts = with_carried_columns(
            self.docs, keep, row=_document_key(), text=text_or_empty()
        ).dropDuplicates(["row"])
        words = col("words")

        def extract_span(span: Column) -> Column:
            start = span["first_word"]
            stop = span["stop_word"]
            excerpt = array_join(
                transform(sequence(start, stop - 1), lambda i: words[i]), ""
            )
            text = when(stop - start == F.size(words), col("text")).otherwise(excerpt)
            return struct(
                text.alias("text"), *(span[name].alias(name) for name in extra_columns)
            )

        tokenised = texts.join(doc_spans, "row").withColumn(
            "words", extract_words(col("text"), _SPACED_WORD)
        )
        return tokenised.select("carried", inline(transform("wanted", extract_span)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample `volume` times the corpus word count, allocated to each `source` by weight.

    A source's documents are concatenated in a seeded order and split into blocks. Each shard
    samples its block count per source, and its slots select blocks through permutations of the
    block numbers. A source meets its target to the word, using no word more than `max_epochs`
    times. The result depends on the rows and the seed, but not on row order or partitioning.

    A `weights` expression may use `source`, `source_size` and `source_no` (the zero-based rank by
    code point), and scales to any number of sources. A function receives all source names in that
    order, on the driver. Null is treated as a source and sorts last. Sources without a weight are
    not sampled, nor are null or empty texts, which have no words. Duplicate rows are separate
    documents, and `doc_id` may be null.
    """
    spark = docs.sparkSession
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    source = col("source").cast("string")
    doc_sizes = docs.select(
        _document_key().alias("row"),
        "doc_id",
        source.alias("source"),
        size.alias("size"),
    )
    doc_sizes = materialise(doc_sizes, "document-sizes")

    def compute_targets() -> DataFrame:
        return _with_targets(
            _with_weights(_source_sizes(doc_sizes), weights), volume, max_epochs
        )

    sources = materialise_and_clean_up(spark, "source-targets", compute_targets)
    # Use a non-null join key so that the null source also matches.
    join_key = coalesce(concat(lit("="), "source"), lit(""))
    lookups = {"name": sources.withColumn("name", join_key).drop("source")}
    enriched = left_join(
        doc_sizes.withColumn("name", join_key), lookups, "many_to_one", ["row"]
    ).drop("name")
    packed = materialise_and_clean_up(
        spark, "packed-documents", lambda: _with_word_offsets(enriched, seed)
    )

    slots = sample_slots(sources, block_words, shard_blocks, seed)
    return Mix(docs, packed, _join_slots_to_documents(packed, slots, block_words))


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess over a cap to the uncapped entries."""
    if total < 0 or not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("the volume and the weights must be finite and not negative")
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        shares[uncapped] = (
            (total - shares[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap] = caps[over_cap]
        uncapped &= ~over_cap
    return shares


def _document_key() -> Column:
    return row_key("doc_id", "source", "text")


def _source_sizes(doc_sizes: DataFrame) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = materialise(totals, "source-sizes").withColumn("last", isnull("source"))
    indexed = dense_index(totals, ["last", "source"]).rows
    return indexed.select("source", col("idx").alias("source_no"), "source_size")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Column):
        return sources.withColumn("weight", zeroifnull(weights.cast("double")))
    if callable(weights):
        weights = weights(
            [row.source for row in sources.orderBy("source_no").collect()]
        )
    lookup = ((name, float(weight)) for name, weight in weights.items())
    lookup = create_local_df(sources.sparkSession, lookup, "name string, weight double")
    joined = sources.join(lookup, col("source").eqNullSafe(col("name")), "left")
    return joined.withColumn("weight", zeroifnull("weight"))


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Compute each source's `target` as `allocate_with_caps` would, without collecting the sources.

    Sources that reach their cap at nearly the same level (words per unit of weight) are pooled,
    and the total is allocated across the pools. This is exact unless the resulting level falls
    within a pool, in which case the next iteration splits the pool at that level.
    """
    weight = col("weight")
    cap = max_epochs * col("source_size")
    is_valid = (weight >= 0) & (weight < np.inf)
    word_count, invalid_count = sources.agg(
        F.sum("source_size"), count_if(~is_valid)
    ).first()
    if invalid_count:
        raise ValueError("the weights must be finite and not negative")
    total = volume * (word_count or 0)
    level = 0.0
    cap_level = cap / weight

    # Sum weights of the same magnitude as decimals, so that the result is order-independent.
    magnitude = F.pow(lit(2), floor(log2(weight)))
    mantissa_sum = F.sum((weight / magnitude).cast("decimal(20, 18)")).cast("double")
    pool_stats = struct(
        mantissa_sum * F.max(magnitude), F.sum(cap), F.min(cap_level), F.max(cap_level)
    )
    pool_keys = [magnitude, floor(_POOLS_PER_DOUBLING * log2(cap_level))]
    while True:
        pools = (
            sources.filter(weight > 0)
            .groupBy(*pool_keys, cap_level <= level)
            .agg(pool_stats)
        )
        pools = np.array(sorted(row[-1] for row in pools.collect()), float)
        weights, caps, min_levels, max_levels = pools.reshape(-1, 4).T
        uncapped = allocate_with_caps(total, weights, caps) < caps
        if not uncapped.any():
            target = when(weight > 0, cap).otherwise(0)
            break
        remaining = float(total - caps[~uncapped].sum())
        uncapped_weight = float(weights[uncapped].sum())
        level = max(level, remaining / uncapped_weight)
        target = least(remaining * weight / uncapped_weight, cap)
        if not np.any((min_levels < level) & (level < max_levels)):
            break
    target = target.cast("double").alias("target")
    return sources.select("source", "source_no", "source_size", target)


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's `offset`, the number of words before it in its source.

    Each source is hashed into buckets. Cumulative sums run within each bucket and over a source's
    bucket totals, which avoids skew however large the source is.
    """
    num_buckets = least(
        floor(col("source_size") / _WORDS_PER_BUCKET) + 1, lit(_MAX_BUCKETS)
    )
    bucket_keys = ["source_no", "bucket"]
    bucketed = doc_sizes.withColumn(
        "bucket", pmod(xxhash64(lit(seed), "row"), num_buckets)
    )

    def sum_preceding(size: Column, window) -> Column:
        return zeroifnull(
            F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_start = sum_preceding(
        F.sum("size"), Window.partitionBy("source_no").orderBy("bucket")
    )
    bucket_offsets = bucketed.groupBy(*bucket_keys).agg(bucket_start.alias("start"))
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(
        F.hash(lit(seed), "row"), "row"
    )
    bucketed = bucketed.withColumn(
        "within", sum_preceding(col("size"), bucket_window)
    ).join(bucket_offsets, bucket_keys)
    return bucketed.select(
        *doc_sizes.columns, (col("start") + col("within")).alias("offset")
    )


def _join_slots_to_documents(
    packed: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Join each slot to the documents that overlap its block."""
    offset, size = col("offset"), col("size")
    endpoints = (offset, offset + size - 1)
    first_block, last_block = (
        call_function("div", endpoint, lit(block_words)) for endpoint in endpoints
    )
    doc_blocks = packed.filter(size > 0).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    block_start = col("block") * block_words - offset
    bounds = {
        "first_word": greatest(block_start, lit(0)),
        "stop_word": least(block_start + col("block_size"), size),
    }
    # Force a sort-merge join: Spark estimates only one slot per shard and would broadcast them.
    joined = doc_blocks.join(slots.hint("merge"), ["source_no", "block"]).withColumns(
        bounds
    )
    return joined.filter(col("first_word") < col("stop_word"))
