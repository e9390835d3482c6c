"""Assign source blocks to the slots of each shard in a data mix."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    explode,
    lit,
    rint,
    sequence,
    sort_array,
    struct,
)

from tillhouse.llm.batches import Batches, Columns, expand_counts, map_batches
from tillhouse.llm.hashing import permute, splitmix64
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialise

_SLOTS_SCHEMA = (
    "shard long, slot int, source_no long, epoch int, block long, block_size long"
)
# Allocate draws to shard groups first, so a task does not have to replay all earlier shards.
_SHARDS_PER_GROUP = 256
# Allocate slots to source buckets first, so a task does not have to load all sources.
_SOURCES_PER_BUCKET = 1 << 14


@dataclass(frozen=True)
class ShardPlan:
    """Block sampling plan for a data mix, based on each source's size and quota in words.

    A source is read in epochs. Each epoch is a new permutation of its blocks, with the partial
    final block last. The last draw is truncated so that the source meets its quota exactly.

    A plan covers one bucket of sources, identified by `band`. If there are multiple buckets,
    `band_draws` holds the total number of draws for each.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int
    band: int = 0
    band_draws: np.ndarray | None = None

    @property
    def groups(self) -> int:
        return _num_shard_groups(self._bands, self.shard_blocks)

    @property
    def draws(self) -> np.ndarray:
        """Total number of blocks drawn from each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def _bands(self) -> np.ndarray:
        return (
            self.draws.sum(keepdims=True)
            if self.band_draws is None
            else self.band_draws
        )

    def fill(self, group: int) -> Iterator[Columns]:
        """Yield this bucket's slot assignments for each shard in a group.

        The result is deterministic for a given seed and independent of other tasks.
        """
        capacities = (group + 1) * [self.shard_blocks * _SHARDS_PER_GROUP]
        by_group = [
            counts
            for _, counts in _allocate_draws(
                self._bands, capacities, self._shared_random(0)
            )
        ]
        groups = _allocate_draws(
            self.draws, (counts[self.band] for counts in by_group), self._random(0)
        )
        group_offsets, group_draws = next(islice(groups, group, None))

        rng = self._random(group + 1)
        shared_rng = self._shared_random(group + 1) if len(self._bands) > 1 else rng
        capacities = _SHARDS_PER_GROUP * [self.shard_blocks]
        by_shard = [
            counts
            for _, counts in _allocate_draws(by_group[-1], capacities, shared_rng)
        ]
        shards = zip(
            by_shard,
            _allocate_draws(
                group_draws, (counts[self.band] for counts in by_shard), rng
            ),
        )
        for shard, (bucket_counts, (offsets, counts)) in enumerate(
            shards, group * _SHARDS_PER_GROUP
        ):
            slots = shared_rng.permutation(bucket_counts.sum())[
                bucket_counts[: self.band].sum() :
            ][: bucket_counts[self.band]]
            if len(slots):
                yield np.full(len(slots), shard), slots, *self._picks(
                    group_offsets + offsets, counts
                )

    def _random(self, stream: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, stream, self.band])

    def _shared_random(self, stream: int) -> np.random.Generator:
        """Return an RNG seeded identically in every bucket, so all agree on slot assignments."""
        return np.random.default_rng([self.seed, stream, 0, 1])

    def _picks(self, prior_draws: np.ndarray, counts: np.ndarray) -> Columns:
        """Return the source, epoch, block and word count for each source's next draws."""
        source, draw_idx = expand_counts(counts)
        size = self.sizes[source]
        epoch, index = np.divmod(prior_draws[source] + draw_idx, self._blocks(size))
        epoch_words = np.minimum(size, self.quotas[source] - epoch * size)
        words = np.minimum(self.block_words, epoch_words - index * self.block_words)

        source = source + self.band * _SOURCES_PER_BUCKET
        source_key = splitmix64(
            np.full(len(source), self.seed, np.uint64)
        ) + source.astype(np.uint64)
        key = splitmix64(source_key) + epoch.astype(np.uint64)
        full_blocks = size // self.block_words
        block, is_full = index.copy(), index < full_blocks
        block[is_full] = permute(index[is_full], full_blocks[is_full], key[is_full])
        return source, epoch, block, words

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        return -(-words // self.block_words)


def sample_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per slot with its source, epoch, block and `block_size` (words to read).

    `sources` must have a contiguous, zero-based `source_no`, a `source_size` and a `target`.
    """
    bucket = call_function("div", col("source_no"), lit(_SOURCES_PER_BUCKET)).alias(
        "band"
    )
    quota = rint("target").cast("long").alias("quota")
    sorted_sources = sort_array(collect_list(struct("source_no", "source_size", quota)))
    buckets = sources.groupBy(bucket).agg(
        sorted_sources["source_size"].alias("sizes"),
        sorted_sources["quota"].alias("quotas"),
    )
    buckets = materialise(buckets, "source-bands")

    def iter_plans(
        batch: pa.RecordBatch, bucket_draws: np.ndarray | None = None
    ) -> Iterator[ShardPlan]:
        for row_idx, bucket_id in enumerate(batch["band"].to_pylist()):
            sizes, quotas = (
                batch[name][row_idx].values.to_numpy() for name in ("sizes", "quotas")
            )
            yield ShardPlan(
                sizes, quotas, block_words, shard_blocks, seed, bucket_id, bucket_draws
            )

    def count_draws(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["band"], [plan.draws.sum() for plan in iter_plans(batch)]

    totals = sorted(
        map_batches(buckets, count_draws, "band long, draws long").collect()
    )
    bucket_draws = np.array([draws for _, draws in totals], np.int64)
    num_groups = _num_shard_groups(bucket_draws, shard_blocks)
    num_partitions = get_shuffle_partitions(sources.sparkSession)
    num_splits = max(1, min(num_groups, num_partitions // max(len(totals), 1)))

    def assign_slots(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for split, plan in zip(
                batch["lane"].to_pylist(), iter_plans(batch, bucket_draws)
            ):
                for group in range(split, plan.groups, num_splits):
                    yield from plan.fill(group)

    splits = buckets.withColumn("lane", explode(sequence(lit(0), lit(num_splits - 1))))
    return map_batches(
        splits.repartition(max(1, min(num_splits * len(totals), num_partitions))),
        assign_slots,
        _SLOTS_SCHEMA,
    )


def _num_shard_groups(draws: np.ndarray, shard_blocks: int) -> int:
    return -(-int(draws.sum()) // (shard_blocks * _SHARDS_PER_GROUP))


def _allocate_draws(
    draws: np.ndarray, capacities: Iterable[int], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slot count in `capacities`, yield the prior and newly allocated draws per source.

    Counts are sampled from a multinomial weighted by each source's remaining draws. Any excess over
    what a source has remaining is resampled.
    """
    allocated = np.zeros_like(draws)
    for capacity in capacities:
        prior_draws = allocated
        target = min(allocated.sum() + capacity, draws.sum())
        while shortfall := target - allocated.sum():
            remaining = draws - allocated
            allocated = allocated + np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
        yield prior_draws, allocated - prior_draws
