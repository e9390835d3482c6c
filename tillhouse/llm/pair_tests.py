"""Candidate pair checks: Bayesian pruning on MinHash signatures, then exact Jaccard verification.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Both stages run on tiles of
bounded size and aggregate their results per text, so candidate pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tillhouse.llm.batches import (
    Batches,
    Columns,
    distinct,
    expand_counts,
    flatten_bytes,
    group_bounds,
    split_ranges_by_size,
    slices,
    align_batches_to_groups,
)
from tillhouse.llm.shingles import MINHASH_TYPE, encode_shingles, count_shared_shingles

# Four MinHash values per LSH band, so each band packs into one 64-bit key.
BAND_VALUES = 4

_VALUES_PER_STEP = 16
_PAIRS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for linking two texts, plus the LSH and pruning settings.

    With the defaults, a pair exactly at the threshold has a 1 in 20 million chance of sharing no
    band and less than a 1 in 100,000 chance of being pruned. Both false negative rates drop
    sharply as similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    tolerance: float = 1e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.hashes % _VALUES_PER_STEP:
            raise ValueError(
                "the threshold must be in (0, 1], and the bands a multiple of four"
            )

    @property
    def hashes(self) -> int:
        return self.bands * BAND_VALUES

    def posterior(self, num_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to `num_compared`.

        Uses a uniform prior on the similarity and integrates numerically over a fine grid.
        """
        bin_edges = np.linspace(0, 1, 2001)
        similarity = (bin_edges[:-1] + bin_edges[1:]) / 2
        p_match = similarity + (1 - similarity) / (np.iinfo(MINHASH_TYPE).max + 1)
        matches = np.arange(num_compared + 1)[:, None]
        log_likelihood = matches * np.log(p_match) + (
            num_compared - matches
        ) * np.log1p(-p_match)
        density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        return density[:, bin_edges[1:] >= self.threshold].sum(axis=1) / density.sum(
            axis=1
        )

    def least_agreements(self) -> list[int]:
        """Return the minimum cumulative match count needed to pass each pruning step."""
        hash_counts = range(_VALUES_PER_STEP, self.hashes + 1, _VALUES_PER_STEP)
        return [
            int(np.argmax(self.posterior(count) >= self.tolerance))
            for count in hash_counts
        ]


def prune_tiles(batches: Batches, least_agreements: list[int]) -> Iterator[Columns]:
    """Yield each `node` with the blocks in which it has a candidate match that passes pruning.

    A tile contains parts `low` and `high` of an LSH bucket, sorted by part.
    """
    for batch in align_batches_to_groups(batches, ["bucket", "low", "high"]):
        bucket, low, high, part, band, node, block = (
            batch[name].to_numpy()
            for name in ("bucket", "low", "high", "part", "band", "node", "block")
        )
        signatures = flatten_bytes(batch["signature"])[0].reshape(len(batch), -1)
        band_keys = np.ascontiguousarray(signatures.view(np.uint64).T)
        chunks = signatures.view(MINHASH_TYPE).reshape(len(batch), -1, _VALUES_PER_STEP)
        chunks = np.ascontiguousarray(chunks.swapaxes(0, 1))
        nodes, node_idx = np.unique(node, return_inverse=True)
        blocks, block_idx = np.unique(block, return_inverse=True)

        next_row = np.arange(1, len(batch) + 1)
        first_candidate = np.where(
            low == high, next_row, _group_ends(bucket, low, high, part)
        )
        candidate_counts = _group_ends(bucket, low, high) - first_candidate
        node_block_keys = []
        for start, stop in split_ranges_by_size(candidate_counts, _PAIRS_PER_BATCH):
            row, offset = expand_counts(candidate_counts[start:stop])
            pairs = np.stack([start + row, first_candidate[start + row] + offset])
            pairs = _prune_by_signature(
                _deduplicate_band_pairs(pairs, band, band_keys),
                chunks,
                least_agreements,
            )
            node_block_keys.append(
                distinct(node_idx[pairs] * len(blocks) + block_idx[pairs[::-1]])
            )
        out_node_idx, out_block_idx = np.divmod(
            distinct(np.concatenate(node_block_keys)), len(blocks)
        )
        yield nodes[out_node_idx], blocks[out_block_idx]


def verify_tiles(batches: Batches, similarity: SimilarityConfig) -> Iterator[Columns]:
    """Yield each linked `node` in a tile, its linked document count and its component root.

    A tile contains texts from blocks `low` and `high`. It verifies the pairs between those blocks
    by exact Jaccard similarity, excluding pairs within the same `clique`.
    """
    numer, denom = Fraction(similarity.threshold).limit_denominator().as_integer_ratio()
    for batch in align_batches_to_groups(slices(batches, "text"), ["low", "high"]):
        low, high, block, node, clique, copies = (
            batch[name].to_numpy()
            for name in ("low", "high", "block", "node", "clique", "copies")
        )
        shingles, offsets = encode_shingles(batch["text"], similarity.shingle_words)
        links, root = np.zeros_like(node), node.copy()
        for start, stop in pairwise(group_bounds(low, high)):
            tile = slice(start, stop)
            intersection = count_shared_shingles(shingles, offsets[start : stop + 1])
            union = (
                np.add.outer(intersection.diagonal(), intersection.diagonal())
                - intersection
            )
            linked = (denom * intersection >= numer * union) & (
                clique[tile] != clique[tile, None]
            )
            if low[start] != high[start]:
                linked &= block[tile] != block[tile, None]
            links[tile], root[tile] = (
                linked @ copies[tile],
                node[tile][_component_roots(linked)],
            )
        yield node[links > 0], links[links > 0], root[links > 0]


def _group_ends(*keys: np.ndarray) -> np.ndarray:
    bounds = group_bounds(*keys)
    return np.repeat(bounds[1:], np.diff(bounds))


def _deduplicate_band_pairs(
    pairs: np.ndarray, band: np.ndarray, band_keys: np.ndarray
) -> np.ndarray:
    """Drop pairs that collide in an earlier band, so each pair is tested in only one bucket."""
    for band_idx, keys in enumerate(band_keys):
        is_duplicate = (keys[pairs[0]] == keys[pairs[1]]) & (band_idx < band[pairs[0]])
        pairs = pairs.compress(~is_duplicate, axis=1)
    return pairs


def _prune_by_signature(
    pairs: np.ndarray, chunks: np.ndarray, least_agreements: list[int]
) -> np.ndarray:
    """Compare signatures chunk by chunk, dropping a pair as soon as it has too few matches."""
    matches = np.zeros(pairs.shape[1], np.int64)
    for chunk, min_matches in zip(chunks, least_agreements):
        matches += np.count_nonzero(
            chunk.take(pairs[0], 0) == chunk.take(pairs[1], 0), axis=1
        )
        is_candidate = matches >= min_matches
        pairs = pairs.compress(is_candidate, axis=1)
        matches = matches[is_candidate]
    return pairs


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest index in its connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
