"""Cross-polytope LSH with fast pseudo-rotations and multiprobe (Andoni et al., NIPS 2015)."""

from __future__ import annotations

import numpy as np

_ROTATION_ROUNDS = 3
# Shorter vectors are zero-padded; otherwise the rounds would produce too few distinct rotations.
_MIN_DIMENSIONS = 16


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (power-of-two length only)."""
    shape, stride = columns.shape, 1
    while stride < shape[0]:
        pairs = columns.reshape(shape[0] // (2 * stride), 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return columns.reshape(shape) * shape[0] ** -0.5


class CrossPolytopeHash:
    """Locality-sensitive hash tables with `2**bits` buckets each.

    Each hash function rotates a vector and returns the nearest signed axis. A bucket ID
    concatenates several hashes, the last of which uses only as many axes as the remaining bits allow.
    """

    def __init__(self, dimensions: int, tables: int, bits: int, seed: int):
        self.tables, self.bits = tables, bits
        self.width = max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length())
        num_full_hashes, remaining_bits = divmod(bits, self.width.bit_length())
        self._axes = [self.width] * num_full_hashes + [
            1 << (remaining_bits - 1) for _ in range(remaining_bits > 0)
        ]
        shape = (_ROTATION_ROUNDS, self.width, len(self._axes), 1, tables)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each unit vector in each table."""
        buckets = np.zeros((len(unit_vectors), self.tables), np.int64)
        for similarities in self._closeness(unit_vectors):
            buckets = buckets * similarities.shape[-1] + similarities.argmax(axis=-1)
        return buckets

    def probes(self, unit_vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` buckets per table most likely to hold each unit vector's neighbours.

        Buckets are sorted by the summed cosine similarity of their axes, highest first.
        """
        shape = (len(unit_vectors), self.tables)
        buckets, scores = np.zeros((*shape, 1), np.int64), np.zeros(
            (*shape, 1), np.float32
        )
        for similarities in self._closeness(unit_vectors):
            ranked_axes = np.argsort(-similarities, axis=-1, kind="stable")
            # Prune: i * j - 1 other candidates outrank the i-th best prefix with the j-th best axis.
            rank_bounds = np.outer(
                np.arange(buckets.shape[-1]) + 1, np.arange(ranked_axes.shape[-1]) + 1
            )
            prefix_idx, axis_idx = np.nonzero(rank_bounds <= count)
            scores = (
                scores[..., prefix_idx]
                + np.take_along_axis(similarities, ranked_axes, -1)[..., axis_idx]
            )
            buckets = (
                buckets[..., prefix_idx] * ranked_axes.shape[-1]
                + ranked_axes[..., axis_idx]
            )
            top_idx = np.argsort(-scores, axis=-1, kind="stable")[..., :count]
            buckets, scores = (
                np.take_along_axis(array, top_idx, -1) for array in (buckets, scores)
            )
        return buckets

    def _closeness(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return each vector's cosine similarity to each signed axis, per hash function and table."""
        rotated = np.zeros((self.width, 1, len(unit_vectors), 1), np.float32)
        rotated[: unit_vectors.shape[1], 0, :, 0] = unit_vectors.T[: self.width]
        for signs in self._signs:
            rotated = hadamard(rotated * signs)
        projections = (
            np.moveaxis(rotated[:num_axes, i], 0, -1)
            for i, num_axes in enumerate(self._axes)
        )
        return [
            np.concatenate([coordinates, -coordinates], axis=-1)
            for coordinates in projections
        ]
