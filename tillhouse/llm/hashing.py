"""Hash functions for NumPy arrays. All arithmetic is modulo 2**64."""

from __future__ import annotations

import numpy as np

# Any odd number works as a base; this is 2**64 divided by the golden ratio.
BASE = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class PrefixHashes:
    """Polynomial prefix hashes of a sequence, for hashing any span in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_powers(base, len(values)) * values, out=self._sums[1:])
        self._inverse_powers = _powers(pow(base, -1, 1 << 64), len(values) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return position-independent hashes of the given spans."""
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]

    def of_all(self, length: int) -> np.ndarray:
        """Return the rolling hash of every window of the given length."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverse_powers[
            :-length
        ]


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    A Feistel network permutes a domain rounded up to a power of four, cycle-walking until the result
    is in range. No lookup table is built, so any task can map any index.
    """
    half_bits = ((np.frexp(np.maximum(sizes - 1, 1))[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        key = keys[pending]
        for _ in range(6):
            key = splitmix64(key + np.uint64(BASE))
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        permuted[pending] = (left << bits) | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)
