"""Sparse suffix sorting with hashed comparisons (I, Kärkkäinen and Kempa, STACS 2014).

Two suffixes are compared in logarithmic time by binary searching prefix hashes for their longest
common extension. The result is verified against the bytes, so a hash collision only causes a retry.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import expand_counts, split_ranges_by_size
from tillhouse.llm.hashing import PrefixHashes

_VERIFY_CHUNK_BYTES = 1 << 22


class Suffixes(NamedTuple):
    """Suffixes spanning `start` to `stop`, with `floor` as the lower bound for backward matching."""

    floor: np.ndarray
    start: np.ndarray
    stop: np.ndarray


class AdjacentSuffixes(NamedTuple):
    """Suffix pairs adjacent in sorted order, with their backward and forward match lengths."""

    earlier: np.ndarray
    later: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray


def find_adjacent_suffixes(
    data: np.ndarray, hashes: PrefixHashes, suffixes: Suffixes, bounds: np.ndarray
) -> AdjacentSuffixes:
    """Sort the suffixes within each group delimited by `bounds` and return the adjacent pairs."""
    _, group_pos = expand_counts(np.diff(bounds))
    successor_idx = np.flatnonzero(group_pos)
    rng = np.random.default_rng(0)
    while True:
        comparator = _SuffixComparator(data, hashes, suffixes)
        order = _mergesort(comparator, group_pos)
        earlier = order[successor_idx - 1]
        later = order[successor_idx]
        pairs = AdjacentSuffixes(
            earlier,
            later,
            comparator.behind(earlier, later),
            comparator.ahead(earlier, later),
        )
        if comparator.verify(pairs):
            return pairs
        hashes = PrefixHashes(data, int(rng.integers(1 << 63)) | 1)


class _SuffixComparator(NamedTuple):
    """Vectorised comparator for pairs of suffixes, identified by index."""

    data: np.ndarray
    hashes: PrefixHashes
    suffixes: Suffixes

    def ahead(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        _, start, stop = self.suffixes
        limit = np.minimum(stop[left] - start[left], stop[right] - start[right])
        return self._extension(start[left], start[right], limit, backward=False)

    def behind(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        floor, start, _ = self.suffixes
        limit = np.minimum(start[left] - floor[left], start[right] - floor[right])
        return self._extension(start[left], start[right], limit, backward=True)

    def in_order(
        self, left: np.ndarray, right: np.ndarray, prefix_length: np.ndarray
    ) -> np.ndarray:
        """Return whether `left` <= `right`, comparing the first byte after their common prefix."""
        _, start, stop = self.suffixes

        def next_byte(suffix: np.ndarray) -> np.ndarray:
            pos = start[suffix] + prefix_length
            return np.where(
                pos < stop[suffix], self.data.take(pos, mode="clip"), np.int16(-1)
            )

        return next_byte(left) <= next_byte(right)

    def verify(self, pairs: AdjacentSuffixes) -> bool:
        """Check that each pair's matched bytes are equal and that the pair is in order.

        This is enough to validate the sort, since collisions can only overestimate an extension.
        """
        lengths = pairs.behind + pairs.ahead
        width = lengths.max(initial=0) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        left, right = (self.suffixes.start[side] - pairs.behind for side in pairs[:2])
        for start, stop in split_ranges_by_size(
            np.full(len(lengths), width), _VERIFY_CHUNK_BYTES
        ):
            mismatches = windows[left[start:stop]] != windows[right[start:stop]]
            mismatches[:, -1] = True
            if np.any(mismatches.argmax(axis=1) < lengths[start:stop]):
                return False
        return bool(self.in_order(pairs.earlier, pairs.later, pairs.ahead).all())

    def _extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, backward: bool
    ) -> np.ndarray:
        length = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            trial_length = np.minimum(length + (1 << bit), limit)
            shift = trial_length if backward else 0
            is_match = self.hashes.of(left - shift, trial_length) == self.hashes.of(
                right - shift, trial_length
            )
            length = np.where(is_match, trial_length, length)
        return length


def _mergesort(comparator: _SuffixComparator, group_pos: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort on all groups at once, given each suffix's position in its group.

    Each merge binary searches the left half for the insertion point of every right-half suffix.
    """
    order = np.arange(len(group_pos))
    for level in range(int(group_pos.max(initial=0)).bit_length()):
        width = 1 << level
        right_half = np.flatnonzero(group_pos & width)
        high = right_half - group_pos[right_half] % width
        low = high - width
        # Probe the last element first, so equal suffixes need only one comparison.
        active = np.arange(len(right_half))
        probe = high - 1
        while len(active):
            left = order[probe]
            right = order[right_half[active]]
            insert_after = comparator.in_order(
                left, right, comparator.ahead(left, right)
            )
            low[active[insert_after]] = probe[insert_after] + 1
            high[active[~insert_after]] = probe[~insert_after]
            active = np.flatnonzero(low < high)
            probe = (low[active] + high[active]) // 2
        sort_keys = 2 * np.arange(len(group_pos)) + 1
        sort_keys[right_half] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
    return order
