"""Task-local detection of duplicate byte windows.

Identical windows have their minimiser (the substring with the lowest hash, called the *core*) at
the same offset. Consecutive windows that share a core form a *run*, and only runs with equal cores
can contain identical windows. Runs are therefore grouped by core, and only the suffix starting at
each run's core is sorted.

Adjacent suffixes in that order have the longest forward match, but another run may have a longer
backward match. Unresolved groups are therefore split into narrower runs with longer cores, down to
single windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import expand_counts, group_bounds, list_offsets
from tillhouse.llm.hashing import PrefixHashes
from tillhouse.llm.suffix_sort import Suffixes, find_adjacent_suffixes

# Small enough for a chunk's hashes to fit in the CPU cache.
CHUNK_BYTES = 1 << 17

_NARROWING_FACTOR = 16
_POSITION_BITS = 32


class Runs(NamedTuple):
    """Runs whose windows cover bytes `start` to `stop` of the text with index `owner`.

    `key` is the hash of the core. `settled` marks runs known to be fully duplicated.
    """

    owner: np.ndarray
    start: np.ndarray
    core: np.ndarray
    stop: np.ndarray
    key: np.ndarray
    settled: np.ndarray

    def take(self, indexer: np.ndarray) -> Runs:
        return Runs(*(column[indexer] for column in self))


def run_widths(window: int) -> list[int]:
    """Return the maximum number of windows per run at each narrowing level, ending with 1."""
    widths = [max(1, window * 16 // 25)]
    while widths[-1] > 1:
        widths.append(-(-widths[-1] // _NARROWING_FACTOR))
    return widths


def minimiser_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of `width` hashes."""
    positions = np.arange(len(hashes), dtype=np.uint64)
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | positions
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.view(np.int64) & ((1 << _POSITION_BITS) - 1)


class Matcher:
    """Compares runs within one byte buffer and records the duplicate spans it finds."""

    def __init__(self, data: np.ndarray, window: int):
        self._data, self._window = data, window
        self._hashes = PrefixHashes(data)
        self._spans = [np.empty((3, 0), np.int64)]

    def runs_of(self, offsets: np.ndarray, width: int) -> Runs:
        """Build runs from all windows that do not cross a text boundary in `offsets`."""
        hashes = self._hashes.of_all(self._window - width + 1)
        cores = minimiser_positions(hashes, width)
        bounds = np.concatenate(
            [group_bounds(cores), offsets, offsets - self._window + 1]
        )
        bounds = np.unique(bounds.clip(0, len(cores)))
        start = bounds[:-1]
        stop = bounds[1:] + self._window - 1
        owner = np.searchsorted(offsets, start, "right") - 1
        core = cores[start]
        key = hashes[core].view(np.int64)
        settled = np.zeros(len(core), bool)
        runs = Runs(owner, start, core, stop, key, settled)
        return runs.take(stop <= offsets[owner + 1])

    def compare(self, runs: Runs) -> Runs:
        """Sort each group, record adjacent matches and drop runs contained in a neighbour."""
        runs = runs.take(np.argsort(runs.key, kind="stable"))
        suffixes = Suffixes(runs.start, runs.core, runs.stop)
        pairs = find_adjacent_suffixes(
            self._data, self._hashes, suffixes, group_bounds(runs.key)
        )
        is_match = pairs.behind + pairs.ahead >= self._window
        earlier, later, backward_len, forward_len = (
            column[is_match] for column in pairs
        )

        def record_spans(run_idx: np.ndarray) -> np.ndarray:
            start = runs.core[run_idx] - backward_len
            stop = runs.core[run_idx] + forward_len
            self._spans.append(np.stack([runs.owner[run_idx], start, stop]))
            return run_idx[
                (start == runs.start[run_idx]) & (stop == runs.stop[run_idx])
            ]

        runs.settled[record_spans(earlier)] = True
        return runs.take(np.delete(np.arange(len(runs.key)), record_spans(later)))

    def narrow(self, runs: Runs, width: int) -> Runs:
        """Split runs by the distance of their windows from the core, in steps of `width`."""
        min_step = (runs.core - runs.stop + self._window) // width
        parent, step = expand_counts((runs.core - runs.start) // width - min_step + 1)
        runs = runs.take(parent)
        core = runs.core - (min_step[parent] + step) * width
        return runs._replace(
            start=np.maximum(runs.start, core - width + 1),
            core=core,
            stop=np.minimum(runs.stop, core + self._window),
            key=self._hashes.of(core, self._window - width + 1).view(np.int64),
        )

    def finish(self, runs: Runs, narrower: list[int]) -> None:
        """Find all duplicate spans in groups that are fully contained in `runs`."""
        for width in narrower:
            # A group of two runs is fully resolved by one comparison and needs no narrowing.
            large_group_keys = _filter_unresolved_groups(runs, least_members=3).key
            runs = self.compare(_filter_unresolved_groups(runs))
            runs = self.narrow(
                _filter_unresolved_groups(
                    runs.take(np.isin(runs.key, large_group_keys))
                ),
                width,
            )
        self.compare(_filter_unresolved_groups(runs))

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the owner, start and stop of each maximal duplicate span found."""
        return merge_spans(*np.concatenate(self._spans, axis=1))


def flatten_spans(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Flatten per-text span lists into owner, start and stop, shifted by each text's offset."""
    owner, _ = expand_counts(np.diff(list_offsets(spans)))
    start, stop = (
        bound.to_numpy() + offsets[owner] for bound in spans.flatten().flatten()
    )
    return np.stack([owner, start, stop])


def merge_spans(
    owner: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans per owner. Positions must increase with `owner`."""
    order = np.argsort(start)
    owner = owner[order]
    start = start[order]
    max_stop = np.maximum.accumulate(stop[order])
    span_id = np.cumsum(start > np.roll(max_stop, 1))
    bounds = group_bounds(owner, span_id)
    return owner[bounds[:-1]], start[bounds[:-1]], max_stop[bounds[1:] - 1]


def _filter_unresolved_groups(runs: Runs, least_members: int = 2) -> Runs:
    """Keep groups with at least `least_members` runs, at least one of which is not `settled`."""
    _, group_idx, group_sizes = np.unique(
        runs.key, return_inverse=True, return_counts=True
    )
    unresolved_counts = np.bincount(
        group_idx[~runs.settled], minlength=len(group_sizes)
    )
    return runs.take(
        ((group_sizes >= least_members) & (unresolved_counts > 0))[group_idx]
    )
