"""Segment a batch of text by building a lattice of all piece matches and selecting a path."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import expand_counts

# This byte is invalid in UTF-8, so no piece contains it, and it sorts after every valid byte.
SEPARATOR = b"\xff"


class Edges(NamedTuple):
    """Lattice edges, each an occurrence of a piece at byte offsets `start` to `stop`."""

    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray

    def by_position(self) -> Iterator[tuple[int, int, int]]:
        """Iterate over the edges in topological order: by `stop`, then longest first."""
        order = np.argsort(self.stop << 32 | self.start)
        return zip(*(memoryview(column[order]) for column in self))


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first `depth` bytes, using prefix doubling."""
    keys = np.ndarray(len(text), ">u8", text + bytes(8), strides=1).astype(np.uint64)
    order, prefix_len = np.argsort(keys), 8
    while prefix_len < depth:
        sorted_keys = keys[order]
        # The text is treated as zero-padded, so positions past the end rank the same as zeros.
        ranks = np.zeros(len(text) + prefix_len, np.uint64)
        ranks[order] = np.cumsum(np.diff(sorted_keys, prepend=np.uint64(0)) != 0)
        keys = ranks[:-prefix_len] << 32 | ranks[prefix_len:]
        order = np.argsort(keys)
        prefix_len = 2 * prefix_len
    return order


class PieceFinder:
    """Finds all piece occurrences with two binary searches of a suffix array per piece."""

    def __init__(self, vocab: dict[bytes, int]):
        pieces = sorted(vocab)
        self._width = max(map(len, pieces))
        self._ids = np.array([vocab[piece] for piece in pieces])
        self._lengths = np.array([len(piece) for piece in pieces])
        self._lowest = np.array(pieces, f"S{self._width}")
        self._highest = np.array(
            [piece.ljust(self._width, SEPARATOR) for piece in pieces]
        )

    def edges(self, text: bytes) -> Edges:
        order = suffix_array(text, self._width)
        padded = text + bytes(self._width)
        suffixes = np.ndarray(len(text), self._lowest.dtype, padded, strides=1)[order]
        first = np.searchsorted(suffixes, self._lowest, "left")
        piece_idx, offset = expand_counts(
            np.searchsorted(suffixes, self._highest, "right") - first
        )
        start = order[first[piece_idx] + offset]
        return Edges(start, start + self._lengths[piece_idx], self._ids[piece_idx])


def likeliest_path(edges: Edges, size: int, scores: Sequence[float]) -> np.ndarray:
    """Return the path with the highest total score (Viterbi), as used by unigram models."""
    best = [0.0] + [-math.inf] * size
    backpointers = [0] * (size + 1)
    last_piece = [-1] * (size + 1)
    for start, stop, piece in edges.by_position():
        if (score := best[start] + scores[piece]) > best[stop]:
            best[stop], backpointers[stop], last_piece[stop] = score, start, piece
    return _backtrack(backpointers, last_piece)


def merged_path(
    edges: Edges, size: int, may_follow: Callable[[int, int], bool]
) -> np.ndarray:
    """Return the path produced by byte-pair encoding (BPE).

    Of all paths to a position, it is the only one in which every adjacent pair of pieces is
    unchanged when encoded on its own. Only one incoming edge per position is therefore valid, so
    edge relaxation stops at the first match.
    """
    backpointers = [0] * (size + 1)
    last_piece = [-1] * (size + 1)
    for start, stop, piece in edges.by_position():
        if last_piece[stop] < 0 and may_follow(last_piece[start], piece):
            backpointers[stop], last_piece[stop] = start, piece
    return _backtrack(backpointers, last_piece)


def _backtrack(backpointers: list[int], last_piece: list[int]) -> np.ndarray:
    """Return the id of the piece starting at each position on the path, or -1 if none does."""
    position = len(last_piece) - 1
    path = [-1] * position
    while position:
        path[backpointers[position]] = last_piece[position]
        position = backpointers[position]
    return np.array(path, np.int32)
