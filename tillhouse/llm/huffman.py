"""Canonical length-limited Huffman codes with independently decodable blocks."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.batches import group_bounds, lengths_to_offsets

# A code plus an offset of up to seven bits in its first byte must fit in a 32-bit window.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits`, with 0 for unused symbols.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties favour the larger symbol.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot be coded in at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]

    levels, weights = [], counts[:0]
    for _ in range(max_bits):
        packages = weights[:-1:2] + weights[1::2]
        weights = np.concatenate([counts[used_symbols], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used_symbols))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, 1)
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[used_symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by symbol."""

    def __init__(self, lengths: np.ndarray, block_symbols: int):
        self._lengths = lengths.astype(np.int64)
        self._block_symbols = block_symbols
        self._bits = int(lengths.max(initial=1))
        sorted_symbols = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        n_entries = 1 << (self._bits - self._lengths[sorted_symbols])
        # Lookup tables map the next `_bits` bits directly to a symbol and its code length.
        self._symbol_at = np.repeat(sorted_symbols.astype("<u4"), n_entries)
        self._symbol_at.resize(1 << self._bits)
        self._length_at = np.repeat(lengths[sorted_symbols], n_entries)
        self._length_at.resize(1 << self._bits)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[sorted_symbols] = lengths_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the encoded bytes, most significant bit first, and the bit offset of each block."""
        lengths = self._lengths[symbols]
        if not lengths.all():
            raise ValueError("a symbol has no code")
        bit_offsets = lengths_to_offsets(lengths)
        starts = bit_offsets[:-1]
        total_bits = int(bit_offsets[-1])
        shifted_codes = self._left_aligned[symbols] >> (starts & 31).view(np.uint64)
        # Codes are shorter than 32 bits, so only the last word can lack the start of a code.
        sums = np.add.reduceat(shifted_codes, group_bounds(starts >> 5)[:-1])
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> 32
        words[1:] |= sums.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (total_bits + 7) // 8],
            starts[:: self._block_symbols],
        )

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode the first `count` symbols of the blocks at `checkpoints`, vectorised across blocks."""
        padded = payload + bytes(4)
        windows = np.ndarray(len(payload) + 1, ">u4", padded, strides=1).astype(
            np.int64
        )
        bit_offsets = np.array(checkpoints, np.int64)
        symbols = np.empty((min(self._block_symbols, count), len(bit_offsets)), "<u4")
        for output_row in symbols:
            window = windows.take(bit_offsets >> 3, mode="clip")
            table_index = (window >> (32 - self._bits - (bit_offsets & 7))) & (
                (1 << self._bits) - 1
            )
            output_row[:] = self._symbol_at[table_index]
            bit_offsets += self._length_at[table_index]
        return symbols.T.ravel()[:count]
