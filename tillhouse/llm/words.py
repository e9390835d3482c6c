"""Split and encode words on executors. Most words repeat, so work is done per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

# Memory overhead of a dict entry and its two bytes objects, excluding their contents.
_CACHE_ENTRY_BYTES = 130


class Words(NamedTuple):
    """Dictionary-encoded words: text `n` is `distinct[numbers[offsets[n] : offsets[n + 1]]]`."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


def split_lowercase_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Lowercase texts and split them into runs of bytes that satisfy `is_word_byte`.

    The predicate must reject spaces.
    """
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
    )
    word_mask = is_word_byte(data)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    encoded = to_binary_array(
        data[word_mask], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


class WordwiseEncoder:
    """Encodes texts word by word, caching up to `memory_bytes` of encodings.

    Nearly all common words appear early in the input, so cache entries are never evicted.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], memory_bytes: int = 96 << 20
    ):
        self._encode, self._free = encode, memory_bytes
        self._known: dict[bytes, bytes] = {}

    def __call__(
        self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray
    ) -> pa.Array:
        """Return each text's concatenated word encodings. `cuts` is a byte mask of word starts."""
        is_word_start = np.append(cuts, True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encodings = self._codes(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        encoded_data, encoded_offsets = flatten_bytes(
            pa.array(encodings, pa.large_binary()).take(words.indices)
        )
        return to_binary_array(
            encoded_data, encoded_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def _codes(self, words: list[bytes]) -> list[bytes]:
        encodings = list(map(self._known.get, words))
        cache_misses = [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]
        for index, encoding in zip(
            cache_misses, self._encode([words[index] for index in cache_misses])
        ):
            encodings[index] = encoding
            if (
                entry_bytes := len(words[index]) + len(encoding) + _CACHE_ENTRY_BYTES
            ) <= self._free:
                self._known[words[index]] = encoding
                self._free -= entry_bytes
        return encodings
