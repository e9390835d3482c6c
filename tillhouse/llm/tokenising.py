"""Encode text as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from tillhouse.llm.words import WordwiseEncoder

# The overhead of a tokenizer call is as high as encoding one word, so words are concatenated.
_WORDS_PER_CALL = 32


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer that appends `end_id` to each document and adds no other special tokens.

    Set `wordwise` if the tokenizer encodes a word and its leading space independently of context
    and ends words at punctuation, as the GPT-2 and CLIP split patterns do. Each distinct word is
    then encoded once, which produces the same ids several times faster.
    """

    definition: str
    size: int
    end_id: int
    wordwise: bool

    @classmethod
    def load(
        cls, path: str | Path, end_id: int, wordwise: bool = False
    ) -> DocumentTokenizer:
        """Load the tokenizer file on the driver. Tasks receive its contents, not its path."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, max_id + 1, end_id, wordwise)

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)

    def start(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Build a per-task function that encodes texts as flat token ids and per-text offsets."""
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Without special tokens, a post-processor only trims offsets, and we need them untrimmed.
        tokenizer.post_processor = None
        encoder = WordwiseEncoder(partial(self._encode_words, tokenizer))
        end_token, separator = pa.array(
            [self.id_type.type(self.end_id).tobytes(), b""], pa.large_binary()
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = flatten_bytes(texts)
            encoded = encoder(data, offsets, self._cuts(data, offsets))
            ids, offsets = flatten_bytes(
                pc.binary_join_element_wise(encoded, end_token, separator)
            )
            return ids.view(self.id_type), offsets // self.id_type.itemsize

        return encode

    def _encode_words(self, tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
        data, offsets = flatten_bytes(pa.array(words, pa.large_binary()))
        char_offsets = lengths_to_offsets(data >> 6 != 0b10)[offsets]
        is_chunk_start = np.append(~self._cuts(data, offsets)[offsets[:-1]], True)
        is_chunk_start[::_WORDS_PER_CALL] = True

        ids, token_starts = [], []
        chunks = (
            to_binary_array(data, offsets[is_chunk_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        for text, chunk_offset in zip(chunks, char_offsets[is_chunk_start].tolist()):
            encoding = tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [chunk_offset + start for start, _ in encoding.offsets]
        encoded_words = to_binary_array(
            np.array(ids, self.id_type), np.searchsorted(token_starts, char_offsets)
        )
        return encoded_words.to_numpy(zero_copy_only=False).tolist()

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a word.

        A word starts at a space or newline before a visible character, or at punctuation after a
        letter.
        """
        if not self.wordwise:
            return np.zeros(len(data), bool)

        def byte_mask(values: bytes) -> np.ndarray:
            lookup = bytes(byte in values for byte in range(256))
            return np.frombuffer(data.tobytes().translate(lookup), bool)

        # In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
        is_visible = np.append(
            ~byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"), False
        )
        is_visible[offsets] = False
        is_word_start = byte_mask(b" \n") & is_visible[1:]
        is_word_start[1:] |= (
            byte_mask(ascii_letters.encode())[:-1] & byte_mask(b".,;:!?")[1:]
        )
        return is_word_start
