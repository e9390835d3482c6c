"""Encode and decode texts with a SentencePiece model, using suffix-array matching."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    SLICE_BYTES,
    Columns,
    to_binary_array,
    flatten_bytes,
    list_offsets,
    to_list_array,
    map_rows,
    lengths_to_offsets,
    lazy_per_task,
    split_ranges_by_size,
)
from tillhouse.llm.frames import with_carried_columns, to_valid_utf8
from tillhouse.llm.piece_lattice import (
    SEPARATOR,
    Edges,
    PieceFinder,
    likeliest_path,
    merged_path,
)
from tillhouse.llm.piece_merges import build_pair_validator
from tillhouse.llm.words import WordwiseEncoder

# Bytes of text per suffix array. The lattice uses about 250 bytes of memory per input byte.
_LATTICE_BYTES = 1 << 18
_CACHE_BYTES = 48 << 20


def encode_pieces(
    docs: DataFrame, model_path: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each `text` as `ids`, with a `round_trip` flag for whether they decode back exactly.

    The ids match the SentencePiece library's for BPE and unigram models without user-defined
    symbols. The library itself is only used to load the model and normalise text. The model file
    is read on the driver. No shuffle is required.

    Null and empty texts produce no ids, and duplicate rows are preserved. The round trip fails
    where the model is lossy, such as on a literal `▁`, which it uses to mark a space.
    """
    get_codec = lazy_per_task(partial(PieceCodec, Path(model_path).read_bytes()))

    def encode(batch: pa.RecordBatch) -> Columns:
        ids = get_codec().encode(batch["text"])
        return ids, pc.equal(get_codec().decode(ids), batch["text"])

    df = with_carried_columns(docs, keep, text=to_valid_utf8())
    return map_rows(
        df, encode, "ids array<int>, round_trip boolean", slice_bytes=2 * SLICE_BYTES
    )


def decode_pieces(
    encoded_df: DataFrame, model_path: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each list of `ids` into `text`.

    A null list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    are treated as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = lazy_per_task(partial(PieceCodec, Path(model_path).read_bytes()))
    df = with_carried_columns(encoded_df, keep, ids=col("ids").cast("array<long>"))
    return map_rows(
        df, lambda batch: [get_codec().decode(batch["ids"])], "text string", "ids"
    )


class PieceCodec:
    """Encodes and decodes whole Arrow arrays using a SentencePiece model's vocabulary."""

    def __init__(self, model_proto: bytes):
        self._model = sp = SentencePieceProcessor(model_proto=model_proto)
        self._unknown = sp.unk_id()
        ids = list(range(len(sp)))
        pieces = sp.id_to_piece(ids)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        vocab = {
            n: pieces[n] for n in ids if not any(check(n) for check in special_checks)
        }
        raw_bytes = {n: bytes.fromhex(pieces[n][3:5]) for n in ids if sp.is_byte(n)}
        self._byte_ids = np.array(sorted(raw_bytes, key=raw_bytes.get), np.int32)

        self._finder = PieceFinder({piece.encode(): n for n, piece in vocab.items()})
        self._choose_path = self._path_rule(vocab)
        # Text can be split safely between two characters if no piece contains that byte pair.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in vocab.values() for pair in pairwise(piece.encode())
        }:
            self._separable[pair] = False

        standalone = [sp.decode([n]).encode() for n in ids]
        mid_text = {
            n: piece.replace("▁", " ").encode() for n, piece in vocab.items()
        } | raw_bytes
        # Surface forms of all pieces: first mid-text, then start-of-text (no leading space).
        surfaces = [
            table.get(n, standalone[n]) for table in (mid_text, raw_bytes) for n in ids
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array(sp.is_control(ids))
        self._by_words = WordwiseEncoder(self._encode_words, _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids. `texts` must not contain nulls."""
        normalised = [
            self._model.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalised, pa.large_binary()))
        split_mask = self._separable[np.roll(data, 1), data]
        packed, offsets = flatten_bytes(self._by_words(data, offsets, split_mask))
        ids, offsets = packed.view(np.int32), offsets // 4
        if not len(self._byte_ids):
            # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
            keep_mask = np.append(
                (ids != self._unknown) | (np.roll(ids, 1) != self._unknown), True
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return to_list_array(ids, offsets)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of ids into a string."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(encoded)
        ids = np.where((ids >= 0) & (ids < len(self._model)), ids, self._unknown)
        non_control_idx = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += len(self._model)
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _path_rule(self, vocab: dict[int, str]) -> Callable[[Edges, int], np.ndarray]:
        scores = self._model.get_score(list(range(len(self._model))))
        try:
            # The library does not expose the model type, but only unigram supports n-best encoding.
            self._model.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return partial(merged_path, may_follow=build_pair_validator(vocab, scores))
        scores[self._unknown] = min(scores[n] for n in vocab) - 10
        return partial(likeliest_path, scores=scores)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        sizes = np.array([len(word) + 1 for word in words], np.int64)
        encoded = []
        for start, stop in split_ranges_by_size(sizes, _LATTICE_BYTES):
            path = self._path(SEPARATOR.join(words[start:stop]) + SEPARATOR)
            offsets = lengths_to_offsets(path >= 0)[
                lengths_to_offsets(sizes[start:stop])
            ]
            encoded += (
                to_binary_array(path[path >= 0], offsets)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
        return encoded

    def _path(self, text: bytes) -> np.ndarray:
        """Return the id of the piece starting at each byte, or -1 if none does."""
        data = np.frombuffer(text, np.uint8)
        matches = self._finder.edges(text)
        is_char_start = data >> 6 != 0b10
        bounds = np.append(np.flatnonzero(is_char_start), len(data))
        char_idx = np.cumsum(is_char_start) - 1
        first_char = char_idx[matches.start]
        is_unk = np.ones(len(bounds) - 1, bool)
        is_unk[first_char[matches.stop == bounds[first_char + 1]]] = False

        unk_edges = (
            bounds[:-1][is_unk],
            bounds[1:][is_unk],
            np.full(is_unk.sum(), self._unknown),
        )
        path = self._choose_path(
            Edges(*map(np.concatenate, zip(matches, unk_edges))), len(data)
        )
        if len(self._byte_ids):
            needs_byte_fallback = (path[bounds[:-1]] == self._unknown)[char_idx]
            path[needs_byte_fallback] = self._byte_ids[data[needs_byte_fallback]]
        path[data == SEPARATOR[0]] = -1
        return path
