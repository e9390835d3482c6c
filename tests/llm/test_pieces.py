import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, random_text
from tests.support import create_df, explain_plan, collect_sorted
from tillhouse.llm.piece_lattice import suffix_array
from tillhouse.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tillhouse.llm.queries import PIECE_MODEL, piece_ids
from tillhouse.llm.tokenising import resolve_tokenizer_path

UNIGRAM, BYTE_PAIR = 1, 2


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model.read_bytes())


def build_fake_model(model_type: int, scores: dict[str, float]) -> bytes:
    """Build a protobuf-serialised SentencePiece model with `<unk>` and the pieces in `scores`."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    for token, score in scores.items():
        pieces.append(
            encode_field(1, token.encode()) + b"\x15" + struct.pack("<f", score)
        )
    return b"".join(encode_field(1, piece) for piece in pieces) + encode_field(
        2, bytes([0x18, model_type])
    )


@given(st.text("\0ab", min_size=1, max_size=80).map(str.encode))
def test_suffix_array_is_sorted(text):
    prefixes = [
        text[start : start + 32].ljust(32, b"\0") for start in suffix_array(text, 32)
    ]
    assert prefixes == sorted(prefixes)


@given(st.lists(st.text() | st.text(" ▁\n\0aeint=-é日😀"), max_size=20))
@settings(max_examples=60)
def test_codec_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("kind", [UNIGRAM, BYTE_PAIR])
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=5), st.integers(-12, -1), max_size=40
    ),
    st.lists(st.text("aabb ?", max_size=40), max_size=20),
)
def test_encoding_matches_sentencepiece_for_arbitrary_scores_and_ties(
    kind, scores, texts
):
    model = build_fake_model(kind, scores | dict.fromkeys("ab▁", -5))
    expected = [
        SentencePieceProcessor(model_proto=model).encode(text) for text in texts
    ]
    assert (
        PieceCodec(model).encode(pa.array(texts, pa.string())).to_pylist() == expected
    )


def test_query_matches_sentencepiece_without_shuffle(spark, corpus_dir, library):
    rows = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    encoded_df = piece_ids(spark, corpus_dir)
    expected = [
        (row["doc_id"], library.encode(row["text"] or ""), True) for row in rows
    ]
    assert collect_sorted(encoded_df) == expected
    assert "Exchange" not in explain_plan(encoded_df)


def test_long_texts_and_duplicate_rows_round_trip(spark, model):
    rows = [
        *2 * [(None, "twice")],
        (1, "a" * 300_000),
        (2, random_text(100_000)),
        (3, ""),
    ]
    assert (
        collect_sorted(
            decode_pieces(encode_pieces(documents(spark, rows), model), model)
        )
        == rows
    )


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [1, *library.encode("Hi"), 2],
        [None, -1, 10**9],
        [invalid_byte_id],
    ]
    decoded_df = decode_pieces(
        create_df(spark, "doc_id int, ids array<int>", enumerate(id_lists)), model
    )
    assert collect_sorted(decoded_df) == [(0, ""), (1, "Hi"), (2, 3 * " ⁇ "), (3, "�")]


def test_handles_empty_input(spark, model):
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).isEmpty()
