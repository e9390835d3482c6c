import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted
from tillhouse.llm.huffman import HuffmanCode, code_lengths
from tillhouse.llm.queries import WORD_TOKENIZER, token_file_round_trip
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenising import DocumentTokenizer, resolve_tokenizer_path
from tillhouse.sources.folders import Folder


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer.load(resolve_tokenizer_path(WORD_TOKENIZER), end_id=2)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    wordwise_tokenizer = DocumentTokenizer.load(
        resolve_tokenizer_path(request.param), end_id=2, wordwise=True
    )
    return wordwise_tokenizer.start(), Tokenizer.from_str(wordwise_tokenizer.definition)


def encode_with_reference(
    reference: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.integers(3, 4))
@settings(max_examples=40)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    assert (
        lengths.max() <= max_bits
        and (0.5**lengths).sum() <= 1
        and lengths @ counts == min_cost
    )


def test_codes_are_canonical():
    payload, checkpoints = HuffmanCode(np.uint8([2, 1, 0, 3, 3]), 2).encode(
        np.array([0, 1, 3, 4])
    )
    assert payload == bytes([0b10_0_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@given(st.lists(st.integers(0, 39), min_size=1, max_size=300), st.integers(1, 20))
def test_blocks_decode_independently(symbols, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits=12), block_size)
    payload, checkpoints = code.encode(np.array(symbols))
    assert code.decode(payload, checkpoints, len(symbols)).tolist() == symbols
    last_block = symbols[(len(checkpoints) - 1) * block_size :]
    assert (
        code.decode(payload, checkpoints[-1:], len(last_block)).tolist() == last_block
    )


@given(st.lists(st.text() | st.text("  \n\t  ́'s.,!1aAΣİ日<|>"), max_size=10))
@example([random_text(200), " plain words and Others"])
@example(["blank lines\n\n", "end a text"])
@settings(max_examples=300)
def test_wordwise_encoding_matches_reference_tokenizer(encoders, texts):
    encode, reference = encoders
    ids, offsets = encode(pa.array(texts, pa.string()))
    assert [
        tokens.tolist() for tokens in np.split(ids, offsets)[1:-1]
    ] == encode_with_reference(reference, texts)


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    table = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    encoded = encode_with_reference(
        Tokenizer.from_str(tokenizer.definition), table["text"]
    )
    sizes = list(map(len, encoded))
    checksums = (zlib.crc32(np.uint32(ids)) for ids in encoded)
    expected = list(
        zip(table["doc_id"], accumulate(sizes, initial=0), sizes, checksums)
    )
    assert collect_sorted(token_file_round_trip(spark, corpus_dir)) == expected


def test_edge_case_rows_range_reads_and_corruption_detection(spark, path, tokenizer):
    rows = [(None, "first"), (1, None), (2, random_text(120_000)), *2 * [(3, "twice")]]
    write_token_files(documents(spark, rows), path, tokenizer)
    stored = read_token_files(spark, path).orderBy("start").collect()
    expected = encode_with_reference(
        Tokenizer.from_str(tokenizer.definition), [text for _, text in rows]
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert collect_sorted(read_token_files(spark, path, range(2, 4)), "doc_id") == [
        (1,),
        (2,),
    ]

    # Write a deliberately corrupted copy by dropping the first byte of each payload.
    segments_df = spark.read.parquet(f"{path}/segments")
    corrupted_df = segments_df.withColumn(
        "payload", segments_df.payload.substr(2, 10**9)
    )
    corrupted_df.write.parquet(f"{path}-damaged/segments")
    manifest = Folder(spark, path).read_json("manifest.json")
    Folder(spark, f"{path}-damaged").write_json("manifest.json", manifest)
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, f"{path}-damaged").collect()


def test_handles_empty_input(spark, path, tokenizer):
    write_token_files(documents(spark, []), path, tokenizer)
    assert read_token_files(spark, path).isEmpty()
