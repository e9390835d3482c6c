"""Read and write a tokenised corpus as independently decodable, Huffman-coded blocks.

A token folder contains `manifest.json` and `segments/`. The manifest is written last and stores the
code length of each token id, which determines the canonical Huffman code. Segments are rows of
uncompressed Parquet, so that Spark commits them atomically on any file system. Each segment
contains whole documents:

    start        total number of tokens in all earlier segments
    doc_ids      document ids, in ascending order
    doc_tokens   token count of each document, including its end-of-document token
    checkpoints  bit offset in the payload of each block of `block_tokens` tokens
    payload      Huffman codes, most significant bit first
    checksum     CRC-32 of the token ids as little-endian 32-bit integers
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tillhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    to_binary_array,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    split_ranges_by_size,
    slices,
)
from tillhouse.llm.frames import to_valid_utf8, working_space
from tillhouse.llm.huffman import HuffmanCode, code_lengths
from tillhouse.llm.tokenising import DocumentTokenizer
from tillhouse.operators.joins import estimated_bytes
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import new_scratch_path

FORMAT = "huffman-token-blocks/1"

_DOCUMENT_FIELDS = (
    "start long, tokens long, doc_ids array<long>, doc_tokens array<long>"
)
_RAW_SEGMENT_SCHEMA = f"part int, {_DOCUMENT_FIELDS}, ids binary"
_COMPRESSED_SEGMENT_SCHEMA = (
    f"{_DOCUMENT_FIELDS}, checkpoints array<long>, payload binary, checksum long"
)

_SEGMENT_TOKENS = 1 << 18
# Large partitions let a task reuse its cached word encodings.
_PARTITION_BYTES = 128 << 20
# Rows are large, so the writer must check its buffer size after every row to limit memory use.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: DocumentTokenizer,
    max_code_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenise each `text` and write the ids to a new token folder, in ascending `doc_id` order.

    A single Huffman code is built from corpus-wide token counts; only those counts and one total
    per task are collected to the driver. A null or empty text produces only the end-of-document
    token. Rows with a null `doc_id` sort first, ties are broken by a hash of the text, and
    duplicate rows are all written.
    """
    spark = docs.sparkSession
    with working_space(spark):
        tokenise = partial(_tokenise, tokenizer=tokenizer)
        raw_segments = map_batches(
            _partition_and_sort(docs), tokenise, _RAW_SEGMENT_SCHEMA
        )
        raw_segments = _write_and_reload(
            raw_segments, new_scratch_path(spark, "token-ids"), "zstd"
        )

        counts = _count_token_ids(raw_segments, tokenizer.size, tokenizer.id_type)
        lengths = code_lengths(counts, max_code_bits)
        partition_totals = dict(
            sorted(raw_segments.groupBy("part").sum("tokens").collect())
        )
        partition_starts = dict(
            zip(partition_totals, accumulate(partition_totals.values(), initial=0))
        )

        code = HuffmanCode(lengths, block_tokens)
        compress = partial(
            _compress_segments,
            code=code,
            id_type=tokenizer.id_type,
            part_starts=partition_starts,
        )
        _write_and_reload(
            map_batches(raw_segments, compress, _COMPRESSED_SEGMENT_SCHEMA),
            f"{path}/segments",
            "none",
        )

    manifest = {
        "format": FORMAT,
        "tokens": int(counts.sum()),
        "end_id": tokenizer.end_id,
        "block_tokens": block_tokens,
        "code_lengths": lengths.tolist(),
    }
    Folder(spark, path).write_json("manifest.json", manifest)


def read_token_files(
    spark: SparkSession, path: str, token_range: range | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers).

    With `token_range`, only documents overlapping that range are returned, and only their segments
    are read. A segment checksum mismatch fails the job.
    """
    manifest = Folder(spark, path).read_json("manifest.json")
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} is in the unknown format {manifest['format']}")
    code = HuffmanCode(
        np.array(manifest["code_lengths"], np.uint8), manifest["block_tokens"]
    )

    def filter_to_range(df: DataFrame, length_column: str) -> DataFrame:
        if token_range is None:
            return df
        return df.filter(
            (df.start < token_range.stop)
            & (df.start + df[length_column] > token_range.start)
        )

    segments = filter_to_range(
        spark.read.schema(_COMPRESSED_SEGMENT_SCHEMA).parquet(f"{path}/segments"),
        "tokens",
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return filter_to_range(
        map_batches(segments, partial(_decompress_segments, code=code), schema),
        "n_tokens",
    )


def _partition_and_sort(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, estimated_bytes(docs) // _PARTITION_BYTES
    )
    sort_keys = ["doc_id", xxhash64("text")]
    df = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    df = df.repartitionByRange(
        min(num_partitions, get_shuffle_partitions(spark)), *sort_keys
    )
    return df.sortWithinPartitions(*sort_keys).withColumn("part", spark_partition_id())


def _write_and_reload(df: DataFrame, path: str, compression: str) -> DataFrame:
    df.write.options(**_PARQUET_OPTIONS).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count_token_ids(
    raw_segments: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition_tokens(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for segment in _iter_segments(batches):
            counts += np.bincount(
                np.frombuffer(segment["ids"], id_type), minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        raw_segments.select("ids"), count_partition_tokens, "id int, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _tokenise(batches: Batches, tokenizer: DocumentTokenizer) -> Iterator[Columns]:
    """Yield segments of uncompressed token ids, with `start` relative to their partition."""
    encode, start = tokenizer.start(), 0
    for batch in slices(batches, "text", 4 * SLICE_BYTES):
        ids, offsets = encode(batch["text"])
        doc_tokens = np.diff(offsets)
        for doc_start, doc_stop in split_ranges_by_size(doc_tokens, _SEGMENT_TOKENS):
            num_tokens = int(offsets[doc_stop] - offsets[doc_start])
            doc_columns = (
                batch["doc_id"][doc_start:doc_stop],
                doc_tokens[doc_start:doc_stop],
            )
            doc_fields = (
                to_list_array(values, [0, len(values)]) for values in doc_columns
            )
            id_bytes = ids[offsets[doc_start] : offsets[doc_stop]].tobytes()
            yield batch["part"][:1], [start], [num_tokens], *doc_fields, [id_bytes]
            start += num_tokens


def _compress_segments(
    batches: Batches, code: HuffmanCode, id_type: np.dtype, part_starts: dict[int, int]
) -> Iterator[Columns]:
    for segment in _iter_segments(batches):
        ids = np.frombuffer(segment["ids"], id_type)
        payload, checkpoints = code.encode(ids)
        start = part_starts[segment["part"]] + segment["start"]
        doc_fields = (segment[name] for name in ("tokens", "doc_ids", "doc_tokens"))
        row = (
            start,
            *doc_fields,
            checkpoints.tolist(),
            payload,
            zlib.crc32(ids.astype("<u4")),
        )
        yield [[value] for value in row]


def _decompress_segments(batches: Batches, code: HuffmanCode) -> Iterator[Columns]:
    for segment in _iter_segments(batches):
        ids = code.decode(segment["payload"], segment["checkpoints"], segment["tokens"])
        if zlib.crc32(ids) != segment["checksum"]:
            raise ValueError(f"the segment at id {segment['start']} is damaged")
        offsets = lengths_to_offsets(segment["doc_tokens"])
        starts = segment["start"] + offsets[:-1]
        yield segment["doc_ids"], starts, segment["doc_tokens"], to_binary_array(
            ids, offsets
        )


def _iter_segments(batches: Batches) -> Iterator[dict]:
    """Yield segments one row at a time, since each is hundreds of kilobytes."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
