"""Queries that run the corpus operators on a data directory. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tillhouse.llm.extraction import extract_articles
from tillhouse.llm.jaccard_join import similarity_classes
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import Mix, mix_sources
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenising import DocumentTokenizer, resolve_tokenizer_path
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, data_dir)
    model = train_toxicity(
        docs, read_input(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.7).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the license mentions in each document and label its mentions and notices."""
    starts = col("phrase_starts")
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(starts).cast("long").alias("n_base"),
        array_min(starts).alias("first_word"),
        array_max(starts).alias("last_word"),
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the rules."""
    base_failed = arrays_overlap("broken_rules", lit(["too_short", "repeated_words"]))
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity >= 0.8 on 5-word shingles."""
    return similarity_classes(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per document, the removal of all duplicate substrings of at least 400 bytes.

    Passages of more than 50 words are often shorter than 400 bytes. Columns with the
    `_with_passages` suffix report the result of also removing those duplicate passages.
    """

    def summarise_removal(
        spans_col: str, remaining_col: str, suffix: str = ""
    ) -> list[Column]:
        return [
            (col("n_bytes") - length(remaining_col)).alias(f"n_removed{suffix}"),
            size(spans_col).cast("long").alias(f"n_spans{suffix}"),
            sha2(remaining_col, 256).alias(f"kept_sha256{suffix}"),
        ]

    docs = _read_documents(spark, data_dir)
    deduped_df = remove_repeats(
        docs, min_bytes=400, whole_characters=False, min_words=51, both_cuts=True
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        *summarise_removal("byte_spans", "byte_remaining"),
        *summarise_removal("spans", "remaining", "_with_passages"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarise each document."""
    tokenizer = DocumentTokenizer.load(
        resolve_tokenizer_path(WORD_TOKENIZER), end_id=2, wordwise=True
    )
    path = new_scratch_path(spark, "token-files")
    write_token_files(read_input(spark, data_dir, "documents"), path, tokenizer)
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours (cosine) of each embedding whose id is divisible by 50."""
    vectors = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), count=5)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_pieces(
        _read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_input(spark, data_dir, "pages", spread=True))
    return articles.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in the training mix."""
    return training_mix(_read_documents(spark, data_dir)).usage()


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 5, 2 and 1."""
    weights = lit([5, 2, 1])[col("source_no") % 3]
    return mix_sources(docs, weights, volume=1.5, max_epochs=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents", spread=True)
