"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.queries import PIECE_MODEL, training_mix
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.tokenising import resolve_tokenizer_path
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialise

# Minimum passage length: over 50 words, or 250 bytes (50 four-letter words plus spaces).
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, fail a quality rule or have a low-quality source."""
    evaluated_df = evaluate_quality(
        _carry_all_columns(docs, "source"), keep=["document"]
    )
    return evaluated_df.filter("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and drop documents left with no words.

    Documents without a repeated passage, including null and empty ones, pass through unchanged.
    """
    packed_df = _carry_all_columns(docs, "doc_id")
    deduped_df = remove_repeats(
        packed_df, PASSAGE_BYTES, keep=["document"], min_words=PASSAGE_WORDS
    )
    is_unchanged = size("spans") == 0
    remaining_text = col("remaining").cast("string")
    document = col("document")
    updated_document = document.withField("text", remaining_text).withField(
        "n_chars", _length(remaining_text)
    )
    filtered_df = deduped_df.filter(is_unchanged | remaining_text.rlike(r"\S"))
    row = when(is_unchanged, document).otherwise(updated_document)
    return filtered_df.select(row.alias("row")).select("row.*")


def mix_sources_by_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample sources by weight and return one row per excerpt, so ids may repeat or be absent.

    Documents with no words are never sampled. A null source is treated as a separate source.
    """
    mixed_df = training_mix(docs).documents(keep=docs.columns)
    return mixed_df.withColumn("n_chars", _length(col("text"))).to(
        docs.schema.toNullable()
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with a round-trip flag. Null text yields no ids."""
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), keep=["doc_id", "source"]
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources_by_weight),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising the output of each stage."""
    docs = read_input(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def _carry_all_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs and pack the row in a struct so outputs cannot overwrite it."""
    return docs.select(struct("*").alias("document"), "text", *input_cols)


def _length(text: Column) -> Column:
    return length(text).cast("long")
