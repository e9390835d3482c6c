"""Audit reports on text and number parsing, and on the issues that remain after cleaning.

Raw values repeat heavily, so they are counted first and each distinct value is evaluated once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tillhouse.functions import text
from tillhouse.functions.faults import Fault, inject_fault
from tillhouse.functions.text import REPLACEMENT_CHARACTER
from tillhouse.functions.totals import sum_if, sum_columns
from tillhouse.operators.joins import left_join
from tillhouse.sources.scratch import materialise


def distinct_values(df: DataFrame, **columns: str) -> DataFrame:
    """Count the `occurrences` of each combination of `columns`, given as `alias=source`."""
    renamed = (col(source).alias(name) for name, source in columns.items())
    return df.groupBy(*renamed).agg(count("*").alias("occurrences"))


def distinct_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the `occurrences` of each `column_name` and `raw_text` pair in one pass."""
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_text")
    return distinct_values(unpivoted, column_name="column_name", raw_text="raw_text")


def inject_text_faults(
    df: DataFrame, column: str, faults: Iterable[Fault] = Fault
) -> DataFrame:
    """Repeat each row per `fault_class`, adding the corrupted `column` as `faulty_name`."""
    exploded = df.withColumn(
        "fault_class", explode(lit([fault.value for fault in faults]))
    )
    return exploded.withColumn(
        "faulty_name", inject_fault(col(column), col("fault_class"))
    )


def evaluate_cleaning(
    df: DataFrame, faulty_column: str, original_column: str
) -> DataFrame:
    """Add the faulty text's issue type, its cleaned length, and whether it was `restored`.

    Cleaning always normalises whitespace, so the original is normalised before the comparison.
    """
    cleaned = col("_cleaned")
    results = {
        "text_issue_type": text.issue_type(col(faulty_column)),
        "cleaned_length": length(cleaned),
        "restored": cleaned == text.normalise_whitespace(col(original_column)),
    }
    return (
        text.with_clean_name(df, faulty_column, "_cleaned")
        .withColumns(results)
        .drop("_cleaned")
    )


def residual_text_issues(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count lines and product title matches by item name issue before and after cleaning."""
    items = products.select("item").distinct().withColumn("listed", lit(True))
    titles = products.select("item", col("title").alias("item_name")).distinct()
    names = lines.groupBy("item", "item_name", "text_issue_type").agg(
        count("*").alias("lines")
    )
    names = left_join(materialise(names, "item-names"), {"item": items}, "many_to_one")
    names = names.join(
        titles.withColumn("titled", lit(True)), ["item", "item_name"], "left"
    )
    return names.groupBy(
        col("text_issue_type").alias("issue_before"),
        text.issue_type(col("item_name")).alias("issue_after"),
    ).agg(
        *sum_columns("lines"),
        sum_if(col("listed"), "lines").alias("with_product"),
        sum_if(col("titled"), "lines").alias("same_as_title"),
    )


def restore_lost_characters(df: DataFrame, column: str) -> DataFrame:
    """Suggest the most frequent matching intact word for each word that contains U+FFFD.

    To avoid pairwise comparisons, each intact word is masked with the corruption patterns observed
    for words of the same `shape`, and the results are equi-joined to the damaged words.
    """
    name = col("name")
    word = col("word")
    occurrences = col("occurrences")
    is_damaged = word.contains(REPLACEMENT_CHARACTER)
    is_trusted = ~name.contains(REPLACEMENT_CHARACTER) & ~text.has_mojibake(name)
    words = (
        distinct_values(df, name=column)
        .select(
            explode(split(name, r"\s+")).alias("word"), is_trusted.alias("trusted"), "*"
        )
        # Only non-ASCII characters get replaced, so ASCII-only words cannot be candidates.
        .filter(is_damaged | (col("trusted") & (octet_length(word) > length(word))))
        .groupBy("word")
        .agg(*sum_columns("occurrences"))
        .withColumn(
            "shape", regexp_replace(word, r"[^\x00-\x7F]", REPLACEMENT_CHARACTER)
        )
    )
    words = materialise(words, "words")
    damaged_words = words.filter(is_damaged)

    mask = regexp_replace(word, f"[^{REPLACEMENT_CHARACTER}]", ".").alias("gaps")
    masks_by_shape = damaged_words.select("shape", mask).distinct()
    suggestions = (
        left_join(words.filter(~is_damaged), {"shape": masks_by_shape}, "many_to_many")
        .filter(isnotnull("gaps"))
        .groupBy(_mask_characters(word, col("gaps")).alias("damaged_word"))
        .agg(
            count("*").alias("candidates"),
            F.min(struct(-occurrences, word))["word"].alias("suggestion"),
        )
    )
    report = damaged_words.select(word.alias("damaged_word"), occurrences)
    report = report.join(suggestions, "damaged_word", "left")
    return report.withColumn("candidates", zeroifnull("candidates"))


def _mask_characters(word: Column, mask: Column) -> Column:
    def apply_mask(char: Column, mask_char: Column) -> Column:
        return when(mask_char == REPLACEMENT_CHARACTER, mask_char).otherwise(char)

    return array_join(zip_with(split(word, ""), split(mask, ""), apply_mask), "")
