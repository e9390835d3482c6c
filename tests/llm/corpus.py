"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names of the operators' internal and output columns.
CONFLICTING_COLUMNS = """
    carried row key words lines host size offset score kept labels label ids spans remaining digest
    n_words class_id part document id vector paths
    """.split()


def random_text(words: int, seed: object = 0) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental repeats."""
    rng = random.Random(str(seed))
    letters = (rng.choices("bdgklnpéaeiou", k=rng.randint(3, 8)) for _ in range(words))
    return " ".join(map("".join, letters))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text[, source]) rows, plus conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
