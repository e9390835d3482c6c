import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import create_df, explain_plan, collect_sorted
from tillhouse.monitoring import counts


def test_counts_values_in_chunks_without_expanding_rows(spark, monkeypatch, setting):
    monkeypatch.setattr(counts, "_BYTES_AT_ONCE", 200)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    # Synthetic values; the last one is deliberately invalid UTF-8.
    texts = [None, b"", b"red", b"\xff"]
    records = [
        (n % 3, 7, -1 if n % 5 == 0 else 1, texts[n % 4], n % 2) for n in range(60)
    ]
    df = create_df(
        spark, "cell_id long, day int, n int, colour binary, amount int", records
    )
    df = df.withColumn("colour", col("colour").cast("string"))
    columns = ["colour", "amount"]

    def collect_totals(values_df) -> list[tuple]:
        return collect_sorted(
            values_df.groupBy("cell_id", "day", "column_name", F.hex("value")).sum("n")
        )

    counts_df = counts.count_values_by_cell(df, columns)
    assert collect_totals(counts_df) == collect_totals(
        counts.unpivot_columns(df, ["cell_id", "day", "n"], columns)
    )
    assert "Expand" not in explain_plan(counts_df)


def test_wide_row_is_shuffled_as_one_string_and_unpacked(spark):
    columns = list("abcdef")
    rows = [
        ("ab", "", None, "ñ", "c", ""),
        ("a", "b", "", None, "ñc", None),
        (None,) * 6,
    ]
    schema = ", ".join(
        ["cell_id long, day int, n int", *(f"{name} string" for name in columns)]
    )
    df = create_df(
        spark, schema, [(cell_id, 7, 1, *row) for cell_id, row in enumerate(rows)]
    )

    counts_df = counts.count_values_by_cell(df, columns)
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", explain_plan(counts_df)) == ["5"]
    assert collect_sorted(counts_df, "cell_id", "column_name", "value") == [
        (cell_id, *pair)
        for cell_id, row in enumerate(rows)
        for pair in zip(columns, row)
    ]
    null_counts_df = counts.count_values_by_cell(df.filter("cell_id = 2"), ["a"])
    assert collect_sorted(null_counts_df, "value", "n") == [(None, 1)]
