"""Queries that show how each raw value is cleaned and parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, inline, lit, when

from tillhouse.functions import parsing, text
from tillhouse.functions.parsing import AMOUNT_TYPE, PRICE_TYPE
from tillhouse.operators.joins import union_all
from tillhouse.plans import text_audits
from tillhouse.plans.text_audits import distinct_texts, distinct_values
from tillhouse.queries.common import clean_lines, clean_products
from tillhouse.sources.inputs import read_input

_REPAIRED_COLUMNS = {
    "raw_customers": ("first_name", "last_name", "city", "state"),
    "raw_products": ("title", "category", "c_size", "c_color", "c_fit", "c_style"),
}
_NUMBER_TYPES = {
    "raw_orders": {
        "quantity": "int",
        "price": PRICE_TYPE,
        "f_order_amount": AMOUNT_TYPE,
        "f_order_discount": AMOUNT_TYPE,
    },
    "raw_customers": {"member_points": "int"},
    "raw_products": {"price": PRICE_TYPE, "msrp": PRICE_TYPE},
}


def mojibake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and repair mojibake in each distinct customer and product text value.

    Mojibake here is UTF-8 that was decoded as Windows-1252. Text that does not round-trip to valid
    UTF-8 is left unchanged.
    """
    texts = union_all(
        distinct_texts(read_input(spark, data_dir, table), columns)
        for table, columns in _REPAIRED_COLUMNS.items()
    )
    raw_text = col("raw_text")
    repair_columns = {
        "detected": text.has_mojibake(raw_text),
        "repaired": text.repair_mojibake(raw_text),
    }
    return texts.filter(raw_text.isNotNull()).withColumns(repair_columns)


def mojibake_repair_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each item name until it stops changing, to undo multiple layers of mojibake.

    `layers` counts the passes that changed the name. The silver tables apply only one pass.
    """
    name = col("raw_name")
    names = _read_distinct_item_names(spark, data_dir).filter(name.isNotNull())
    repaired_names = names.select("*", inline(array(text.repair_all_layers(name))))
    return repaired_names.withColumn(
        "still_garbled", text.has_mojibake(col("repaired"))
    )


def item_name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw item name with its fully cleaned value.

    Cleaning decodes HTML entities, repairs mojibake, removes U+FFFD and normalises whitespace.
    """
    return text.with_clean_name(
        _read_distinct_item_names(spark, data_dir), "raw_name", "item_name"
    )


def text_issue_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue type and issue flag for each distinct raw item name and category pair.

    The two can disagree: the flag ignores a single leading or trailing space, but also checks the
    category.
    """
    raw = read_input(spark, data_dir, "raw_orders")
    name = col("raw_name")
    category = col("raw_category")
    return distinct_values(
        raw, raw_name="s_item_name", raw_category="s_item_category"
    ).withColumns(
        {
            "text_issue_type": text.issue_type(name),
            "had_text_issue": text.has_text_issue(name, category),
        }
    )


def safe_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct string in the raw numeric columns with its parsed value.

    Values with currency symbols or thousands separators, or that overflow their type, parse to
    null. Decimals are rounded half away from zero.
    """
    raw_text = col("raw_text")

    def parse_numeric_columns(table: str, column_types: dict[str, str]) -> DataFrame:
        parse_exprs = (
            when(
                col("column_name") == name,
                (
                    parsing.safe_int(raw_text)
                    if dtype == "int"
                    else parsing.safe_decimal(raw_text, dtype)
                ),
            ).cast(AMOUNT_TYPE)
            for name, dtype in column_types.items()
        )
        return distinct_texts(
            read_input(spark, data_dir, table), list(column_types)
        ).select(
            concat(lit(f"{table}."), "column_name").alias("source_column"),
            raw_text,
            "occurrences",
            coalesce(*parse_exprs).alias("parsed"),
        )

    return union_all(
        parse_numeric_columns(table, column_types)
        for table, column_types in _NUMBER_TYPES.items()
    )


def order_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw order time with its parsed timestamp.

    Only the exact format 'Jan 5 2026  2:07PM' is accepted (case-insensitive); others parse to null.
    """
    times = distinct_values(
        read_input(spark, data_dir, "raw_orders"), raw_text="order_time"
    )
    return times.withColumn("order_ts", parsing.till_time(col("raw_text")))


def parse_registration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw customer registration date with its parsed value.

    ISO dates of any precision are accepted, and offsets are converted to UTC; other values parse
    to null.
    """
    customers = read_input(spark, data_dir, "raw_customers")
    dates = distinct_values(customers, raw_text="registration_date")
    return dates.withColumn("parsed", parsing.iso_time(col("raw_text")))


def text_fault_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject each of the generator's six text faults into every product title.

    The original titles provide ground truth for testing and evaluating text cleaning.
    """
    titles = read_input(spark, data_dir, "raw_products").select("item", "title")
    return text_audits.inject_text_faults(titles, "title")


def count_residual_text_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the issues remaining in cleaned item names, and the names that match the catalogue.

    Returns one row per pair of issue types before and after cleaning. Any type other than 'limpio'
    after cleaning indicates a case that the cleaning steps miss.
    """
    lines = clean_lines(spark, data_dir)
    products = clean_products(spark, data_dir)
    return text_audits.residual_text_issues(lines, products)


def suggest_spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling for each word in item names that has lost a character.

    The suggestion is the most frequent matching intact word; `candidates` indicates how ambiguous
    the match is.
    """
    raw = read_input(spark, data_dir, "raw_orders")
    return text_audits.restore_lost_characters(raw, "s_item_name")


def _read_distinct_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(
        read_input(spark, data_dir, "raw_orders"), raw_name="s_item_name"
    )
