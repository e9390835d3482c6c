"""Detect and repair text corrupted between the point-of-sale system and the lakehouse."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    decode,
    encode,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    try_validate_utf8,
    when,
)

from tillhouse.functions.rows import with_codegen_split

# Leading UTF-8 bytes of accented letters and typographic symbols, decoded as Windows-1252.
MOJIBAKE_MARKERS = ("Ã", "Â", "â€", "â‚")
# HTML entities decoded during cleaning, in this order.
HTML_ENTITIES = (("&amp;", "&"), ("&aacute;", "á"), ("&eacute;", "é"))
ENTITY_PATTERN = "&[a-zA-Z]+;"
REPLACEMENT_CHARACTER = "\ufffd"

# Values of the text_issue_type column.
LOST_CHARACTER = "caracter_reemplazo"
MOJIBAKE = "mojibake"
HTML_ENTITY = "entidad_html"
EXTRA_WHITESPACE = "espacios"
CLEAN = "limpio"

# Spark cannot encode to Windows-1252, but it differs from ISO-8859-1 only in having 27 printable
# characters in place of control characters. Swapping the two sets converts between the charsets.
CP1252_SPECIAL_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
CP1252_CONTROLS = CP1252_SPECIAL_CHARS.encode("cp1252").decode("latin-1")

CATEGORY_SEPARATOR = " > "

_NON_LATIN1 = r"[^\x00-\xFF]"
# This character class is slow in Java, so a lookbehind applies it only to non-Latin-1 characters.
_NON_CP1252 = rf"{_NON_LATIN1}(?<![{CP1252_SPECIAL_CHARS}])"
_IRREGULAR_SPACE = ("  ", "\t", "\n", "\v", "\f", "\r")


def has_mojibake(text: Column) -> Column:
    """Check whether the text looks like UTF-8 that was decoded as Windows-1252."""
    return _contains_any(text, MOJIBAKE_MARKERS)


def garble(text: Column) -> Column:
    """Decode the text's UTF-8 bytes as Windows-1252; undefined bytes become control characters."""
    return translate(
        decode(text.cast("binary"), "ISO-8859-1"), CP1252_CONTROLS, CP1252_SPECIAL_CHARS
    )


def repair_mojibake(text: Column) -> Column:
    """Repair one layer of mojibake.

    False positives, such as 'CHÂTEAU', do not re-encode to valid UTF-8 and are
    returned unchanged.
    """
    # translate costs several times as much as the rest, and most mojibake is Latin-1 only.
    latin1_text = when(~text.rlike(_NON_LATIN1), text).when(
        ~text.rlike(_NON_CP1252), translate(text, CP1252_SPECIAL_CHARS, CP1252_CONTROLS)
    )
    decoded = try_validate_utf8(encode(latin1_text, "ISO-8859-1").cast("string"))
    return coalesce(when(has_mojibake(text), decoded), text)


def repair_all_layers(text: Column) -> Column:
    """Repair all mojibake layers and return a struct of the `repaired` text and `layers` count.

    Each pass replaces sequences of two or more non-ASCII characters with one, so log2 of the
    length is enough iterations for any text.
    """

    def repair_layer(state: Column, _iteration: Column) -> Column:
        def update_state(repaired: Column) -> Column:
            changed = (repaired != state["repaired"]).cast("int")
            return struct(
                repaired.alias("repaired"), (state["layers"] + changed).alias("layers")
            )

        return transform(array(repair_mojibake(state["repaired"])), update_state)[0]

    initial_state = struct(text.alias("repaired"), lit(0).alias("layers"))
    iterations = sequence(lit(0), log2(length(text)).cast("int"))
    return when(
        has_mojibake(text), aggregate(iterations, initial_state, repair_layer)
    ).otherwise(initial_state)


def decode_entities(text: Column) -> Column:
    """Decode `HTML_ENTITIES` in order, one pass each, so '&amp;eacute;' becomes 'é'."""
    decoded = text
    for entity, character in HTML_ENTITIES:
        decoded = replace(decoded, lit(entity), lit(character))
    return when(text.contains("&"), decoded).otherwise(text)


def drop_replacement_characters(text: Column) -> Column:
    """Remove U+FFFD, which marks an unrecoverable character."""
    return replace(text, lit(REPLACEMENT_CHARACTER), lit(""))


def normalise_whitespace(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to one space and trim, preserving non-breaking spaces."""
    # Six substring searches cost a quarter as much as the regex, which few names need.
    trimmed = trim(text)
    collapsed = trim(regexp_replace(trimmed, r"\s+", " "))
    return when(_contains_any(trimmed, _IRREGULAR_SPACE), collapsed).otherwise(trimmed)


def with_clean_name(df: DataFrame, source: str, target: str) -> DataFrame:
    """Clean `source` into `target`: fix entities, mojibake, replacement characters and whitespace.

    Each step is a separate projection. The steps reference their input several times, so a single
    nested expression would have thousands of nodes to plan.
    """
    for step in _cleaning_steps(source, target):
        df = df.withColumn(target, step)
    return df


def issue_type(name: Column) -> Column:
    """Classify a raw name by its most severe issue, treating null as clean."""
    has_extra_spaces = name.startswith(" ") | name.endswith(" ") | name.contains("  ")
    return (
        when(name.contains(REPLACEMENT_CHARACTER), LOST_CHARACTER)
        .when(has_mojibake(name), MOJIBAKE)
        .when(_has_entity(name), HTML_ENTITY)
        .when(has_extra_spaces, EXTRA_WHITESPACE)
        .otherwise(CLEAN)
    )


def has_text_issue(name: Column, category: Column) -> Column:
    """Check whether a raw name has a text issue or its category contains mojibake.

    Unlike `issue_type`, this ignores a single leading or trailing space, and it returns null when
    no issue is found but either input is null.
    """
    return (
        name.contains(REPLACEMENT_CHARACTER)
        | name.contains("  ")
        | has_mojibake(name)
        | _has_entity(name)
        | has_mojibake(category)
    )


def top_category(path: Column) -> Column:
    """Return the first level of a category path such as 'Hogar > Velas', without trimming."""
    return substring_index(path, CATEGORY_SEPARATOR, 1)


@cache
def _cleaning_steps(source: str, target: str) -> tuple[Column, ...]:
    return (
        decode_entities(col(source)),
        with_codegen_split(drop_replacement_characters(repair_mojibake(col(target)))),
        with_codegen_split(normalise_whitespace(col(target))),
    )


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(substring) for substring in substrings))


def _has_entity(text: Column) -> Column:
    # The substring check short-circuits the regex for most rows.
    return text.contains(";") & text.rlike(ENTITY_PATTERN)
