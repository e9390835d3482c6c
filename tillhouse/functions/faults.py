"""Inject known faults into clean text to test and measure the cleaning logic."""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, upper, when

from tillhouse.functions.text import HTML_ENTITIES, garble

# Strings added by fault injection.
ENTITY_SUFFIX = " &amp; Co."
CORRUPTED_PREFIX = "Arom\ufffdtico "
PADDING = "   "


class Fault(IntEnum):
    """Fault classes. Two of the six are no-ops, so uniform sampling leaves 1/3 of rows clean."""

    GARBLED = 0
    ENTITIES = 1
    LOST_CHARACTER = 2
    SHOUTED = 3
    NONE = 4
    NONE_AGAIN = 5


def inject_fault(text: Column, fault_class: Column) -> Column:
    """Apply the `Fault` whose value is `fault_class`, preserving nulls."""
    escaped = text
    for entity, character in HTML_ENTITIES:
        escaped = replace(escaped, lit(character), lit(entity))
    padding = lit(PADDING)
    return (
        when(fault_class == Fault.GARBLED.value, garble(text))
        .when(fault_class == Fault.ENTITIES.value, concat(escaped, lit(ENTITY_SUFFIX)))
        .when(
            fault_class == Fault.LOST_CHARACTER.value,
            concat(lit(CORRUPTED_PREFIX), text),
        )
        .when(fault_class == Fault.SHOUTED.value, concat(padding, upper(text), padding))
        .otherwise(text)
    )
