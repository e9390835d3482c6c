"""Row-level data quality rules that either drop failing rows or only count them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if, expr, inline, lit

from tillhouse.sources.tables import VERSION, AppendTable

_COUNTS_SCHEMA = (
    "rules array<struct<rule string, action string, passed bigint, failed bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. A null result counts as a failure."""

    name: str
    condition: str
    action: Literal["drop", "warn"]

    def broken(self) -> Column:
        return ~expr(self.condition).eqNullSafe(True)


def survives(rules: Sequence[Rule]) -> Column:
    """Return a non-null predicate that is true for rows that pass every drop rule."""
    return reduce(
        and_, (~rule.broken() for rule in rules if rule.action == "drop"), lit(True)
    )


def append_with_expectations(
    table: AppendTable, df: DataFrame, rules: Sequence[Rule], version: int | None = None
) -> None:
    """Append rows that pass the drop rules, recording per-rule pass/fail counts in the same commit.

    The write tasks collect the counts before any row is dropped, so no extra scan is needed.
    """
    observation = Observation()
    failure_counts = (count_if(rule.broken()).alias(rule.name) for rule in rules)
    observed_df = df.observe(observation, count("*").alias("_rows"), *failure_counts)

    def build_commit_metadata() -> dict:
        counts = observation.get
        return {
            "rules": [
                {
                    "rule": rule.name,
                    "action": rule.action,
                    "passed": counts["_rows"] - counts[rule.name],
                    "failed": counts[rule.name],
                }
                for rule in rules
            ]
        }

    table.append(observed_df.filter(survives(rules)), version, build_commit_metadata)


def rule_counts(table: AppendTable) -> DataFrame:
    """Return the counts recorded by `append_with_expectations`, one row per commit and rule."""
    return table.notes(_COUNTS_SCHEMA).select(VERSION, inline("rules"))
