"""Deterministic random values derived from a seed and a row number.

Unlike rand(), the results are unaffected by partitioning or by task retries after an executor
is lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, pmod, when, xxhash64


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generate random values keyed by the `row` column; different salts give independent values."""

    seed: int | str
    row: Column

    def below(self, salt: str, bound: int) -> Column:
        """Return a uniformly distributed integer in [0, `bound`)."""
        return pmod(xxhash64(lit(f"{self.seed}/{salt}"), self.row), lit(bound))

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return self.below(salt, 2**53) / float(2**53)

    def choice(self, salt: str, values: Sequence) -> Column:
        """Sample one element of `values`, with equal probability for each index."""
        return get(lit(list(values)), self.below(salt, len(values)).cast("int"))

    def weighted(self, salt: str, weights: Mapping[str, int]) -> Column:
        """Sample one key with probability proportional to its integer weight."""
        sample = self.below(salt, sum(weights.values()))
        bounds = accumulate(weights.values())
        return coalesce(
            *(when(sample < bound, key) for key, bound in zip(weights, bounds))
        )
