"""Brute-force DuckDB SQL reference implementations for validating the corpus queries.

A file named after a query computes its full result; the other files compute partial results.
"""

from __future__ import annotations

from pathlib import Path


def statement(name: str) -> str:
    """Return the contents of `<name>.sql`."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
