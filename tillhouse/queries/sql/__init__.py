"""DuckDB SQL reference implementations for validating the queries on an independent engine.

There is a directory for each query module. Files ending in `_exact` compute the exact values that
an approximate query estimates, and `shared` holds reusable intermediate queries.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent


def find_sql_files(sql_dirs: Sequence[Path] = (SQL_DIR,)) -> dict[str, Path]:
    """Recursively map SQL file stems to their paths. Later directories take precedence."""
    return {file.stem: file for sql_dir in sql_dirs for file in sql_dir.rglob("*.sql")}


def statement(name: str, sql_dirs: Sequence[Path] = (SQL_DIR,)) -> str:
    """Build a single SQL statement over the input tables from `<name>.sql`.

    A file may select from other files by name; those become common table expressions.
    """
    files = find_sql_files(sql_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{ctes[cte_name]})" for cte_name in ctes)
        + f"\nFROM {name}"
    )
