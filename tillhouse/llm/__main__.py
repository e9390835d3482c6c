"""Run a corpus query: `python -m tillhouse.llm <query> --data-dir <folder> --output <folder>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session
from tillhouse.sources.scratch import disposable_scratch

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Training-data queries."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data-dir", required=True, help="a folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with disposable_scratch(spark):
        QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
