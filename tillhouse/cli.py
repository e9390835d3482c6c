"""CLI: run `python -m tillhouse <command>`, or pass `tillhouse/__main__.py` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.bronze import BatchSizes
from tillhouse.jobs.lakehouse import Lakehouse
from tillhouse.plans.hash_load import VARIANTS, hash_load
from tillhouse.plans.synthesis import GeneratorRun
from tillhouse.queries.catalogue import all_queries
from tillhouse.queries.common import read_raw_tables
from tillhouse.session import build_session
from tillhouse.sources.inputs import open_input, read_input
from tillhouse.sources.scratch import disposable_scratch

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    with disposable_scratch(spark):
        options.run(spark, options)


def set_up(spark: SparkSession, options: Options) -> None:
    """Create the raw tables from a data directory if they do not exist."""
    _open_lakehouse(spark, options).bronze.set_up(
        read_raw_tables(spark, options.data_dir, spread=True)
    )


def run_scheduled(spark: SparkSession, options: Options) -> None:
    """Generate a raw batch, update silver and gold, and refresh both dashboards."""
    _open_lakehouse(spark, options).run_scheduled(*_get_batch_config(options))


def generate(spark: SparkSession, options: Options) -> None:
    """Append a generated batch to the raw tables."""
    _open_lakehouse(spark, options).generate(*_get_batch_config(options))


def update(spark: SparkSession, options: Options) -> None:
    """Update the silver and gold tables."""
    lakehouse = Lakehouse(spark, options.root, options.batch_bytes)
    if options.every:
        lakehouse.update_continuously(options.every)
    else:
        lakehouse.update(full_refresh=options.full_refresh)


def backfill(spark: SparkSession, options: Options) -> None:
    """Backfill fact rows with late-arriving customer or product dimensions."""
    _open_lakehouse(spark, options).backfill_facts()


def release_products(spark: SparkSession, options: Options) -> None:
    """Release quarantined products that are valid after applying product_corrections."""
    corrections = read_input(spark, options.data_dir, "product_corrections")
    _open_lakehouse(spark, options).release_products(corrections)


def refresh_dashboards(spark: SparkSession, options: Options) -> None:
    """Refresh the sales and quality dashboard datasets."""
    _open_lakehouse(spark, options).refresh_dashboards()


def refresh_monitors(spark: SparkSession, options: Options) -> None:
    """Refresh the profile and drift tables of the three monitors."""
    _open_lakehouse(spark, options).refresh_monitors()


def submit_orders(spark: SparkSession, options: Options) -> None:
    """Insert app_order_requests from a data directory into the keyed order table."""
    requests = read_input(spark, options.data_dir, "app_order_requests")
    _open_lakehouse(spark, options).submit_orders(requests)


def replicate_orders(spark: SparkSession, options: Options) -> None:
    """Merge app_order_changes from a data directory into a replica of app_orders."""
    _open_lakehouse(spark, options).replicate_orders(
        read_input(spark, options.data_dir, "app_orders"),
        open_input(spark, options.data_dir, "app_order_changes"),
    )


def load_test(spark: SparkSession, options: Options) -> None:
    """Run the CPU-heavy hash query on the raw orders."""
    orders = _open_lakehouse(spark, options).bronze.tables["orders"].read()
    _write_or_show(hash_load(orders, options.salt, options.variant), options)


def run_sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL statement against the lakehouse tables."""
    _open_lakehouse(spark, options).register_views()
    _write_or_show(spark.sql(options.statement), options)


def run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query against a data directory."""
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options)


def _build_parser() -> argparse.ArgumentParser:
    root_args, data_args, batch_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    root_args.add_argument("--root", required=True, help="the folder of the lakehouse")
    data_args.add_argument(
        "--data-dir", required=True, help="a folder of <table>.parquet inputs"
    )
    for name, default in vars(BatchSizes()).items():
        batch_args.add_argument(
            f"--{name}", type=int, default=default, help="default: %(default)s rows"
        )
    batch_args.add_argument("--seed", type=int, default=0)
    batch_args.add_argument(
        "--time",
        type=datetime.fromisoformat,
        help="default: now; repeat it to resume a failed run",
    )
    output_args.add_argument(
        "--output", help="a new Parquet folder for all rows; default: show some"
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail lakehouse jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", set_up, root_args, data_args)
    add_command("run", run_scheduled, root_args, batch_args)
    add_command("generate", generate, root_args, batch_args)
    update_parser = add_command("update", update, root_args)
    update_parser.add_argument(
        "--batch-bytes", type=int, help="the most input per commit"
    )
    mode_group = update_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all raw rows"
    )
    mode_group.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )
    add_command("backfill", backfill, root_args)
    add_command("release", release_products, root_args, data_args)
    add_command("dashboards", refresh_dashboards, root_args)
    add_command("monitors", refresh_monitors, root_args)
    add_command("intake", submit_orders, root_args, data_args)
    add_command("replicate", replicate_orders, root_args, data_args)
    load_test_parser = add_command("load-test", load_test, root_args, output_args)
    load_test_parser.add_argument("--salt", default="01")
    load_test_parser.add_argument("--variant", choices=VARIANTS, default=VARIANTS[0])
    add_command("sql", run_sql, root_args, output_args).add_argument("statement")
    query_parser = add_command("query", run_query, data_args, output_args)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    subparsers.add_parser("list", help="List the queries.")
    return parser


def _open_lakehouse(spark: SparkSession, options: Options) -> Lakehouse:
    return Lakehouse(spark, options.root)


def _get_batch_config(options: Options) -> tuple[GeneratorRun, BatchSizes]:
    run = GeneratorRun(options.time or datetime.now(timezone.utc), options.seed)
    return run, BatchSizes(options.orders, options.customers, options.products)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
