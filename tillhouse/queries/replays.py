"""Replay recorded loads in arrival order to exercise incremental updates.

Every raw row carries its load number. A replay appends the loads to a new lakehouse in waves
(batches of consecutive loads) and runs an update after each, reproducing late-arriving order lines
and dimensions. `wave_ends` gives the last load number of each wave except the final one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.rows import explode_variants
from tillhouse.jobs.bronze import RAW_TABLES
from tillhouse.jobs.lakehouse import Lakehouse
from tillhouse.monitoring.buyers import BuyerMonitor
from tillhouse.operators.joins import union_all
from tillhouse.plans.audits import row_counts
from tillhouse.plans.facts import has_all_dimensions
from tillhouse.queries.common import RUN_TIME, read_raw_tables
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import COMPRESSION
from tillhouse.streaming.medallion import VALIDATED_TABLES, SILVER_TABLES

WAVE_ENDS = (2, 5)


def medallion_update(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int] = WAVE_ENDS
) -> DataFrame:
    """Count the rows added by an update after each wave, and by a final one with no new data.

    Returns one row per update and table. The final update must add no rows.
    """
    lakehouse = _create_lakehouse(spark)
    snapshots = {}
    for wave_no in _ingest_waves(lakehouse, data_dir, wave_ends):
        lakehouse.update(RUN_TIME)
        snapshots[f"after_{wave_no}"] = lakehouse.medallion.read_all()
    lakehouse.update(RUN_TIME)
    snapshots["after_idle"] = lakehouse.medallion.read_all()

    totals = [lit(0), *map(col, snapshots)]
    updates = explode_variants(
        {"update_no": lit(update_no), "rows_added": after - before, "total_rows": after}
        for update_no, (before, after) in enumerate(pairwise(totals), start=1)
    )
    report = row_counts(**snapshots).select("table_name", updates)
    return report.select("update_no", "table_name", "rows_added", "total_rows")


def medallion_restart(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int] = WAVE_ENDS
) -> DataFrame:
    """Return row counts after the second update stops at the silver layer, and after a restart.

    The new run resumes from checkpoints alone and must not lose or duplicate any rows.
    """
    lakehouse = _create_lakehouse(spark)
    waves = _ingest_waves(lakehouse, data_dir, wave_ends)
    next(waves)
    lakehouse.update(RUN_TIME)
    next(waves)
    lakehouse.medallion.update(RUN_TIME, only=SILVER_TABLES)
    snapshot_at_stop = lakehouse.medallion.read_all()
    list(waves)

    resumed = Lakehouse(spark, lakehouse.root)
    resumed.update(RUN_TIME)
    return row_counts(
        rows_at_stop=snapshot_at_stop, rows_final=resumed.medallion.read_all()
    )


def medallion_full_refresh(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int] = WAVE_ENDS
) -> DataFrame:
    """Replay all waves, then count rows and unmatched facts before and after a full refresh.

    Only the fact table can change, as earlier order lines now join to late-arriving customers and
    products. An incremental update follows and must add no rows.
    """
    lakehouse = _create_lakehouse(spark)
    for _ in _ingest_waves(lakehouse, data_dir, wave_ends):
        lakehouse.update(RUN_TIME)
    before_refresh = lakehouse.medallion.read_all()
    lakehouse.update(RUN_TIME, full_refresh=True)
    after_refresh = lakehouse.medallion.read_all()
    lakehouse.update(RUN_TIME)
    after_update = lakehouse.medallion.read_all()

    def get_unmatched_facts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"fact_orders": tables["fact_orders"].filter(~has_all_dimensions())}

    table_counts = row_counts(
        rows_before=before_refresh,
        rows_after=after_refresh,
        rows_after_update=after_update,
    )
    unmatched_counts = row_counts(
        unmatched_before=get_unmatched_facts(before_refresh),
        unmatched_after=get_unmatched_facts(after_refresh),
    )
    return table_counts.join(unmatched_counts, "table_name", "left")


def fact_orders_late_dimensions(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int] = WAVE_ENDS
) -> DataFrame:
    """Return facts joined only to customers and products from the same or earlier waves.

    `update_no` identifies the update that wrote a fact. Late-arriving dimensions never change it.
    """
    facts = _build_facts_by_wave(
        spark, data_dir, wave_ends
    ).medallion.fact_orders.stored_rows()
    return facts.select(
        "update_no order_id item_id order_amount customer_id member_points product_title".split()
    )


def fact_orders_backfill(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int] = WAVE_ENDS
) -> DataFrame:
    """Return the replayed facts after backfilling late-arriving customers and products.

    The two flags indicate which dimensions were backfilled. Dimensions that already matched are
    unchanged, even if more rows with the same join key have arrived since.
    """
    lakehouse = _build_facts_by_wave(spark, data_dir, wave_ends)
    lakehouse.backfill_facts()
    return lakehouse.medallion.fact_orders.stored_rows().select(
        *"update_no order_id order_amount customer_id product_title".split(),
        *("customer_filled", "product_filled"),
    )


def fact_change_feed(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int] = WAVE_ENDS
) -> DataFrame:
    """Return the fact table's change feed after one update per wave and a backfill.

    A backfilled fact is deleted and reinserted, so replaying the feed up to any version
    reconstructs the table as of that version.
    """
    lakehouse = _build_facts_by_wave(spark, data_dir, wave_ends)
    lakehouse.backfill_facts()
    return lakehouse.medallion.fact_orders.change_feed()


def monitoring_run(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int] = WAVE_ENDS
) -> DataFrame:
    """Return counts from the three monitors after each replayed update and after a backfill.

    Returns one row per refresh, table, window and measure: row and null counts per column for
    facts and products, and confusion matrix counts for predictions.
    """
    lakehouse, reports = _create_lakehouse(spark), []

    def refresh_and_record() -> None:
        lakehouse.refresh_monitors()
        refresh_no = lit(len(reports) + 1).alias("refresh_no")
        reports.append(lakehouse.monitors.tallies().select(refresh_no, "*"))

    for _ in _ingest_waves(lakehouse, data_dir, wave_ends):
        lakehouse.update(RUN_TIME)
        refresh_and_record()
    lakehouse.backfill_facts()
    refresh_and_record()
    return union_all(reports)


def append_change_log(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int] = WAVE_ENDS
) -> DataFrame:
    """Return the change feed of the silver order lines, with one version per wave.

    A consumer can read any range of versions to resume from the last one it processed.
    """
    lakehouse = _create_lakehouse(spark)
    for _ in _ingest_waves(lakehouse, data_dir, wave_ends, ["orders"]):
        lakehouse.medallion.update(RUN_TIME, only=["orders_silver"])
    return lakehouse.medallion.orders_silver.change_feed(first=1).select(
        "commit_version change_type order_id order_ts item quantity order_amount".split()
    )


def monitor_incremental_refresh(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int] = WAVE_ENDS
) -> DataFrame:
    """Return exact window metrics, refreshed incrementally after each wave.

    Returns one row per hour and day. `late_rows` counts the lines that arrived after the window's
    first refresh, which indicates how reliable early metrics are.
    """
    lakehouse = _create_lakehouse(spark)
    monitor = BuyerMonitor(spark, new_scratch_path(spark, "buyer_monitor"))
    for _ in _ingest_waves(lakehouse, data_dir, wave_ends, ["orders"]):
        lakehouse.medallion.update(RUN_TIME, only=["orders_silver"])
        monitor.refresh(lakehouse.medallion.orders_silver)
    return monitor.metrics.read()


def _create_lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse(spark, new_scratch_path(spark, "lakehouse"))


def _ingest_waves(
    lakehouse: Lakehouse,
    data_dir: str,
    wave_ends: Sequence[int],
    table_names: Sequence[str] = RAW_TABLES,
) -> Iterator[int]:
    """Commit one wave to the raw tables per iteration and yield its number.

    All waves are staged concurrently up front and stay invisible to readers until committed.
    """
    sources = read_raw_tables(lakehouse.spark, data_dir, spread=True)
    tables = lakehouse.bronze.tables
    with ExitStack() as pending_commits:
        wave_stacks = [
            pending_commits.enter_context(ExitStack())
            for _ in range(len(wave_ends) + 1)
        ]
        wave_no_col = sum(
            ((col("load_no") > end).cast("int") for end in wave_ends), lit(1)
        )
        write_tasks = []
        for wave_no, wave_stack in enumerate(wave_stacks, start=1):
            for name in table_names:
                path = wave_stack.enter_context(tables[name].committing(wave_no))
                writer = (
                    sources[name].filter(wave_no_col == wave_no).write.mode("append")
                )
                write_tasks.append(
                    partial(writer.parquet, path, compression=COMPRESSION)
                )
        run_concurrently(lakehouse.spark, write_tasks)
        for wave_no, wave_stack in enumerate(wave_stacks, start=1):
            wave_stack.close()
            yield wave_no


def _build_facts_by_wave(
    spark: SparkSession, data_dir: str, wave_ends: Sequence[int]
) -> Lakehouse:
    lakehouse = _create_lakehouse(spark)
    for _ in _ingest_waves(lakehouse, data_dir, wave_ends):
        lakehouse.medallion.update(RUN_TIME, only=[*VALIDATED_TABLES, "fact_orders"])
    return lakehouse
