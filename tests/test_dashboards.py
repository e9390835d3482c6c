"""Test that incremental dashboard refreshes match a full refresh."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import (
    assert_same_rows,
    create_df,
    make_raw_customer,
    make_raw_order_line,
    collect_sorted,
)
from tillhouse.jobs.dashboards import (
    QualityDashboard,
    IncrementalAggregate,
    SalesDashboard,
)
from tillhouse.plans import silver
from tillhouse.queries.common import clean_lines, fact_rows
from tillhouse.sources import schemas
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.fact_table import FactTable


def assert_incremental_matches_full_refresh(
    spark, path, dashboard_cls, df, *other_tables
):
    table = AppendTable(spark, f"{path}/table")
    incremental = dashboard_cls(spark, f"{path}/in_steps")
    full_refresh = dashboard_cls(spark, f"{path}/at_once")
    for batch_df in (df.filter("quantity = 1"), df.filter("quantity > 1")):
        table.append(batch_df)
        incremental.refresh(table, *other_tables)
    for dashboard in (incremental, full_refresh):
        dashboard.refresh(table, *other_tables)
    expected = full_refresh.datasets.read()
    for name, dataset in incremental.datasets.read().items():
        assert_same_rows(dataset.toArrow(), expected[name].toArrow())


def test_sales_dashboard(spark, data_dir, path):
    assert_incremental_matches_full_refresh(
        spark, path, SalesDashboard, fact_rows(spark, data_dir)
    )


def test_quality_dashboard(spark, data_dir, path):
    lines_df = clean_lines(spark, data_dir)
    quarantine = AppendTable(spark, f"{path}/quarantine", schemas.PRODUCTS_QUARANTINE)
    assert_incremental_matches_full_refresh(
        spark, path, QualityDashboard, lines_df, quarantine
    )


def test_incremental_aggregate_reads_each_row_once(spark, path):
    batch_sizes = []

    def aggregate_batch(df):
        batch_sizes.append(df.count())
        return df.agg(count("*").alias("n"))

    table = AppendTable(spark, f"{path}/table")
    aggregate = IncrementalAggregate(
        spark,
        path,
        aggregate_batch,
        lambda partials: partials.agg(F.sum("n").alias("n")),
    )
    for size in (5, 2):
        table.append(spark.range(size))
        total_df = aggregate.refresh(table, table.state())
    assert (batch_sizes, collect_sorted(total_df)) == ([5, 2], [(7,)])


def test_sales_dashboard_reflects_fact_fan_out_after_backfill(spark, path):
    def make_customers(*ids: str):
        rows = [
            make_raw_customer(internal_customer_id=customer_id) for customer_id in ids
        ]
        return silver.clean_customers(create_df(spark, schemas.RAW_CUSTOMERS, rows))

    fact_table = FactTable(spark, f"{path}/facts")
    dashboard = SalesDashboard(spark, path)
    lines_df = silver.clean_orders(
        create_df(spark, schemas.RAW_ORDERS, [make_raw_order_line()])
    )
    empty_products_df = create_df(spark, schemas.PRODUCTS_SILVER, [])
    fact_table.append_lines(lines_df, make_customers(), empty_products_df, version=1)
    dashboard.refresh(fact_table)
    fact_table.backfill(make_customers("C1", "C2"), empty_products_df)
    dashboard.refresh(fact_table)
    assert collect_sorted(
        dashboard.datasets.read()["sales_kpi"], "lines", "revenue"
    ) == [(2, 20)]
