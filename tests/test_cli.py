import pytest

from tests.support import run_reference_query, collect_sorted
from tillhouse.cli import main


@pytest.fixture(autouse=True)
def restored_time_zone(setting):
    """Restore the session time zone so the CLI's switch to UTC does not leak into other tests."""
    setting("spark.sql.session.timeZone", "UTC")


def test_jobs_build_lakehouse_queryable_with_sql(spark, data_dir, tmp_path):
    root_args = ["--root", str(tmp_path / "lake")]
    data_args = ["--data-dir", data_dir]
    main(["setup", *root_args, *data_args])
    main(["run", *root_args, "--orders", "50", "--customers", "5", "--products", "5"])
    main(["monitors", *root_args])
    main(["intake", *root_args, *data_args])
    main(["replicate", *root_args, *data_args])

    statement = """
        SELECT
            (SELECT count(*) FROM orders_silver WHERE order_id LIKE 'SYN-%'),
            (SELECT count(*) FROM fact_orders) = (SELECT lines FROM sales_kpi),
            (SELECT count(order_timestamp) FROM fact_orders) = (
                SELECT sum(row_count) FROM fact_orders_profile_metrics
                WHERE granularity = '1 day' AND slice_key = 'all' AND column_name = 'quantity'
            ),
            (SELECT count(DISTINCT rule) FROM expectation_metrics),
            (SELECT count(*) > 0 FROM app_orders),
            (SELECT count(*) FROM app_orders_replica)
    """
    output_path = str(tmp_path / "answer")
    main(
        [
            "sql",
            *root_args,
            "--output",
            output_path,
            f"SELECT * FROM ({statement}) t(a, b, c, d, e, f)",
        ]
    )
    replica_row_count = run_reference_query("intake_replica_sync", data_dir).num_rows
    assert collect_sorted(spark.read.parquet(output_path)) == [
        (50, True, True, 7, True, replica_row_count)
    ]


def test_lists_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["top_stores"] == "The twelve stores with the highest revenue."


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--data-dir", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
