from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support import (
    NOON,
    LandingDirectory,
    make_app_request,
    assert_same_rows,
    crashing,
    create_df,
    make_raw_order_line,
    collect_sorted,
)
from tillhouse.jobs.current_records import current_customers, current_orders
from tillhouse.jobs.intake import OrderIntake
from tillhouse.sources.inputs import open_input, read_input
from tillhouse.sources.schemas import APP_ORDER_REQUESTS, CUSTOMERS_SILVER, RAW_ORDERS
from tillhouse.sources.tables import AppendTable


def test_merging_loads_is_order_independent_and_idempotent(spark, data_dir, path):
    full_refresh = current_customers(spark, f"{path}/at_once")
    full_refresh.update(open_input(spark, data_dir, "raw_customers"))

    raw_df = read_input(spark, data_dir, "raw_customers")
    landing_table = AppendTable(spark, f"{path}/raw")
    for load_filter in ("IN (4, 6)", "= 0", "NOT IN (0, 4, 6)", None):
        if load_filter:
            landing_table.append(raw_df.filter(f"load_no {load_filter}"))
        incremental = current_customers(spark, f"{path}/in_steps")
        incremental.update(landing_table)
    assert incremental.table.versions() == [1, 2, 3]
    assert set(CUSTOMERS_SILVER.names) < set(incremental.read().columns)
    assert_same_rows(incremental.read().toArrow(), full_refresh.read().toArrow())


def test_merges_rows_with_null_or_already_merged_load_no(spark, tmp_path, path):
    landing_dir = LandingDirectory(spark, tmp_path, RAW_ORDERS)
    landing_dir.deliver(make_raw_order_line())
    current_orders(spark, path).update(landing_dir)
    landing_dir.deliver(
        make_raw_order_line(order_ref="L2"),
        make_raw_order_line(order_ref="L3", load_no=None),
    )
    current_orders(spark, path).update(landing_dir)
    assert collect_sorted(current_orders(spark, path).read(), "order_id") == [
        ("L1",),
        ("L2",),
        ("L3",),
    ]


def test_order_without_timestamp_defaults_to_run_time_and_is_replicated_once(
    spark, path
):
    intake = OrderIntake(spark, path)
    first_run_ts = datetime(2026, 1, 1)
    null_ts_requests = [
        make_app_request(n, order_id, received_at=None)
        for n, order_id in enumerate("AB")
    ]
    with crashing(intake, "replicate"):
        intake.run(
            create_df(
                spark,
                APP_ORDER_REQUESTS,
                [null_ts_requests[0], make_app_request(5, "C")],
            ),
            first_run_ts,
        )
    for _ in range(2):
        intake.run(create_df(spark, APP_ORDER_REQUESTS, null_ts_requests))

    order_a, order_b, order_c = collect_sorted(
        intake.replica.read(), "order_id", "order_ts", "run_no"
    )
    assert (order_a, order_c) == (("A", first_run_ts, 1), ("C", NOON, 1))
    assert abs(order_b[1] - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        minutes=10
    )


def test_resubmitting_does_not_duplicate_orders_or_rejections(spark, path):
    first_batch = [
        make_app_request(2, "A", order_amount=Decimal("1.005")),
        make_app_request(1, "A", order_amount=Decimal(10**12)),
        make_app_request(3, "A"),
        make_app_request(4, None),
    ]
    intake = OrderIntake(spark, path)
    for requests in (
        first_batch,
        [*first_batch, make_app_request(0, "A"), make_app_request(5, "a ")],
    ):
        intake.submit(create_df(spark, APP_ORDER_REQUESTS, requests))
    stored = collect_sorted(intake.orders.read(), "order_id", "order_amount")
    assert stored == [("A", Decimal("1.01")), ("a ", 10)]
    rejected = collect_sorted(intake.rejected.read(), "request_id", "reason")
    assert rejected == [(1, "out_of_range"), (4, "null_key")]
