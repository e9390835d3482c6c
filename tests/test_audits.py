"""Test that self-validating queries fail on incorrect results."""

import pytest
from pyspark.sql.functions import expr

from tests.support import create_df, make_raw_order_line, collect_sorted
from tillhouse.plans import audits, facts, silver
from tillhouse.queries import quality, tables
from tillhouse.sources.schemas import RAW_ORDERS


def test_reconciliation_fails_if_a_row_is_neither_kept_nor_dropped(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(audits, "survives", lambda rules: expr(rules[0].condition))
    with pytest.raises(Exception, match="of raw_orders does not add up"):
        quality.layer_reconciliation(spark, data_dir).collect()


def test_reconciliation_fails_if_cleaning_loses_rows(spark, data_dir, monkeypatch):
    original = silver.clean_customers
    monkeypatch.setattr(
        silver, "clean_customers", lambda *args: original(*args).distinct()
    )
    with pytest.raises(Exception, match="of raw_customers does not add up"):
        quality.layer_reconciliation(spark, data_dir).collect()


def test_ticket_with_all_lines_dropped_is_reported_with_zero_units(spark):
    def make_line(ticket_id: str, order_ref: str | None, quantity: str) -> dict:
        ticket_fields = {"s_order_id": ticket_id, "i_order_total_items": "3"}
        return make_raw_order_line(
            order_ref=order_ref, quantity=quantity, **ticket_fields
        )

    lines = [
        *(
            make_line("whole", "L1", "1"),
            make_line("whole", "L2", "2"),
            make_line("whole", "L2", "2"),
        ),
        *(make_line("short", "L3", "1"), make_line("short", "L4", "two")),
        *(make_line("lost", "L5", "3.0"), make_line("lost", None, "3")),
    ]
    assert collect_sorted(
        audits.ticket_totals_audit(create_df(spark, RAW_ORDERS, lines))
    ) == [
        ("lost", 0, 0, 3, "units_missing"),
        ("short", 1, 1, 3, "units_missing"),
    ]


def test_one_fact_per_line_fails_on_join_fan_out(spark, data_dir, monkeypatch):
    monkeypatch.setattr(facts, "top_per_key", lambda df, key, order: df)
    with pytest.raises(RuntimeError, match=r"order lines gave \d+ facts"):
        tables.fact_orders_one_per_line(spark, data_dir)
