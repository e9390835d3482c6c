"""Monitoring configuration for the fact table and inference logs."""

from __future__ import annotations

from tillhouse.monitoring.window_monitor import MetricConfig
from tillhouse.monitoring.windows import WindowConfig
from tillhouse.sources.schemas import FACT_ORDERS

FACT_WINDOWS = WindowConfig(
    "order_timestamp", slices=("sales_channel", "payment_method")
)
FACT_COLUMNS = tuple(FACT_ORDERS.names)
FACT_NUMERIC_COLUMNS = tuple(
    "quantity unit_price order_amount order_discount member_points product_msrp".split()
)
FACT_CATEGORICAL_COLUMNS = tuple("""
    order_status sales_channel payment_method payment_brand store_name item_category member_type
    text_issue_type
    """.split())
FACT_MAIN_TEXT_COLUMNS = tuple(
    "item_id item_name item_category store_name customer_id payment_brand".split()
)
# Ticket-level numeric and categorical columns, which have the same value on every line of a ticket.
TICKET_COLUMNS = tuple("""
    order_status sales_channel payment_method payment_brand store_name member_type member_points
    """.split())

FACT_FULL_METRICS = MetricConfig(
    profile=FACT_COLUMNS, drift=FACT_COLUMNS, frequent=FACT_COLUMNS
)

INFERENCE_WINDOWS = WindowConfig("order_ts", by=("model_id",))
CLASS_COLUMNS = ("prediction_label", "label")
INFERENCE_COLUMNS = ("order_id", "order_ts", "prediction_score", *CLASS_COLUMNS)

INFERENCE_CORE_METRICS = MetricConfig(
    drift=CLASS_COLUMNS, categorical=CLASS_COLUMNS, classifier=CLASS_COLUMNS
)

INFERENCE_FULL_METRICS = MetricConfig(
    profile=INFERENCE_COLUMNS,
    drift=INFERENCE_COLUMNS,
    categorical=CLASS_COLUMNS,
    frequent=INFERENCE_COLUMNS,
    classifier=CLASS_COLUMNS,
)
