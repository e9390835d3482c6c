"""Schemas for input, silver and gold tables. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()
_PRICE = DecimalType(12, 2)
_AMOUNT = DecimalType(14, 2)
_SUBMITTED_MONEY = DecimalType(18, 4)


def _schema(names: str, **types: DataType) -> StructType:
    """Build a nullable schema in the order of `names`. Column types default to string."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


RAW_ORDERS = _schema(
    """
    order_ref email order_time item s_item_name quantity price f_original_price s_market
    s_original_currency s_coupon s_sales_channel s_store_id s_order_id s_channel s_brand_id
    s_brand_name s_store_name s_area s_department f_order_amount f_order_discount
    s_payment_method s_payment_brand s_order_status s_order_status_ecomm s_channel_ecomm
    s_device_type_ecomm s_delivery_channel_ecomm t_delivery_date_ecomm s_pickup_store_id_ecomm
    t_pickup_date_ecomm i_order_total_items s_order_coupon s_item_category s_item_size
    s_item_color f_item_discount s_item_fit s_item_style t_modified_date ref_dwh_uniqueid
    sheetrow iud registerdate updatedate _rescued_data load_no
    """,
    load_no=_INT,
)

RAW_CUSTOMERS = _schema(
    """
    internal_customer_id email first_name last_name phone registration_date gender
    registration_channel city state zip preferred_store preferred_channel brand_name member_type
    member_points rownum load_no
    """,
    load_no=_INT,
)

RAW_PRODUCTS = _schema(
    "item title category price msrp brand c_size c_color c_fit c_style c_sales_channel load_no",
    load_no=_INT,
)

PRODUCT_CORRECTIONS = _schema(
    "correction_id corrected_at item title price",
    correction_id=_LONG,
    corrected_at=_TIME,
)

CUSTOMERS_SILVER = _schema(
    """
    customer_id email first_name last_name phone registration_date gender registration_channel
    city state zip preferred_store preferred_channel brand_name member_type member_points
    """,
    registration_date=_TIME,
    member_points=_INT,
)

PRODUCTS_SILVER = _schema(
    "item title category price msrp brand size color fit style sales_channel",
    price=_PRICE,
    msrp=_PRICE,
)

PRODUCTS_QUARANTINE = _schema(
    "item title category price_raw brand quarantined_at quarantine_reason",
    quarantined_at=_TIME,
)

_LINE_TYPES = {
    "quantity": _INT,
    "unit_price": _PRICE,
    "order_amount": _AMOUNT,
    "order_discount": _AMOUNT,
    "had_text_issue": BooleanType(),
}

ORDERS_SILVER = _schema(
    """
    order_id email order_ts item item_name quantity unit_price order_amount order_discount market
    sales_channel store_id store_name brand_name payment_method payment_brand order_status
    item_category item_size item_color item_fit item_style text_issue_type had_text_issue
    """,
    order_ts=_TIME,
    **_LINE_TYPES,
)

FACT_ORDERS = _schema(
    """
    order_id order_timestamp order_status sales_channel market brand_name store_name
    payment_method payment_brand item_id item_name quantity unit_price order_amount
    order_discount item_category item_size item_color item_fit item_style text_issue_type
    had_text_issue customer_id customer_first_name customer_last_name customer_city
    customer_state member_type member_points product_title product_category product_brand
    product_msrp product_size product_color
    """,
    order_timestamp=_TIME,
    member_points=_INT,
    product_msrp=_PRICE,
    **_LINE_TYPES,
)

INFERENCE_LOG = _schema(
    "order_id order_ts model_id label prediction_score prediction_label",
    order_ts=_TIME,
    label=_INT,
    prediction_score=DecimalType(19, 4),
    prediction_label=_INT,
)

_APP_ORDER_DETAILS = """
    email store_name sales_channel item item_name item_category quantity unit_price order_amount
    payment_method order_status source
    """

APP_ORDERS = _schema(
    f"order_id order_ts {_APP_ORDER_DETAILS}", order_ts=_TIME, **_LINE_TYPES
)

APP_ORDER_REQUESTS = _schema(
    f"request_id batch_id received_at order_id {_APP_ORDER_DETAILS}",
    request_id=_LONG,
    batch_id=_LONG,
    received_at=_TIME,
    quantity=_INT,
    unit_price=_SUBMITTED_MONEY,
    order_amount=_SUBMITTED_MONEY,
)

APP_ORDER_CHANGES = _schema(
    f"change_id committed_at change_op order_id order_ts {_APP_ORDER_DETAILS}",
    change_id=_LONG,
    committed_at=_TIME,
    order_ts=_TIME,
    **_LINE_TYPES,
)


def with_columns(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType(
        [*schema.fields, *(StructField(name, types[name]) for name in types)]
    )


def columns_of_type(schema: StructType, kind: type[DataType]) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, kind)]
