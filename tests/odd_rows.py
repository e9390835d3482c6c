"""Edge-case rows for each input table. All are synthetic, with deliberately corrupted text."""

from datetime import datetime
from decimal import Decimal

from tests.support import (
    NOON,
    make_app_change,
    make_app_order,
    make_app_request,
    make_correction,
    make_raw_customer,
    make_raw_order_line,
    make_raw_product,
)

_NAMES = [
    None,
    "",
    " ",
    " lead",
    "tab\there",
    "JabÃ³n",
    "JabÃƒÂ³n",
    "CHÂTEAU",
    "aÃ±il ó",
    "&amp;eacute; &ntilde;",
    "Jab�n ��",
    "日本 😀",
]
_NUMBERS = [
    None,
    "",
    " 3 ",
    "3.0",
    "1e2",
    "0",
    "-1",
    "-0.004",
    "12.345",
    "$5",
    "2147483648",
]
_TIMES = [
    None,
    "Jan 5 2026 2:07PM",
    "Feb 30 2026  2:07PM",
    "jan 05 2026  12:00am",
    # This time does not exist in zones that start daylight saving on that day.
    "Mar 8 2026  2:30AM",
    "Jan 1 1900  12:00AM",
]
_CATEGORIES = [
    None,
    "",
    " > ",
    " > Velas",
    "Hogar >  > Velas",
    "Hogar>Velas",
    "BaÃ±o > Sales",
]


def _make_inference_row(
    model_id: str, label: int | None, score: str | None, time=NOON
) -> dict:
    return {
        "order_id": "ODD",
        "order_ts": time,
        "model_id": model_id,
        "label": label,
        "prediction_score": score and Decimal(score),
        "prediction_label": score and int(Decimal(score) > 0.5),
    }


EDGE_CASE_ROWS = {
    "raw_orders": [
        {"load_no": 9},
        *(
            make_raw_order_line(order_ref=f"name-{i}", s_item_name=name)
            for i, name in enumerate(_NAMES)
        ),
        *(
            make_raw_order_line(order_ref="quantities", quantity=text, load_no=3)
            for text in _NUMBERS
        ),
        *(
            make_raw_order_line(order_ref="amounts", f_order_amount=text, price=text)
            for text in _NUMBERS
        ),
        *(
            make_raw_order_line(order_ref="", order_time=text, load_no=6)
            for text in _TIMES
        ),
        *(
            make_raw_order_line(order_ref="ñandú", s_item_category=path)
            for path in _CATEGORIES
        ),
        *(
            make_raw_order_line(order_ref="resent", load_no=load_no)
            for load_no in (-1, 0, 0, 4, 6)
        ),
        make_raw_order_line(order_ref="moved", s_area="x"),
        make_raw_order_line(order_ref="moved", s_department="x"),
        make_raw_order_line(order_ref=None, _rescued_data="not JSON"),
        make_raw_order_line(
            email="ANA@shop.example", item="LATE", s_order_status="Devolución"
        ),
        make_raw_order_line(
            email="dropped@shop.example", item="SET-ASIDE", _rescued_data='{"a": 1}'
        ),
        make_raw_order_line(
            email=None, item=None, s_store_name=None, s_order_status=None
        ),
        make_raw_order_line(email="", s_sales_channel=None, s_payment_method="same"),
        make_raw_order_line(email="", s_sales_channel="same", s_payment_method=None),
    ],
    "raw_customers": [
        {"load_no": 9},
        make_raw_customer(),
        make_raw_customer(),
        make_raw_customer(
            internal_customer_id="C2", email="Ana@Shop.Example", load_no=4
        ),
        make_raw_customer(
            internal_customer_id="C2", email="other@shop.example", gender="Female"
        ),
        make_raw_customer(
            internal_customer_id="", email="other@shop.example", city="LeÃ³n"
        ),
        make_raw_customer(internal_customer_id=None, email="dropped@shop.example"),
        make_raw_customer(
            internal_customer_id="C3", email="no-at", registration_date="2025"
        ),
        make_raw_customer(
            internal_customer_id="C4", email="no-at", member_points="1e2"
        ),
    ],
    "raw_products": [
        {"load_no": -1},
        {"load_no": 9},
        make_raw_product(msrp="6"),
        make_raw_product(price="-1", msrp="0", load_no=3),
        make_raw_product(item="LATE", title=" ", load_no=6),
        make_raw_product(item="SET-ASIDE", title="", price="x"),
        make_raw_product(item="SET-ASIDE", title="JabÃ³n", price="99999999999"),
        make_raw_product(item=None),
    ],
    "product_corrections": [
        make_correction(-1, "SET-ASIDE", title="older", price="1"),
        *2 * [make_correction(-3, "SET-ASIDE", title="TÃ©", price="2.5", hour=1)],
        make_correction(-2, "SET-ASIDE", title="", price="x", hour=2),
        make_correction(-4, "SOAP", title="not quarantined"),
        make_correction(-5, None, title="no item", price="1"),
    ],
    "incoming_products": [{"load_no": 7}, make_raw_product(load_no=7)],
    "app_orders": [
        make_app_order("kept", store_name=None, order_amount=None),
        make_app_order("nulled", email=None),
        make_app_order("gone later"),
    ],
    "app_orders_prev": [
        make_app_order("kept", store_name=None, order_amount=None),
        make_app_order("nulled", email=""),
    ],
    "app_order_requests": [
        make_app_request(-5, "new", unit_price=Decimal("9999999999.995")),
        make_app_request(-4, "new", unit_price=Decimal("9999999999.994")),
        make_app_request(-3, "new", batch_id=-1),
        make_app_request(-2, "kept"),
        make_app_request(-1, None),
    ],
    "app_order_changes": [
        make_app_change(-1, "delete", "gone later"),
        make_app_change(-2, "update", "gone later"),
        make_app_change(-3, "delete", "never seen"),
        *2 * [make_app_change(10**15, "update", "kept", store_name="ELSEWHERE")],
        make_app_change(10**12, "delete", "kept"),
    ],
    "scoring_log": [
        _make_inference_row("only positives", 1, "1"),
        _make_inference_row("only positives", 1, "0", time=None),
        _make_inference_row("never judged", None, "0.5"),
        _make_inference_row("never judged", 2, None, time=datetime(2026, 3, 8, 2, 30)),
        _make_inference_row("only negatives", 0, "0.07"),
    ],
}
