from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.support import apply
from tillhouse.functions import parsing, times


def assert_parses(spark, parser, valid_cases: dict, invalid_inputs: list) -> None:
    expected = valid_cases | dict.fromkeys([None, "", " ", *invalid_inputs])
    assert dict(zip(expected, apply(spark, parser, expected))) == expected


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def any_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_parses_integers(spark, any_mode):
    valid_cases = {" 3 ": 3, "\t+3\n": 3, "-2147483648": -(2**31), "0000000000007": 7}
    invalid_inputs = [
        "3.0",
        "12.9",
        "1e2",
        "2147483648",
        "+",
        "1 2",
        "٣",
        "\x003",
        "\xa03",
    ]
    assert_parses(spark, parsing.safe_int, valid_cases, invalid_inputs)


def test_parses_decimals(spark, any_mode):
    valid_cases = {
        "12.345": "12.35",
        "-12.345": "-12.35",
        " .5\r": "0.5",
        "7.": "7",
        "+1E3": "1000",
        "125e-3": "0.13",
        "-0.004": "0",
        "9999999999.994": "9999999999.99",
        "0" * 50 + "1." + "4" * 50: "1.44",
        "1e-999999999999": "0",
        "0e999999999999": "0",
        "0e99": "0",
    }
    malformed = ["$5", "1,299.00", "NaN", "Infinity", ".", "1e", "5d", "٣", "0x10"]
    out_of_range = ["9999999999.995", "1e10", "1e9999", "1e999999999", "9" * 60]
    assert_parses(
        spark,
        lambda text: parsing.safe_decimal(text, parsing.PRICE_TYPE),
        {text: Decimal(number) for text, number in valid_cases.items()},
        malformed + out_of_range,
    )


def test_parses_till_timestamps(spark, any_mode):
    valid_cases = {
        "Jan 5 2026  2:07PM": datetime(2026, 1, 5, 14, 7),
        "dEC 31 2025  12:59am": datetime(2025, 12, 31, 0, 59),
        "Feb 29 2024  12:00PM": datetime(2024, 2, 29, 12),
        "Mar 08 2026  02:30AM": datetime(2026, 3, 8, 2, 30),
        "Jan 1 1900  12:00AM": datetime(1900, 1, 1),
    }
    invalid_inputs = [
        "Jan 5 2026 2:07PM",
        " Jan 5 2026  2:07PM",
        "Jan 5 2026  2:07PM\n",
        "Jan 5 2026  2:07 PM",
        "Ene 5 2026  2:07PM",
        "January 5 2026  2:07PM",
        "Feb 29 2026  2:07PM",
        "Jan 0 2026  2:07PM",
        "Jan 5 2026  0:07AM",
        "Jan 5 2026  13:07PM",
        "Jan 5 2026  2:60PM",
        "2026-01-05 14:07",
    ]
    assert_parses(spark, parsing.till_time, valid_cases, invalid_inputs)


def test_till_timestamp_format_round_trips(spark):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=677 * step) for step in range(1000)
    ]
    assert (
        apply(spark, parsing.till_time, map(parsing.format_till_time, timestamps))
        == timestamps
    )


def test_parses_iso_timestamps(spark, any_mode):
    valid_cases = {
        "2025": datetime(2025, 1, 1),
        " 2025-3\t": datetime(2025, 3, 1),
        "2025-03-9T2": datetime(2025, 3, 9, 2),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:15.1234569Z": datetime(2025, 3, 9, 2, 30, 15, 123456),
        "2025-12-31T20:00:00-06:00 ": datetime(2026, 1, 1, 2),
        "2025-01-01T00:00:00+05:30": datetime(2024, 12, 31, 18, 30),
    }
    malformed = ["5/1/2025", "12:30", "today", "20250"]
    out_of_range = ["2025-02-30", "2025-13", "2025-01-01 24:00"]
    assert_parses(spark, parsing.iso_time, valid_cases, malformed + out_of_range)


def test_normalises_gender_codes(spark):
    raw_values = ["f", "Female", "M", "mALE", " F", "mujer", "", None]
    assert apply(spark, parsing.gender_code, raw_values) == list("FFMMUUUU")


@pytest.mark.parametrize(
    ("granularity", "starts"),
    [
        (times.HOUR, [datetime(2026, 3, 8, 2), datetime(1900, 2, 2, 23)]),
        (times.DAY, [datetime(2026, 3, 8), datetime(1900, 2, 2)]),
        (times.WEEK, [datetime(2026, 3, 2), datetime(1900, 1, 29)]),
        (times.MONTH, [datetime(2026, 3, 1), datetime(1900, 2, 1)]),
    ],
)
def test_window_start_ignores_dst_and_handles_pre_epoch_timestamps(
    spark, granularity, starts
):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(1900, 2, 2, 23, 59, 59, 999999),
        None,
    ]
    actual = apply(
        spark,
        lambda ts: times.window_start(ts, granularity),
        timestamps,
        "timestamp_ntz",
    )
    assert actual == [*starts, None]


def test_utc_now_returns_current_utc_time(spark):
    (now,) = spark.range(1).select(times.utc_now()).first()
    assert abs(now - times.as_utc(datetime.now(timezone.utc))) < timedelta(minutes=10)
