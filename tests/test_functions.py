"""Tests for scalar column functions, using hand-picked values and Python's exact arithmetic as a reference."""

import math
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from stallbook.functions import money, numbers, times
from stallbook.functions.documents import parse_json_object
from stallbook.functions.status import normalized_status
from stallbook.functions.text import trimmed, words
from stallbook.schemas import DOUBLE, LONG, TEXT, Table, record
from tests.support import make_df, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Provide a helper asserting that a function maps each dict key to its value and invalid inputs to null."""

    def assert_outputs(func, expected: dict, invalid_inputs=(), data_type=TEXT):
        expected = expected | dict.fromkeys(invalid_inputs)
        table = Table("cases", record(place=LONG, given=data_type))
        cases_df = make_df(
            spark,
            table,
            [{"place": index, "given": value} for index, value in enumerate(expected)],
        )
        actual = values(
            cases_df.repartition(1).select("place", func(F.col("given")).alias("found"))
        )
        assert dict(zip(expected, (result for _, result in actual))) == expected

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_outputs
    spark.conf.unset("spark.sql.ansi.enabled")


def test_trims_all_unicode_whitespace(check):
    padded = "\N{IDEOGRAPHIC SPACE}\t\xa0a  b\x85\r\n"
    check(
        trimmed,
        {padded: "a  b", " ": "", "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}"},
        [None],
    )


def test_tokenization_ignores_case_punctuation_and_duplicates(check):
    check(
        words,
        {"Größe-M, größe_12 限定!": ("größe", "m", "12", "限定"), "--": (), None: ()},
    )


def test_strict_number_parsing(check):
    valid = {
        "12": 12.0,
        "\xa012\n": 12.0,
        "-.5": -0.5,
        "+1.": 1.0,
        "1E3": 1000.0,
        "-Infinity": -math.inf,
    }
    check(
        numbers.strict_number,
        valid,
        ["$12.00", "1,234", "1d", "1_000", "NaN", "0x1p3", "١٢", ".", "", None],
    )


def test_whole_number_parsing_is_exact(check):
    valid = {"2.0": 2, "1e3": 1000, "1200e-2": 12, "-0.0": 0, "0e99999": 0, " +007 ": 7}
    large_integers = {"9007199254740993.0": 2**53 + 1, "-9223372036854775808": -(2**63)}
    invalid = [
        "1.5",
        "inf",
        "9223372036854775808",
        "1e19",
        "1.00000000000000000001",
        "1e-999999999",
        "0.9",
        "",
        "x",
    ]
    check(numbers.whole_number, valid | large_integers, invalid)


def test_lenient_number_parsing(check):
    check(
        numbers.loose_number,
        {"$1,234.50": 1234.5, "1e3": 13.0, "-5 €": -5.0},
        ["5.00-9.00", "1.2.3", "inf", ""],
    )
    check(
        numbers.loose_count,
        {" 1,000 ": 1000, "-3": -3},
        ["1.5", "1e3", "9223372036854775808", ","],
    )


def test_cents_rounds_decimal_representation_half_away_from_zero(check):
    rng = Random(3)
    amounts = [
        rng.randint(-(10**exponent), 10**exponent) / 1000
        for exponent in range(2, 15)
        for _ in range(300)
    ]
    expected = {
        amount: float((Decimal(repr(amount)) * 100).quantize(Decimal(1), ROUND_HALF_UP))
        for amount in [1.005, -2.675, 0.29, math.nextafter(1.005, 0), *amounts]
    }
    check(
        money.cents,
        expected | dict.fromkeys([None, math.inf, -math.inf, math.nan], 0.0),
        data_type=DOUBLE,
    )


def test_currency_formatting(check):
    check(
        money.currency_text,
        {1234.5: "$1,234.50", -3.5: "$-3.50", 0.0: "$0.00"},
        data_type=DOUBLE,
    )


def test_iso_date_accepts_only_valid_calendar_dates(check):
    candidates = [
        f"{year}-{month:02}-{day:02}"
        for year in (1900, 2024)
        for month in range(14)
        for day in range(33)
    ]
    valid = {
        str(day): day
        for year in (1900, 2024)
        for day in (date(year, 1, 1) + timedelta(n) for n in range(366))
    }
    invalid = [text for text in candidates if text not in valid]
    check(
        times.iso_date,
        valid,
        [*invalid, "0000-01-01", "2025-1-2", " 2025-10-02", "2025-10-02\n"],
    )


def test_export_date_ignores_time_and_time_zone(check):
    inputs = [
        "2025-10-02",
        "2025-10-02T23:59:59.5-07:00",
        " 10/2/2025 11:30 PM",
        "Oct 2, 2025",
        "OCT-02-25 0:01:00 PDT",
    ]
    inputs.append("2025-10-02 23:00 America/Los_Angeles")
    valid = dict.fromkeys(inputs, date(2025, 10, 2)) | {"Feb-29-96": date(2096, 2, 29)}
    check(
        times.export_date,
        valid,
        ["Feb-29-25", "13/1/2025", "Foo 2, 2025", "10/2/25", "2025-10-02x", "--", ""],
    )


def test_item_time_parsing(check):
    valid = {
        "20251002": datetime(2025, 10, 2),
        "2025-1-2": datetime(2025, 1, 2),
        "2025-10-02 10Z": datetime(2025, 10, 2, 10),
        "2025-10-02T1:2+0530": datetime(2025, 10, 1, 19, 32),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        " 2025-10-02T10:11:12.1234567-05:00\t": datetime(
            2025, 10, 2, 15, 11, 12, 123456
        ),
    }
    invalid = [
        "2025",
        "2025-10",
        "10:11",
        "+2025-10-02",
        "10/02/2025",
        "2025-02-30",
        "1759363200",
        "now",
    ]
    check(
        times.item_time,
        valid,
        [*invalid, "2025-10-02 24", "2025-10-02 1:60", "2025-W40-4", "2025-10-02Z"],
    )


def test_epoch_time_supports_years_1_to_9999(check):
    valid = {
        -62135596800.0: datetime(1, 1, 1),
        1759363200.000001: datetime(2025, 10, 2, 0, 0, 0, 1),
        253402300799.0: datetime(9999, 12, 31, 23, 59, 59),
    }
    check(
        times.epoch_time,
        valid,
        [-62135596801.0, 253402300800.0, 1e300, math.nan],
        data_type=DOUBLE,
    )


def test_timestamps_are_formatted_in_utc(check):
    # The first timestamp falls in a DST transition of the test session's time zone.
    expected = {
        "2025-03-09 02:30:00.9": "2025-03-09T02:30:00",
        "1969-12-31 23:59:59.5": "1969-12-31T23:59:59",
    }
    check(lambda col: times.format_utc_iso(times.item_time(col)), expected)
    check(
        lambda col: times.format_utc_compact(times.item_time(col)),
        {"2025-11-02 14:05:09": "20251102-140509"},
    )
    assert (
        times.format_run_time(
            datetime(2026, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
        )
        == "2025-12-31 23:00:00"
    )
    assert times.format_run_time(datetime(2026, 1, 1)) == times.format_run_time(
        datetime(2026, 1, 1, tzinfo=UTC)
    )


def test_normalized_status(check):
    check(
        normalized_status,
        {" Live ": "listed", "ENDED": "archived", "return": "returned", "Odd": "odd"},
        [None],
    )


def test_parses_only_well_formed_json_objects(check):
    # Synthetic JSON that is deliberately malformed or not an object.
    invalid = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"}]}',
        '{"a": "x"},{}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        "null",
        "",
    ]
    valid = {' {"b": [1],\n "a": "x"} ': ("x",), "{}": (None,)}
    check(
        lambda col: parse_json_object(col, "a string"),
        valid,
        [*invalid, '"a"', "7", None],
    )
