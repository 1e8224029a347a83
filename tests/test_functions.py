"""Tests for column expressions. The malformed inputs are synthetic."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows
from tillstar.functions import calendar, money, parsing

VALID_CASES_BY_PARSER = {
    parsing.parse_digits: {"007": 7, str(2**63 - 1): 2**63 - 1},
    parsing.parse_integer: {"+7": 7, "-007": -7, str(-(2**63)): -(2**63)},
    parsing.parse_whole_part: {"101.0": 101, "-2.9": -2, "1e2": 100, ".5": 0, "7.": 7},
    parsing.parse_date: {"2024-02-29": dt.date(2024, 2, 29)},
    parsing.parse_timestamp: {
        "2024-1-2 3:4:5": dt.datetime(2024, 1, 2, 3, 4, 5),
        "\t 2024-03-10 02:30:00\r\n": dt.datetime(2024, 3, 10, 2, 30),
    },
}
MALFORMED_CASES_BY_PARSER = {
    parsing.parse_digits: ["+7", "7\n", " 7", "７", str(2**63)],
    parsing.parse_integer: ["7.0", "7 ", "-", "1e3", str(2**63)],
    parsing.parse_whole_part: [
        "1,0",
        "1d",
        "NaN",
        "Infinity",
        "1e400",
        ".",
        f"{2**63}.0",
        "-1e19",
    ],
    parsing.parse_date: ["2024", "2024-2-1", "2023-02-29", "0000-01-01", "2024-01-01 "],
    parsing.parse_timestamp: [
        "2024-01-01",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-04-31 10:00:00",
    ],
}


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


@pytest.mark.parametrize("reader", VALID_CASES_BY_PARSER)
def test_parsers_accept_only_valid_input(spark, reader):
    expected = VALID_CASES_BY_PARSER[reader] | dict.fromkeys(
        [None, "", *MALFORMED_CASES_BY_PARSER[reader]]
    )
    assert evaluate(spark, "string", expected, reader) == list(expected.values())


def test_replaces_only_first_occurrence(spark):
    texts = ["a.a.", "é.", "none", None]
    replaced = evaluate(
        spark, "string", texts, lambda col: parsing.replace_first(col, ".", "$1")
    )
    assert replaced == ["a$1a.", "é$1", "none", None]


def test_infers_narrowest_type_of_single_values(spark):
    expected = {
        "-1": "bigint",
        str(2**63): "double",
        "1e3": "double",
        "TRUE": "boolean",
        "NaN": "string",
    }
    inferred_types = evaluate(
        spark,
        "string",
        expected,
        lambda col: parsing.narrowest_type(parsing.type_bits(col)),
    )
    assert inferred_types == list(expected.values())


def test_to_cents_rounds_shortest_decimal_representation(spark):
    amounts = [1.005, 2.675, -0.125, 0.004, math.nan, -math.inf, None]
    assert evaluate(spark, "double", amounts, money.to_cents) == [
        1.01,
        2.68,
        -0.13,
        0,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1] * 30, 3.0),
        ([0.004, 0.001], 0.01),
        ([1e15, 0.25, -1e15], 0.25),
        ([1e300, 1.0], 1e300),
        ([math.nan, math.inf, None], None),
    ],
)
def test_sums_are_exact_and_rounded_once(spark, amounts, total):
    assert evaluate(
        spark, "double", amounts, lambda amount: money.exact_sum(amount, 2)
    ) == [total]


def test_calendar_parts_at_year_boundary(spark):
    def build_date_parts(date):
        return F.array(calendar.date_key(date), *calendar.calendar_parts(date).values())

    assert evaluate(
        spark, "date", [dt.date(2024, 12, 30), dt.date(2021, 1, 3)], build_date_parts
    ) == [
        [20241230, 2024, 4, 12, 1, 1],
        [20210103, 2021, 1, 1, 53, 7],
    ]


def test_timestamps_are_unaffected_by_session_timezone_dst(spark):
    timestamps = [
        dt.datetime(2024, 3, 10, 2, 30, 0, 7),
        dt.datetime(1969, 12, 31, 23, 59, 59),
    ]
    formatted = evaluate(spark, "timestamp_ntz", timestamps, calendar.time_text)
    assert formatted == ["2024-03-10 02:30:00", "1969-12-31 23:59:59"]
    assert evaluate(spark, "timestamp_ntz", timestamps, calendar.epoch_micros) == [
        1710037800000007,
        -1_000_000,
    ]
