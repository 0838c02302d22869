"""Tests for column expressions against expected values and plain Python equivalents."""

import csv
import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col, lit
from boardflow.functions.events import event_ms, parse_receipt_time
from boardflow.functions.numbers import parse_amount, parse_float
from boardflow.functions.times import (
    epoch_ms_to_date,
    to_epoch_micros,
    epoch_ms_to_timestamp,
    to_epoch_ms,
    micros_to_ms,
)
from tests.comparison import assert_same_rows, collect_column
from tests.samples import create_df, texts


def assert_expression_results(spark, expression, cases):
    assert_same_rows(texts(spark, cases).select("text", expression), cases.items())


def generate_random_strings(alphabet, count=2000, max_length=8):
    rng = random.Random(7)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_parse_amount_returns_exact_decimal_or_null(spark):
    invalid = [
        "",
        " 1",
        "1.",
        ".5",
        "1.23456",
        "-1",
        "1e3",
        "1,000",
        "1234567890123",
        "１２",
        "1\n",
    ]
    valid = {
        "0": Decimal(0),
        "007.1000": Decimal("7.1"),
        "999999999999.9999": Decimal("999999999999.9999"),
    }
    assert_expression_results(
        spark, parse_amount("text"), {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_float_handles_valid_special_and_invalid_values(spark):
    valid = {
        " 12\t": 12.0,
        "7.": 7.0,
        ".5": 0.5,
        "+5": 5.0,
        "1E3": 1000.0,
        "12f": 12.0,
        "1D": 1.0,
    }
    special = {
        "1e50": math.inf,
        "-Infinity": -math.inf,
        " +INF ": math.inf,
        "nAn": math.nan,
    }
    invalid = ["", ".", "abc", "1,000", "$12", "１２", " 12", "-NaN", "1e", None]
    assert_expression_results(
        spark, parse_float("text"), {**valid, **special, **dict.fromkeys(invalid)}
    )


def test_event_time_requires_exactly_thirteen_digits(spark):
    values = [
        "1741564800000",
        "174156480000",
        "17415648000000",
        " 1741564800000",
        "1741564800000\n",
        None,
    ]
    assert collect_column(texts(spark, values).toDF("ts"), event_ms()) == [
        1741564800000,
        *[None] * 5,
    ]


def test_invalid_receipt_time_parses_to_null(spark):
    values = [
        "2025-03-09 02:30:00.123",
        "2025-02-30 00:00:00.000",
        "2025-03-09 24:00:00.000",
        "2025-03-09 02:30:00",
    ]
    timestamps = collect_column(
        texts(spark, values).toDF("create_time"), parse_receipt_time().cast("string")
    )
    assert timestamps == [values[0], None, None, None]


def test_time_conversions_use_utc_regardless_of_session_time_zone(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123000)
    ms = col("ms")
    converted_df = create_df(spark, "ms bigint", [[to_epoch_ms(timestamp)]]).select(
        epoch_ms_to_timestamp(ms).cast("string"),
        epoch_ms_to_date(ms),
        micros_to_ms(to_epoch_micros(epoch_ms_to_timestamp(ms))),
        micros_to_ms(lit(-1)),
    )
    assert tuple(converted_df.first()) == (
        "2025-03-09 02:30:00.123",
        date(2025, 3, 9),
        1741487400123,
        -1,
    )
    assert (
        to_epoch_ms(datetime(1970, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))) == 0
    )
