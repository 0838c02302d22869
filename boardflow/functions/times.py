"""Helpers for UTC times as TIMESTAMP_NTZ and epoch values, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_ms(value: date | datetime) -> int:
    """Convert a datetime, or a date at midnight, to epoch milliseconds. Naive values are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    aware_datetime = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return (aware_datetime - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        milliseconds=1
    )


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    return expr(_EPOCH) + expr("INTERVAL '0.001' SECOND") * epoch_ms


def epoch_ms_to_date(epoch_ms: Column) -> Column:
    return epoch_ms_to_timestamp(epoch_ms).cast("date")


def floor_to(epoch_ms: Column, step_ms: int) -> Column:
    return epoch_ms - pmod(epoch_ms, lit(step_ms))


def to_epoch_micros(timestamp: Column) -> Column:
    return call_function(
        "div", timestamp - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def micros_to_ms(micros: Column) -> Column:
    """Convert microseconds to milliseconds, rounding down."""
    return call_function("div", floor_to(micros, 1000), lit(1000))


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that a retried task writes the same value."""
    return utc_now_text().cast("timestamp_ntz")


def utc_now_text() -> Column:
    """Return the current UTC time as an ISO 8601 string literal."""
    return lit(f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%S.%f}")
