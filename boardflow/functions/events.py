"""Column expressions for a tracking event's type, timestamps and cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from boardflow.functions.numbers import parse_amount, cast_if_matches

_RECEIPT_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
)


def event_ms() -> Column:
    """Return the client-side event time in epoch milliseconds, or null unless `ts` is exactly 13 digits."""
    return cast_if_matches("ts", r"\A[0-9]{13}\z", "bigint")


def parse_receipt_time() -> Column:
    """Return the collector's receipt time, or null unless `create_time` is a valid timestamp with milliseconds."""
    return cast_if_matches("create_time", _RECEIPT_TIME, "timestamp_ntz")


def is_event_type(*event_types: str) -> Column:
    return col("custom_track").isin(*event_types)


def count_event_type(event_type: str) -> Column:
    return count_if(is_event_type(event_type))


def charge() -> Column:
    """Return the event's cost: the bid amount for a click, otherwise 0."""
    return coalesce(when(is_event_type("click"), parse_amount("bid")), lit(0))


def timed(events: DataFrame, *required_columns: str) -> DataFrame:
    """Add the event time as `event_ms`, and drop events where it or any required column is null."""
    return events.withColumn("event_ms", event_ms()).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*required_columns, "event_ms"))
    )
