"""Parse numbers from strings. Invalid input returns null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

_AMOUNT_PATTERN = r"\A[0-9]{1,12}(?:\.[0-9]{1,4})?\z"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?[fd]?"
_FLOAT_PATTERN = (
    rf"(?i)\A[\x00-\x20]*+(?:{_DECIMAL_PATTERN}|nan|[+-]?inf(?:inity)?)[\x00-\x20]*+\z"
)


def cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    text = col(column)
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_amount(column: str) -> Column:
    """Parse a bid, budget or pay amount as an exact decimal with up to 12 integer and 4 fractional digits."""
    return cast_if_matches(column, _AMOUNT_PATTERN, "decimal(16,4)")


def parse_float(column: str) -> Column:
    """Parse a decimal number, NaN or infinity to the nearest 32-bit float."""
    return cast_if_matches(column, _FLOAT_PATTERN, "float")


def finite_or_null(number: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(number) < float("inf"), number)
