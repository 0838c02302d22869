"""Parse text once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, try_parse_json

from boardflow.functions.json import (
    allow_duplicate_keys,
    extract_complete_value,
    with_end_marker,
)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown from re-evaluating it in downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per reference.
    It cannot push that filter below a generator, so a one-element `explode` ensures a single evaluation.
    """
    return df.withColumn(name, explode(array(expr)))


def with_json_document(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse `text` into a variant column that is null unless the text is exactly one JSON value."""
    allow_duplicate_keys(df.sparkSession)
    parsed = with_column_no_pushdown(df, name, try_parse_json(with_end_marker(text)))
    return parsed.withColumn(name, extract_complete_value(col(name), text))
