"""Parse raw tracking exports as quoted CSV, so that commas inside quoted fields do not shift the columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, size, transform, when

from boardflow.functions.delimited import (
    csv_fields,
    is_one_quoted_field,
    positions_in,
    unquoted,
)
from boardflow.functions.text import (
    cleaned_value,
    stripped,
    without_trailing_semicolons,
)
from boardflow.ingest.layout import bind_columns, data_rows, file_blocks
from boardflow.operators.parsing import with_column_no_pushdown
from boardflow.schemas import EVENT_COLUMNS
from boardflow.session import materialize
from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.sources.exports import read_lines

PARSED_ROWS = Table(
    "events",
    "file_id bigint, line_no bigint, "
    + ", ".join(f"{c} string" for c in EVENT_COLUMNS),
)
QUARANTINED_LINES = Table(
    "quarantine", "file_id bigint, line_no bigint, reason string, raw_text string"
)


def unwrap_line(line: Column) -> Column:
    """Extract the CSV record from a raw line, which a spreadsheet may have saved as a single quoted cell."""
    trimmed = without_trailing_semicolons(stripped(line))
    return when(
        is_one_quoted_field(trimmed), without_trailing_semicolons(unquoted(trimmed))
    ).otherwise(trimmed)


def load_quoted_lines(lines: DataFrame, store: Store) -> None:
    """Overwrite the events table with rows that match their header, and the quarantine table with the rest."""
    lines = lines.withColumnRenamed("line_text", "raw_text")
    lines = with_column_no_pushdown(lines, "line_text", unwrap_line(col("raw_text")))
    header_names = csv_fields(col("header"))
    header_metadata = {
        "positions": positions_in(header_names, EVENT_COLUMNS),
        "header_fields": array_size(header_names),
    }
    rejection_reason = (
        when(isnull("header_fields"), "header is not well-formed")
        .when(isnull("fields"), "not well-formed")
        .when(size("fields") > col("header_fields"), "more fields than the header")
        .when(size("fields") < col("header_fields"), "fewer fields than the header")
    )
    with store.transaction() as tx:
        blocks = materialize(file_blocks(lines).withColumns(header_metadata))
        rows = with_column_no_pushdown(
            data_rows(lines, blocks), "fields", csv_fields(col("line_text"))
        )
        values = transform("fields", lambda field: cleaned_value(field, stripped))
        classified_rows = bind_columns(
            rows.withColumn("reason", rejection_reason), values, EVENT_COLUMNS
        )
        tx.replace(PARSED_ROWS, classified_rows.filter("reason IS NULL"))
        tx.replace(QUARANTINED_LINES, classified_rows.filter("reason IS NOT NULL"))


def load_quoted_files(spark: SparkSession, files: str, table_path: str) -> DataFrame:
    """Parse raw export files into the store at `table_path` and return the parsed rows."""
    store = Store(spark, table_path)
    load_quoted_lines(read_lines(spark, files), store)
    return store.read(PARSED_ROWS)
