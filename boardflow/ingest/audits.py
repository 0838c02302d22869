"""Data quality checks for incoming files, run before a load or on their own."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    count,
    get,
    lit,
    octet_length,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from boardflow.functions.delimited import bar_fields, csv_fields, name_array
from boardflow.functions.text import is_filled
from boardflow.ingest.layout import (
    data_rows,
    file_blocks,
    pending_rows,
    with_stored_offset,
)
from boardflow.ingest.search_load import (
    as_lines,
    header_metadata,
    header_error,
    parse_postings,
    unknown_names,
)
from boardflow.ingest.tracking_load import tracking_header_names
from boardflow.operators.keyed import first_per_key
from boardflow.schemas import EVENT_COLUMNS, POSTING_COLUMNS
from boardflow.session import materialize
from boardflow.sources.dataset import read_table, read_tables


def audit_headers(tracking_lines: DataFrame, search_records: DataFrame) -> DataFrame:
    """Report the missing and unexpected columns in each file's header."""

    def audit_file_kind(
        file_kind: str,
        lines: DataFrame,
        header_names: Column,
        expected_columns: Sequence[str],
        find_unknown: Callable[[Column], Column],
    ) -> DataFrame:
        headers = first_per_key(
            lines.filter(is_filled(col("line_text"))), ["file_id"], ["line_no"]
        )
        return headers.select(
            lit(file_kind).alias("file_kind"),
            "file_id",
            array_size(header_names).alias("field_count"),
            array_join(
                sort_array(array_except(name_array(expected_columns), header_names)),
                ",",
            ).alias("missing_columns"),
            array_join(sort_array(find_unknown(header_names)), ",").alias(
                "unknown_columns"
            ),
        )

    def find_unknown_tracking_columns(header_names: Column) -> Column:
        return array_except(header_names, name_array(EVENT_COLUMNS))

    header = col("line_text")
    tracking_audit = audit_file_kind(
        "tracking",
        tracking_lines,
        tracking_header_names(header),
        EVENT_COLUMNS,
        find_unknown_tracking_columns,
    )
    search_audit = audit_file_kind(
        "search",
        as_lines(search_records),
        csv_fields(header),
        POSTING_COLUMNS,
        unknown_names,
    )
    return tracking_audit.union(search_audit)


def get_file_progress(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compare each file's stored offset with its data row count and report the line where loading would resume."""
    blocks = materialize(with_stored_offset(file_blocks(lines), offsets).drop("header"))
    next_blocks = blocks.filter(
        "rows_before <= stored_offset AND stored_offset < rows_through"
    )
    next_lines = (
        pending_rows(lines, next_blocks)
        .groupBy("file_id")
        .agg(F.min("line_no").alias("next_no"))
    )
    remaining = col("data_rows") - col("stored_offset")
    progress = (
        when(remaining > 0, "pending")
        .when(remaining == 0, "done")
        .when(remaining < 0, "past_end")
    ).otherwise("corrupt")
    files = blocks.filter("is_first").join(next_lines, "file_id", "left")
    return files.select(
        "file_id",
        "data_rows",
        "stored_offset",
        progress.alias("progress"),
        when(remaining < 0, 0).otherwise(remaining).alias("pending_rows"),
        "next_no",
    )


def find_shifted_rows(lines: DataFrame) -> DataFrame:
    """Find pipe-delimited rows whose field count differs from the header's, with any text a load would drop."""
    blocks = materialize(
        file_blocks(lines).withColumn("header_fields", size(bar_fields(col("header"))))
    )
    text = col("line_text")
    delimiter_count = octet_length(text) - octet_length(replace(text, lit("|")))
    shifted_rows = (
        data_rows(lines, blocks)
        .withColumn("row_fields", delimiter_count + 1)
        .filter("row_fields <> header_fields")
    )
    lost_text = get(split(text, r"\|", col("header_fields") + 1), col("header_fields"))
    return shifted_rows.select(
        "file_id",
        "line_no",
        "header_fields",
        "row_fields",
        lost_text.alias("lost_text"),
    )


def find_key_violations(
    records: DataFrame, offsets: DataFrame, postings: DataFrame
) -> DataFrame:
    """Find job_ids in pending records that are null, duplicated or already in the target table."""
    lines = as_lines(records)
    loadable_blocks = with_stored_offset(file_blocks(lines), offsets).filter(
        header_error().isNull()
    )
    pending = pending_rows(
        lines, materialize(loadable_blocks.withColumns(header_metadata()))
    )
    # Group by a row hash to keep long descriptions out of the shuffle.
    row_hash = sha2(to_json(array(*POSTING_COLUMNS)), 256)
    variants = (
        parse_postings(pending)
        .filter("malformed IS NULL")
        .groupBy("job_id", row_hash.alias("content"))
        .agg(
            count("*").alias("records"),
            F.min(struct("file_id", "line_no")).alias("first"),
        )
    )
    key_stats = variants.groupBy("job_id").agg(
        F.sum("records").alias("records"),
        count("*").alias("variants"),
        F.min("first").alias("first"),
    )
    return (
        key_stats.join(
            postings.select("job_id", lit(True).alias("stored")), "job_id", "left"
        )
        .filter("job_id IS NULL OR records > 1 OR stored")
        .selectExpr(
            "job_id",
            "records",
            "variants",
            "stored IS NOT NULL AS already_stored",
            "first.file_id AS first_file_id",
            "first.line_no AS first_record_no",
        )
    )


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming file's header against the columns of its source table."""
    return audit_headers(
        *read_tables(spark, data_dir, "tracking_pipe_lines", "search_csv_records")
    )


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load progress for each tracking and search file."""
    lines, records, offsets = read_tables(
        spark, data_dir, "tracking_pipe_lines", "search_csv_records", "load_offsets"
    )
    tracking_progress = get_file_progress(lines, offsets).selectExpr(
        "'tracking' AS file_kind", "*"
    )
    return tracking_progress.union(
        get_file_progress(as_lines(records), offsets).selectExpr(
            "'search' AS file_kind", "*"
        )
    )


def tracking_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repaired tracking lines whose fields are misaligned with their header."""
    return find_shifted_rows(read_table(spark, data_dir, "tracking_pipe_lines"))


def search_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key violations that the next postings load would encounter."""
    return find_key_violations(
        *read_tables(
            spark, data_dir, "search_csv_records", "load_offsets", "search_by_jobid"
        )
    )
