"""Load quoted CSV exports of postings into their keyed source table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    lit,
    size,
    transform,
    when,
)

from boardflow.functions.delimited import csv_fields, name_array, positions_in
from boardflow.functions.text import na_to_null
from boardflow.functions.times import utc_now
from boardflow.ingest.layout import bind_columns
from boardflow.ingest.source_table import QUARANTINE, LoadReport, SourceTable
from boardflow.operators.keyed import first_per_key
from boardflow.operators.parsing import with_column_no_pushdown
from boardflow.schemas import POSTING_COLUMNS, SEARCH
from boardflow.session import observe_metrics, temporary_tables
from boardflow.sinks.database import Database
from boardflow.sources.exports import Exports

FRAGMENT_REASON = "rest of a cut record"


def as_lines(records: DataFrame) -> DataFrame:
    """Rename record columns to the line schema that `boardflow.ingest.layout` expects."""
    return records.selectExpr(
        "file_id", "record_no AS line_no", "record_text AS line_text"
    )


def unknown_names(header_names: Column) -> Column:
    """Return the header names that are neither posting columns nor index columns added by a pandas export."""
    extra_names = array_except(header_names, name_array(POSTING_COLUMNS))
    return F.filter(
        extra_names, lambda name: (name != "") & ~name.startswith("Unnamed")
    )


def header_error() -> Column:
    """Return the `header` validation error that prevents a file from loading, or null if the header is valid."""
    header_names = csv_fields(col("header"))
    unknown_columns = unknown_names(header_names)
    return (
        when(header_names.isNull(), "header is not well-formed")
        .when(~array_contains(header_names, SEARCH.key), "header lacks job_id")
        .when(
            size(unknown_columns) > 0,
            concat(lit("unknown columns: "), array_join(unknown_columns, ",")),
        )
    )


def header_metadata() -> dict[str, Column]:
    header_names = csv_fields(col("header"))
    return {
        "positions": positions_in(header_names, POSTING_COLUMNS),
        "header_fields": size(header_names),
    }


def parse_postings(rows: DataFrame) -> DataFrame:
    """Add the posting columns as raw strings, and a `malformed` column with the rejection reason, if any."""
    rows = with_column_no_pushdown(rows, "fields", csv_fields(col("line_text")))
    parse_error = when(isnull("fields"), "not well-formed").when(
        size("fields") > col("header_fields"), "more fields than the header"
    )
    return bind_columns(
        rows.withColumn("malformed", parse_error),
        transform("fields", na_to_null),
        POSTING_COLUMNS,
    )


def load_search_exports(
    exports: Exports, target: SourceTable, offsets_path: str | None = None
) -> LoadReport:
    """Insert the first pending record per new job_id and quarantine invalid rows. Existing rows are never updated.

    Continuation lines of a truncated record are quarantined individually and do not count as data rows.
    """
    listing = exports.listing()
    records = exports.records()
    lines = as_lines(records.where("NOT is_fragment"))
    with target.loading(
        listing, lines, offsets_path, header_metadata(), header_error()
    ) as load:
        tx, report = load.tx, load.report
        rejection_reason = coalesce("malformed", when(isnull("job_id"), "no job_id"))
        parsed_rows = with_column_no_pushdown(
            parse_postings(load.pending), "reason", rejection_reason
        )
        valid_rows = parsed_rows.where("reason IS NULL").select(
            "file_id", "line_no", *POSTING_COLUMNS
        )
        deduplicated_rows = first_per_key(
            valid_rows, ["job_id"], ["file_id", "line_no"]
        )
        new_rows = deduplicated_rows.join(
            tx.read(target.entries), "job_id", "left_anti"
        )
        target.append(load, new_rows.withColumn("updated_at", utc_now()))

        rejected_rows = parsed_rows.where("reason IS NOT NULL").select(
            "file_id", "line_no", "reason", "line_text"
        )
        fragments = records.where("is_fragment").select(
            "file_id", "record_no", lit(FRAGMENT_REASON), "record_text"
        )
        quarantined_rows = rejected_rows.union(fragments).toDF(*QUARANTINE.schema.names)
        quarantined_rows, observation = observe_metrics(
            quarantined_rows, rejected=count_if(col("reason") != FRAGMENT_REASON)
        )
        tx.merge(QUARANTINE, quarantined_rows)
        report.rejected += observation.get["rejected"]
        report.ignored = report.pending_rows - report.inserted - report.rejected
    return report


def load_search_files(
    spark: SparkSession,
    files: str,
    offsets_path: str | None,
    table_path: str,
    database: Database | None = None,
) -> LoadReport:
    """Incrementally load new and appended export files into the table at `table_path`."""
    target = SourceTable(spark, table_path, SEARCH, database)
    exports = target.unfinished(Exports.at(spark, files), offsets_path)
    with temporary_tables():
        return (
            load_search_exports(exports, target, offsets_path)
            if exports.paths
            else LoadReport()
        )
