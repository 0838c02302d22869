"""Tests for repairing, auditing and loading export files."""

import uuid
from dataclasses import replace

import pytest

from boardflow.ingest import audits, sql
from boardflow.ingest.quote_aware import QUARANTINED_LINES, load_quoted_files
from boardflow.ingest.realign import realign_rows
from boardflow.schemas import EVENT_COLUMNS, OFFSET_SCHEMA, TRACKING
from boardflow.sinks.store import Store
from boardflow.sources.dataset import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, job_name
from tests.samples import create_df, lines, write_files

SQL_EQUIVALENTS = [
    (audits.file_header_audit, sql.FILE_HEADER_AUDIT_SQL),
    (audits.load_backlog, sql.LOAD_BACKLOG_SQL),
    (audits.tracking_shifted_rows, sql.TRACKING_SHIFTED_ROWS_SQL),
    (audits.search_key_violations, sql.SEARCH_KEY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize(("job", "statement"), SQL_EQUIVALENTS, ids=job_name)
def test_job_matches_sql(spark, medium_data, job, statement):
    assert_matches_sql(job(spark, medium_data), medium_data, statement)


def test_quote_aware_load_preserves_quoted_commas(spark, tmp_path):
    files = {
        "1.csv": 'dt,job_id;;;\n "" ,1\n"""Cook, nights"", 2 ;;;";\n"a|b",\ncut\n',
        "2.csv": 'dt,"job_id\nx,3\n',
    }
    loaded_df = load_quoted_files(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "table")
    )
    assert_same_rows(
        loaded_df.select("line_no", "dt", "job_id"),
        [(3, "Cook, nights", "2"), (4, "a|b", None)],
    )
    assert_same_rows(
        Store(spark, str(tmp_path / "table")).read(QUARANTINED_LINES),
        [
            (1, 2, "not well-formed", ' "" ,1'),
            (1, 5, "fewer fields than the header", "cut"),
            (2, 2, "header is not well-formed", "x,3"),
        ],
    )


def test_reports_progress_for_blank_finished_and_corrupt_files(spark):
    file_lines = ["h", "a", "", "b", "c"]
    lines_df = lines(
        spark,
        {1: ["", " "], 2: file_lines, 3: file_lines, 4: file_lines, 5: file_lines},
    )
    offsets_df = create_df(
        spark, OFFSET_SCHEMA, [(2, " 001"), (3, "3"), (4, "4"), (5, "1.0"), (99, "1")]
    )
    assert_same_rows(
        audits.get_file_progress(lines_df, offsets_df),
        [
            (1, 0, 0, "done", 0, None),
            (2, 3, 1, "pending", 2, 4),
            (3, 3, 3, "done", 0, None),
            (4, 3, 4, "past_end", 0, None),
            (5, 3, None, "corrupt", None, None),
        ],
    )


def test_realigning_shifted_rows_restores_original_events(spark, medium_data):
    originals = (
        read_table(spark, medium_data, TRACKING.name).select(*EVENT_COLUMNS).collect()
    )
    # Simulate corruption by replacing every comma with a pipe, as the repair step does.
    corrupted = [
        "|".join(value or "" for value in row).replace(",", "|")
        for row in (EVENT_COLUMNS, *originals)
    ]
    realigned = realign_rows(lines(spark, {1: corrupted})).collect()

    def is_restored(row):
        expected = [
            (value or "").removeprefix('"').removesuffix('"').strip()
            for value in originals[row.line_no - 2]
        ]
        return [row[name] or "" for name in EVENT_COLUMNS] == expected

    assert (
        len(realigned)
        == sum(line.count("|") >= len(EVENT_COLUMNS) for line in corrupted)
        > 1000
    )
    assert sum(map(is_restored, realigned)) >= 0.99 * len(realigned)


def test_extra_trailing_fields_are_reported_separately(spark):
    aligned = [f"Cook {i}|{i}|390x664" for i in range(10, 30)]
    realigned_df = realign_rows(
        lines(spark, {1: ["dt|job_id|vp", *aligned, "Cook 12| nights|12|390x664|x|y"]})
    )
    result_df = realigned_df.select(
        "dt", "job_id", "vp", "rejoined_columns", "trailing_text"
    )
    assert_same_rows(result_df, [("Cook 12, nights", "12", "390x664", "dt", "x|y")])
