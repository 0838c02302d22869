"""DuckDB SQL equivalents of the ingest jobs, run against tables of numbered lines."""

from __future__ import annotations

from boardflow.functions.sql import split_csv_fields, strip_whitespace
from boardflow.functions.text import NA_TOKENS
from boardflow.schemas import EVENT_COLUMNS, POSTING_COLUMNS

BAR_NAMES = "list_transform(string_split(header, '|'), lambda name: rtrim(name, ';'))"
_IS_UNKNOWN_COLUMN = (
    f"name <> '' AND NOT starts_with(name, 'Unnamed') AND name NOT IN {POSTING_COLUMNS}"
)
_STORED_OFFSET = rf"""CASE WHEN coalesce({strip_whitespace("offset_text")}, '') = '' THEN 0
    WHEN regexp_full_match({strip_whitespace("offset_text")}, '\d{{1,18}}') THEN {strip_whitespace("offset_text")}::bigint END"""


def numbered_rows(table: str) -> str:
    """Build a subquery of non-blank lines with their file's header and stored offset. The header is row_no 0."""
    return rf"""(
    SELECT file_id, line_no, text, first(text) OVER file AS header, row_number() OVER file - 1 AS row_no,
        {_STORED_OFFSET} AS stored_offset
    FROM {table} AS lines(file_id, line_no, text) LEFT JOIN load_offsets USING (file_id)
    WHERE regexp_matches(text, '[^\x00-\x20]')
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
)"""


# CTEs that parse well-formed data rows into posting columns, skipping files with an invalid header.
POSTING_RECORDS = f"""
split_records AS (
    SELECT *, {split_csv_fields("header")} AS names,
        list_transform({split_csv_fields("text")}, lambda v: if(v IN {NA_TOKENS}, NULL, v)) AS fields
    FROM {numbered_rows("search_csv_records")} WHERE row_no > 0
),
posting_records AS (
    SELECT {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in POSTING_COLUMNS)},
        file_id, line_no AS record_no, row_no > stored_offset AS is_pending
    FROM split_records
    WHERE 'job_id' IN names AND len(list_filter(names, lambda name: {_IS_UNKNOWN_COLUMN})) = 0
        AND len(fields) <= len(names)
)"""

FILE_HEADER_AUDIT_SQL = f"""
WITH headers AS (
    SELECT 'tracking' AS file_kind, file_id, {BAR_NAMES} AS names, {list(EVENT_COLUMNS)} AS expected,
        list_filter(names, lambda name: name NOT IN {EVENT_COLUMNS}) AS unknown
    FROM {numbered_rows("tracking_pipe_lines")} WHERE row_no = 0
    UNION ALL
    SELECT 'search', file_id, {split_csv_fields("header")} AS names, {list(POSTING_COLUMNS)},
        list_filter(names, lambda name: {_IS_UNKNOWN_COLUMN})
    FROM {numbered_rows("search_csv_records")} WHERE row_no = 0
)
SELECT file_kind, file_id, len(names)::int AS field_count,
    if(names IS NULL, NULL, array_to_string(list_sort(list_filter(expected, lambda c: c NOT IN names)), ','))
        AS missing_columns,
    array_to_string(list_sort(list_distinct(unknown)), ',') AS unknown_columns
FROM headers"""


def _backlog_sql(file_kind: str, table: str) -> str:
    return f"""
SELECT '{file_kind}' AS file_kind, file_id, coalesce(last_row, 0) AS data_rows, {_STORED_OFFSET} AS stored_offset,
    CASE sign(data_rows - stored_offset) WHEN 1 THEN 'pending' WHEN 0 THEN 'done' WHEN -1 THEN 'past_end'
        ELSE 'corrupt' END AS progress,
    if(stored_offset IS NULL, NULL, greatest(data_rows - stored_offset, 0)) AS pending_rows, next_no
FROM (SELECT DISTINCT file_id FROM {table}) LEFT JOIN load_offsets USING (file_id) LEFT JOIN (
    SELECT file_id, max(row_no) AS last_row, min(line_no) FILTER (row_no > stored_offset) AS next_no
    FROM {numbered_rows(table)} GROUP BY 1
) USING (file_id)"""


LOAD_BACKLOG_SQL = f"{_backlog_sql('tracking', 'tracking_pipe_lines')} UNION ALL {_backlog_sql('search', 'search_csv_records')}"

TRACKING_SHIFTED_ROWS_SQL = f"""
SELECT file_id, line_no, len(string_split(header, '|'))::int AS header_fields,
    len(string_split(text, '|'))::int AS row_fields,
    if(row_fields > header_fields, array_to_string(string_split(text, '|')[header_fields + 1:], '|'), NULL)
        AS lost_text
FROM {numbered_rows("tracking_pipe_lines")} WHERE row_fields <> header_fields"""

SEARCH_KEY_VIOLATIONS_SQL = f"""
WITH {POSTING_RECORDS},
keys AS (
    SELECT job_id, count(*) AS records, count(DISTINCT [{", ".join(POSTING_COLUMNS)}]) AS variants,
        coalesce(job_id IN (SELECT job_id FROM search_by_jobid), false) AS already_stored,
        min([file_id, record_no])[1] AS first_file_id, min([file_id, record_no])[2] AS first_record_no
    FROM posting_records WHERE is_pending GROUP BY job_id
)
SELECT * FROM keys WHERE job_id IS NULL OR records > 1 OR already_stored"""
