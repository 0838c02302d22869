"""DuckDB reference queries for the history jobs."""

from __future__ import annotations

from boardflow.functions.sql import TIMED_EVENTS, sink_projection
from boardflow.operators.sql import CHANGES_CTE, IMAGE_FIELD_TEMPLATE, image_fields_sql
from boardflow.schemas import POSTING_COLUMNS, SEARCH

_TRACKED_COLUMNS = [
    "title",
    "minor_category",
    "city_name",
    "pay_from",
    "pay_to",
    "bid",
    "status",
]
_VALUE_COLUMNS = list(POSTING_COLUMNS[1:])
_BY_LSN = "WINDOW by_lsn AS (PARTITION BY row_key ORDER BY lsn)"

SEARCH_VERSION_HISTORY_SQL = f"""
WITH {CHANGES_CTE},
tracked AS (SELECT row_key, lsn, op, commit_time, {image_fields_sql(_TRACKED_COLUMNS)} FROM posting_changes),
turns AS (
    SELECT *, op <> 'd' AND (coalesce(lag(op) OVER by_lsn, 'd') = 'd'
        OR lag([{", ".join(_TRACKED_COLUMNS)}]) OVER by_lsn IS DISTINCT FROM [{", ".join(_TRACKED_COLUMNS)}]) AS opens
    FROM tracked {_BY_LSN} QUALIFY opens OR op = 'd'
)
SELECT row_key AS job_id, count(*) FILTER (opens) OVER by_lsn AS version_no, {", ".join(_TRACKED_COLUMNS)},
    lsn AS from_lsn, lead(lsn) OVER by_lsn AS to_lsn,
    commit_time AS valid_from, lead(commit_time) OVER by_lsn AS valid_to
FROM turns {_BY_LSN} QUALIFY opens"""

SEARCH_COLUMN_CHANGES_SQL = f"""
WITH {CHANGES_CTE},
updates AS (
    SELECT *, lag(image) OVER by_lsn AS old_image FROM posting_changes {_BY_LSN}
    QUALIFY op = 'u' AND lag(op) OVER by_lsn <> 'd'
)
SELECT row_key AS job_id, lsn, column_name, commit_time,
    old_image ->> column_name AS old_value, image ->> column_name AS new_value
FROM (SELECT *, unnest({_VALUE_COLUMNS}) AS column_name FROM updates)
WHERE old_value IS DISTINCT FROM new_value
    AND old_value IS DISTINCT FROM '__unavailable_value' AND new_value IS DISTINCT FROM '__unavailable_value'"""

CHANGE_SEQUENCE_ANOMALIES_SQL = f"""
WITH {CHANGES_CTE}
SELECT row_key AS job_id, lsn,
    CASE WHEN previous_op <> 'd' THEN if(op = 'c', 'create_over_row', NULL)
        WHEN op = 'u' THEN 'update_without_row' WHEN op = 'd' THEN 'delete_without_row' END AS anomaly,
    previous_op, previous_lsn
FROM (
    SELECT *, lag(op) OVER by_lsn AS previous_op, lag(lsn) OVER by_lsn AS previous_lsn
    FROM posting_changes {_BY_LSN}
) WHERE anomaly IS NOT NULL"""

SEARCH_STATE_AS_OF_SQL = f"""
WITH {CHANGES_CTE}
SELECT {sink_projection(SEARCH, IMAGE_FIELD_TEMPLATE)}, lsn, commit_time FROM posting_changes
WHERE commit_time < '2025-03-22' QUALIFY lsn = max(lsn) OVER (PARTITION BY row_key) AND op <> 'd'"""

SEARCH_FULL_ROW_REBUILD_SQL = f"""
WITH {CHANGES_CTE},
since_delete AS (
    SELECT * FROM posting_changes
    QUALIFY lsn > coalesce(max(lsn) FILTER (op = 'd') OVER (PARTITION BY row_key), -1)
),
cells AS (
    SELECT row_key, name, max(lsn) AS last_lsn,
        arg_max([image ->> name], lsn) FILTER ((image ->> name) IS DISTINCT FROM '__unavailable_value') AS found
    FROM (SELECT *, unnest({_VALUE_COLUMNS}) AS name FROM since_delete) GROUP BY ALL
)
SELECT row_key AS job_id, {", ".join(f"max(found[1]) FILTER (name = '{name}') AS {name}" for name in _VALUE_COLUMNS)},
    max(last_lsn) AS last_lsn, bool_and(found IS NOT NULL) AS is_complete
FROM cells GROUP BY row_key"""

CATEGORY_COUNTS_DAILY_SQL = f"""
WITH {CHANGES_CTE},
standing AS (
    SELECT day::date AS count_day, image ->> 'minor_category' AS minor_category
    FROM generate_series(DATE '2025-03-03', DATE '2025-04-01', INTERVAL 1 DAY) AS days(day)
    JOIN posting_changes ON commit_time < day + INTERVAL 1 DAY
    QUALIFY lsn = max(lsn) OVER (PARTITION BY day, row_key) AND op <> 'd'
)
SELECT count_day, minor_category, count(*) AS job_count FROM standing GROUP BY ALL"""

TRACKING_ENRICH_AS_OF_SQL = f"""
WITH {CHANGES_CTE}, {TIMED_EVENTS}
SELECT uuid, job_id, epoch_ms(ms) AS event_time, bid AS charged_bid,
    CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'd' THEN 'deleted' ELSE 'live' END AS posting_state,
    lsn AS posting_lsn, if(op = 'd', NULL, image ->> 'bid') AS posting_bid,
    if(op = 'd', NULL, image ->> 'status') AS status,
    if(op = 'd', NULL, image ->> 'minor_category') AS minor_category
FROM timed LEFT JOIN posting_changes ON row_key = job_id AND commit_ms <= ms
WHERE is_click QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY lsn DESC) = 1"""

JOB_KEY_LINEAGE_SQL = f"""
WITH RECURSIVE {CHANGES_CTE},
renumberings AS (
    SELECT d.lsn, d.row_key AS old_job_id, c.row_key AS new_job_id,
        (SELECT min(n.lsn) FROM posting_changes n WHERE n.row_key = c.row_key AND n.op = 'd' AND n.lsn > c.lsn)
            AS next_delete
    FROM posting_changes d JOIN posting_changes c ON d.lsn = c.lsn AND d.op = 'd' AND c.op = 'c'
    WHERE d.lsn IN (SELECT lsn FROM posting_changes GROUP BY lsn HAVING count(*) = 2)
),
walk AS (
    SELECT lsn, old_job_id, new_job_id, new_job_id AS final_job_id, 1::bigint AS hops, next_delete
    FROM renumberings
    UNION ALL
    SELECT w.lsn, w.old_job_id, w.new_job_id, r.new_job_id, hops + 1, r.next_delete
    FROM walk w JOIN renumberings r ON r.lsn = w.next_delete
)
SELECT * EXCLUDE (next_delete), next_delete IS NULL AS still_live FROM walk
QUALIFY hops = max(hops) OVER (PARTITION BY lsn)"""
