"""DuckDB SQL equivalents of the replication jobs."""

from __future__ import annotations

from boardflow.functions.sql import epoch_ms, fits, sink_columns, sink_projection
from boardflow.operators.sql import latest_valid_changes_cte
from boardflow.schemas import SEARCH, TRACKING, CapturedTable

# Replace NaN and infinite pay values with NULL to match how the database stores search sink rows.
NULLIFY_NON_FINITE_PAY = "REPLACE (if(isfinite(pay_from), pay_from, NULL) AS pay_from, if(isfinite(pay_to), pay_to, NULL) AS pay_to)"
_SOURCE_ROWS_CTE = f"source AS (SELECT *, {fits(SEARCH)} AS fits FROM (SELECT {sink_projection(SEARCH)} FROM search_by_jobid))"


def _merged_sink_sql(table: CapturedTable) -> str:
    return f"""
WITH {latest_valid_changes_cte(table)}
SELECT {sink_columns(table)}, lsn AS last_lsn FROM deciding WHERE op <> 'd'
UNION ALL
SELECT {sink_columns(table)}, NULL FROM {table.sink_name} WHERE {table.key} NOT IN (SELECT row_key FROM deciding)"""


def _differing_columns_sql(table: CapturedTable) -> str:
    diff_exprs = ", ".join(
        f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
        for name in table.sink_columns
    )
    return f"concat_ws(',', {diff_exprs})"


SEARCH_APPLY_CHANGES_SQL = _merged_sink_sql(SEARCH)

TRACKING_APPLY_CHANGES_SQL = _merged_sink_sql(TRACKING)

SEARCH_SINK_RECONCILE_SQL = f"""
WITH {_SOURCE_ROWS_CTE}
SELECT coalesce(a.job_id, b.job_id) AS job_id,
    CASE WHEN a.job_id IS NULL THEN 'extra' WHEN b.job_id IS NOT NULL THEN 'different'
        WHEN fits THEN 'missing' ELSE 'too_long' END AS finding,
    if(finding = 'different', {_differing_columns_sql(SEARCH)}, NULL) AS differing_columns
FROM source a FULL JOIN search_sink b ON a.job_id = b.job_id WHERE {_differing_columns_sql(SEARCH)} <> ''"""

TRACKING_SINK_RECONCILE_DAILY_SQL = f"""
SELECT epoch_ms({epoch_ms("if(a.uuid IS NULL, b.ts, a.ts)")})::date AS event_day,
    count(*) FILTER ({_differing_columns_sql(TRACKING)} = '') AS matching,
    count(*) FILTER (a.uuid = b.uuid AND {_differing_columns_sql(TRACKING)} <> '') AS different,
    count(*) FILTER (b.uuid IS NULL) AS missing, count(*) FILTER (a.uuid IS NULL) AS extra
FROM tracking_events a FULL JOIN tracking_sink b ON a.uuid = b.uuid GROUP BY 1"""

SEARCH_SINK_RESYNC_SQL = f"""
WITH {_SOURCE_ROWS_CTE}
SELECT a.* EXCLUDE (fits),
    CASE WHEN b.job_id IS NULL THEN 'inserted' WHEN {_differing_columns_sql(SEARCH)} <> '' THEN 'updated' ELSE 'kept' END
        AS outcome
FROM source a LEFT JOIN search_sink b ON a.job_id = b.job_id WHERE fits
UNION ALL
SELECT {sink_columns(SEARCH)}, 'kept' FROM search_sink WHERE job_id IN (SELECT job_id FROM source WHERE NOT fits)"""

TRACKING_SINK_BACKFILL_SQL = f"""
SELECT {sink_columns(TRACKING)} FROM tracking_events ANTI JOIN tracking_sink USING (uuid) WHERE {fits(TRACKING)}"""

SINK_DATABASE_APPEND_SQL = f"""
WITH {_SOURCE_ROWS_CTE}, stored AS (SELECT {sink_columns(SEARCH)} FROM search_sink WHERE {fits(SEARCH)})
SELECT * {NULLIFY_NON_FINITE_PAY}, true AS stamped FROM (
    SELECT * FROM stored
    UNION ALL
    SELECT {sink_columns(SEARCH)} FROM source ANTI JOIN stored USING (job_id) WHERE fits
)"""

SINK_DATABASE_APPLY_CHANGES_SQL = f"""
SELECT * EXCLUDE (last_lsn) {NULLIFY_NON_FINITE_PAY} FROM ({SEARCH_APPLY_CHANGES_SQL}) WHERE {fits(SEARCH)}"""
