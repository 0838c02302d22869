"""DuckDB queries for the expected output of the streaming jobs after all messages are consumed."""

from __future__ import annotations

from boardflow.functions.sql import BUDGETS, fits, sink_columns, sink_projection
from boardflow.operators.sql import (
    ARRIVAL_ORDER_SQL,
    CHANGES_CTE,
    IMAGE_FIELD_TEMPLATE,
    STREAMED_EVENTS_CTE,
    latest_valid_changes_cte,
)
from boardflow.replication.sql import NULLIFY_NON_FINITE_PAY
from boardflow.reports.sql import sessionize_sql
from boardflow.schemas import CAPTURED_TABLES, SEARCH, TRACKING, CapturedTable


def _message_outcomes_sql(table: CapturedTable, sink_relation: str) -> str:
    """Build a subquery that projects each message in the table's topic to a sink row with its insert outcome."""
    return f"""(
    SELECT *, CASE WHEN {table.key} IS NULL THEN 'no_row' WHEN NOT {fits(table)} THEN 'too_long'
        WHEN {table.key} IN (SELECT {table.key} FROM {sink_relation})
            OR row_number() OVER (PARTITION BY {table.key}, {fits(table)} ORDER BY {ARRIVAL_ORDER_SQL}) > 1 THEN 'key_exists'
        ELSE 'inserted' END AS outcome
    FROM (SELECT {ARRIVAL_ORDER_SQL}, {sink_projection(table, IMAGE_FIELD_TEMPLATE)} FROM messages WHERE topic = '{table.topic}')
)"""


def _appended_sink_sql(table: CapturedTable, sink_relation: str) -> str:
    return f"""
WITH {CHANGES_CTE}
SELECT {sink_columns(table)} FROM {sink_relation}
UNION ALL
SELECT {sink_columns(table)} FROM {_message_outcomes_sql(table, sink_relation)} WHERE outcome = 'inserted'"""


def _outcome_counts_sql(table: CapturedTable) -> str:
    outcomes = ("no_row", "too_long", "key_exists", "inserted")
    return f"""
SELECT '{table.topic}' AS topic, count(*) AS messages,
    {", ".join(f"count(*) FILTER (outcome = '{name}') AS {name}" for name in outcomes)},
    inserted + (SELECT count(*) FROM {table.sink_name}) AS sink_rows
FROM {_message_outcomes_sql(table, table.sink_name)}"""


SEARCH_STREAM_TO_SINK_SQL = _appended_sink_sql(SEARCH, "search_sink")

TRACKING_STREAM_TO_SINK_SQL = _appended_sink_sql(TRACKING, "tracking_sink")

SEARCH_STREAM_TO_DATABASE_SQL = f"""
SELECT * {NULLIFY_NON_FINITE_PAY} FROM ({_appended_sink_sql(SEARCH, f"(SELECT * FROM search_sink WHERE {fits(SEARCH)})")})"""

BOTH_STREAMS_RUN_SQL = f"WITH {CHANGES_CTE} {' UNION ALL '.join(map(_outcome_counts_sql, CAPTURED_TABLES))}"

STREAM_SEARCH_MIRROR_SQL = f"""
WITH {latest_valid_changes_cte(SEARCH)} SELECT {sink_columns(SEARCH)}, lsn AS last_lsn FROM deciding WHERE op <> 'd'"""

STREAM_CATEGORY_COUNTS_SQL = f"""
WITH {CHANGES_CTE}
SELECT image ->> 'minor_category' AS minor_category, count(*) AS job_count
FROM (SELECT * FROM posting_changes QUALIFY lsn = max(lsn) OVER (PARTITION BY row_key)) WHERE op <> 'd' GROUP BY 1"""

STREAM_CHANGE_DEDUP_SQL = (
    f"WITH {CHANGES_CTE} SELECT topic, row_key, lsn, op, commit_time FROM changes"
)

STREAM_CAMPAIGN_WINDOWS_SQL = f"""
WITH {STREAMED_EVENTS_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, epoch_ms(ms)) AS window_start, campaign_id, count(*) AS event_count,
    count(*) FILTER (is_click) AS click_count, count(*) FILTER (is_conversion) AS conversions,
    sum(charge)::double AS spend
FROM streamed WHERE ms IS NOT NULL GROUP BY ALL"""

STREAM_TRENDING_JOBS_SQL = f"""
WITH {STREAMED_EVENTS_CTE}
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, job_id)::int AS place,
    job_id, count(*) AS click_count
FROM (
    SELECT job_id, epoch_ms((ms // 900000 - unnest([0, 1, 2, 3])) * 900000) AS window_start
    FROM streamed WHERE is_click AND job_id IS NOT NULL AND ms IS NOT NULL
) GROUP BY window_start, job_id QUALIFY place <= 3"""

STREAM_VISITOR_SESSIONS_SQL = f"""
WITH {STREAMED_EVENTS_CTE}
SELECT uid, session_start, session_end, event_count, click_count FROM ({sessionize_sql("streamed")})"""

STREAM_TRACKING_ENRICH_SQL = f"""
WITH {STREAMED_EVENTS_CTE}
SELECT uuid, lsn, e.job_id, custom_track, epoch_ms(ms) AS event_time, p.job_id IS NOT NULL AS job_found,
    title, company_name, city_name, minor_category
FROM streamed e LEFT JOIN search_by_jobid p ON e.job_id = p.job_id"""

STREAM_CLICK_CONVERSIONS_SQL = f"""
WITH {STREAMED_EVENTS_CTE}
SELECT c.uuid AS click_uuid, c.lsn AS click_lsn, v.uuid AS conversion_uuid, v.lsn AS conversion_lsn, uid, job_id,
    c.publisher_id, v.ms - c.ms AS delay_ms
FROM streamed c JOIN streamed v USING (uid, job_id)
WHERE c.is_click AND v.is_conversion AND v.ms - c.ms BETWEEN 0 AND 3600000"""

STREAM_BUDGET_ALERTS_SQL = f"""
WITH {STREAMED_EVENTS_CTE}, {BUDGETS},
running AS (
    SELECT *, sum(charge) OVER (PARTITION BY campaign_id ORDER BY {ARRIVAL_ORDER_SQL}) AS spent FROM streamed WHERE is_click
),
thresholds AS (SELECT *, unnest([80, 100]) AS threshold_pct FROM budgets WHERE budget > 0)
SELECT campaign_id, threshold_pct, uuid AS click_uuid, msg_time AS alert_time, spent::double AS total_spend,
    budget::double AS budget
FROM running JOIN thresholds USING (campaign_id) WHERE 100 * spent >= threshold_pct * thresholds.budget
QUALIFY row_number() OVER (PARTITION BY campaign_id, threshold_pct ORDER BY {ARRIVAL_ORDER_SQL}) = 1"""

STREAM_LATE_EVENTS_SQL = f"""
WITH {STREAMED_EVENTS_CTE}
SELECT partition_no, msg_offset, uuid, epoch_ms(ms) AS event_time, epoch_ms(mark) AS high_mark, mark - ms AS behind_ms
FROM (SELECT *, max(ms) OVER (PARTITION BY partition_no ORDER BY {ARRIVAL_ORDER_SQL}) AS mark FROM streamed)
WHERE mark - ms > 600000"""

# Omits the `batches` column, whose value is unspecified.
STREAM_RATE_LIMITED_CATCHUP_SQL = f"""
WITH {CHANGES_CTE}
SELECT topic, partition_no, count(*) AS messages, count(image_key) AS decoded_rows,
    min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset
FROM messages GROUP BY ALL"""

LIVE_SINK_DASHBOARD_SQL = f"""
SELECT minor_category, count(*) FILTER (job_id IN (SELECT job_id FROM search_sink)) AS first_count,
    count(*) AS job_count
FROM ({SEARCH_STREAM_TO_SINK_SQL}) GROUP BY 1 ORDER BY job_count DESC"""
