"""DuckDB SQL equivalents of the data quality audits."""

from __future__ import annotations

from boardflow.functions.sql import (
    TIMED_EVENTS,
    parse_float,
    sink_columns,
    sink_projection,
)
from boardflow.operators.sql import ARRIVAL_ORDER_SQL, CHANGES_CTE, IMAGE_FIELD_TEMPLATE
from boardflow.schemas import (
    CAPTURED_TABLES,
    EVENT_COLUMNS,
    POSTING_COLUMNS,
    SEARCH,
    TRACKING,
    CapturedTable,
)

_OP_COUNTS = (
    "count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates, "
    "count(*) FILTER (op = 'd') AS deletes"
)

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, partition_no, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count, lag(msg_time) OVER w AS time_before, msg_time AS time_after
FROM change_messages WINDOW w AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing_count > 0"""

TOPIC_DELIVERY_HEALTH_SQL = f"""
WITH {CHANGES_CTE},
judged AS (
    SELECT topic, partition_no, msg_offset, delivery_no,
        lsn < max(lsn) OVER (PARTITION BY topic, row_key ORDER BY {ARRIVAL_ORDER_SQL}) AS overtaken
    FROM deliveries
)
SELECT topic, partition_no, msg_time::date AS msg_day, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::bigint AS value_bytes, count(delivery_no) AS deliveries,
    count(*) FILTER (delivery_no > 1) AS redeliveries, count(*) FILTER (overtaken) AS out_of_order
FROM messages LEFT JOIN judged USING (topic, partition_no, msg_offset) GROUP BY ALL"""

REPLICATION_LAG_HOURLY_SQL = f"""
WITH {CHANGES_CTE},
hours AS (
    SELECT topic, date_trunc('hour', commit_time) AS commit_hour, {_OP_COUNTS},
        list_sort(list(epoch_us(msg_time) // 1000 - commit_ms)) AS lags
    FROM changes WHERE op <> 'r' GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS p50_ms, lags[(95 * len(lags) + 99) // 100] AS p95_ms,
    lags[-1] AS max_ms
FROM hours"""

SOURCE_TRANSACTIONS_SQL = f"""
WITH {CHANGES_CTE}
SELECT tx_id, {_OP_COUNTS}, count(DISTINCT topic)::int AS tables_touched, min(lsn) AS first_lsn,
    max(lsn) AS last_lsn, max(commit_time) AS commit_time,
    (epoch_us(max(msg_time)) - epoch_us(min(msg_time))) // 1000 AS delivery_span_ms
FROM changes WHERE op <> 'r' AND tx_id IS NOT NULL GROUP BY tx_id"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {CHANGES_CTE},
members AS (
    SELECT topic, msg_time, field_name, json_type(image -> field_name) AS kind
    FROM (SELECT *, unnest(json_keys(image)) AS field_name FROM messages)
)
SELECT topic, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    field_name IN if(topic = '{SEARCH.topic}', {SEARCH.source_schema.names}, {TRACKING.source_schema.names})
        AS is_known
FROM members GROUP BY ALL"""


def _append_only_loss_sql(table: CapturedTable) -> str:
    return f"""(
WITH found AS (
    SELECT topic, row_key, lsn, op, row({sink_columns(table)}) AS content FROM (
        SELECT topic, row_key, lsn, op, {sink_projection(table, IMAGE_FIELD_TEMPLATE)} FROM changes WHERE topic = '{table.topic}'
    ) QUALIFY lsn >= min(lsn) FILTER (op <> 'd') OVER (PARTITION BY row_key)
)
SELECT topic, row_key, if(arg_max(op, lsn) = 'd', 'deleted', 'stale') AS loss, min(lsn) AS kept_lsn,
    max(lsn) AS last_lsn, count(*) - 1 AS ignored_changes
FROM found GROUP BY topic, row_key
HAVING loss = 'deleted' OR arg_min(content, lsn) IS DISTINCT FROM arg_max(content, lsn))"""


APPEND_ONLY_LOSS_SQL = f"WITH {CHANGES_CTE} {' UNION ALL '.join(map(_append_only_loss_sql, CAPTURED_TABLES))}"

SINK_LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, {table.key} AS row_key, '{name}' AS column_name,
    length({name})::int AS char_count, {limit} AS max_chars
FROM {table.name} WHERE length({name}) > {limit}"""
    for table in CAPTURED_TABLES
    for name, limit in table.sink_limits.items()
)

PAY_TEXT_AUDIT_SQL = f"""
WITH readings AS (
    SELECT job_id, pay_from AS pay_from_text, pay_to AS pay_to_text,
        {parse_float("pay_from")} AS low, {parse_float("pay_to")} AS high
    FROM search_by_jobid
)
SELECT job_id,
    CASE WHEN (pay_from_text IS NOT NULL AND isfinite(low) IS NOT TRUE)
            OR (pay_to_text IS NOT NULL AND isfinite(high) IS NOT TRUE) THEN 'unreadable'
        WHEN low < 0 OR high < 0 THEN 'negative' WHEN low > high THEN 'reversed' END AS problem,
    pay_from_text, pay_to_text, if(isfinite(low), low, NULL) AS pay_from, if(isfinite(high), high, NULL) AS pay_to
FROM readings WHERE problem IS NOT NULL"""

SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(*) FILTER ({name} = '') AS empty_count,
    count(DISTINCT {name}) AS distinct_count,
    min(length({name}))::int AS min_length, max(length({name}))::int AS max_length
FROM {table}"""
    for table, column_names in (
        (SEARCH.name, POSTING_COLUMNS),
        (TRACKING.name, TRACKING.source_schema.names),
    )
    for name in column_names
)

ORPHAN_TRACKING_JOBS_SQL = f"""
WITH {TIMED_EVENTS}
SELECT job_id, count(*) AS event_count, count(*) FILTER (is_click) AS click_count, sum(charge)::double AS spend,
    epoch_ms(max(ms)) AS last_event_time, job_id IN (SELECT job_id FROM search_by_jobid_prior) AS in_prior
FROM page_events ANTI JOIN search_by_jobid USING (job_id) WHERE job_id IS NOT NULL GROUP BY job_id"""

TRACKING_RELOAD_DEDUP_SQL = f"""
SELECT uuid, updated_at, job_id, custom_track, ts, count(*) OVER copies AS copies
FROM tracking_events WINDOW copies AS (PARTITION BY {", ".join(EVENT_COLUMNS)})
QUALIFY row_number() OVER (copies ORDER BY updated_at NULLS LAST, uuid) = 1"""
