"""DuckDB common table expressions (CTEs) for messages, deliveries, changes and streamed events."""

from __future__ import annotations

from collections.abc import Iterable

from boardflow.functions.sql import DERIVED_EVENT_COLUMNS, fits, sink_projection
from boardflow.schemas import SEARCH, TRACKING, CapturedTable

ARRIVAL_ORDER_SQL = "msg_time, partition_no, msg_offset"
IMAGE_FIELD_TEMPLATE = "(image ->> '{}')"


def image_fields_sql(names: Iterable[str]) -> str:
    return ", ".join(f"{IMAGE_FIELD_TEMPLATE.format(name)} AS {name}" for name in names)


def _json_integer_sql(name: str) -> str:
    path = f"'$.payload.source.{name}'"
    return f"if(json_type(doc, {path}) IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> {path} AS bigint), NULL)"


CHANGES_CTE = f"""
texts AS MATERIALIZED (
    SELECT DISTINCT *, try(decode(msg_value)) AS text, if(topic = '{SEARCH.topic}', 'job_id', 'uuid') AS key_column
    FROM change_messages WHERE topic IN ('{SEARCH.topic}', '{TRACKING.topic}')
),
documents AS MATERIALIZED (SELECT *, if(json_valid(text), text, NULL)::json AS doc FROM texts),
messages AS MATERIALIZED (
    SELECT *,
        if(json_type(doc, '$.payload.after') = 'OBJECT', doc -> '$.payload.after', NULL) AS image,
        doc ->> ('$.payload.after.' || key_column) AS image_key,
        doc ->> '$.payload.op' AS op,
        {_json_integer_sql("lsn")} AS lsn, {_json_integer_sql("ts_ms")} AS commit_ms, {_json_integer_sql("txId")} AS tx_id,
        if(op = 'd', doc ->> ('$.payload.before.' || key_column), image_key) AS row_key
    FROM documents
),
deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY topic, row_key, lsn ORDER BY {ARRIVAL_ORDER_SQL}) AS delivery_no
    FROM messages
    WHERE op IN ('r', 'c', 'u', 'd') AND lsn >= 0 AND commit_ms >= 1e12 AND commit_ms < 1e13 AND row_key IS NOT NULL
),
changes AS (SELECT *, epoch_ms(commit_ms) AS commit_time FROM deliveries WHERE delivery_no = 1),
posting_changes AS (SELECT * FROM changes WHERE topic = '{SEARCH.topic}')"""

STREAMED_EVENTS_CTE = f"""{CHANGES_CTE},
streamed AS (
    SELECT *, {DERIVED_EVENT_COLUMNS} FROM (
        SELECT lsn, {ARRIVAL_ORDER_SQL},
            {image_fields_sql(["uuid", "uid", "job_id", "campaign_id", "publisher_id", "custom_track", "bid", "ts"])}
        FROM changes WHERE topic = '{TRACKING.topic}' AND op IN ('c', 'r')
    )
)"""


def latest_valid_changes_cte(table: CapturedTable) -> str:
    """Build CTEs that select each key's latest change among deletes and rows within the sink's length limits."""
    return f"""{CHANGES_CTE},
deciding AS (
    SELECT * FROM (SELECT row_key, op, lsn, {sink_projection(table, IMAGE_FIELD_TEMPLATE)} FROM changes WHERE topic = '{table.topic}')
    WHERE op = 'd' OR {fits(table)}
    QUALIFY lsn = max(lsn) OVER (PARTITION BY row_key)
)"""
