"""DuckDB reference queries for the capture jobs."""

from __future__ import annotations

from boardflow.operators.sql import CHANGES_CTE
from boardflow.schemas import SEARCH, TRACKING

TOPIC_ROUTING_SQL = f"""
SELECT DISTINCT split_part(topic, '.', 3) AS table_name, partition_no, msg_offset, msg_time,
    octet_length(msg_key)::int AS key_bytes, octet_length(msg_value)::int AS value_bytes
FROM change_messages WHERE msg_value IS NOT NULL AND topic IN ('{SEARCH.topic}', '{TRACKING.topic}')"""

# Omits image_json because its formatting is unspecified.
CHANGE_LOG_ARCHIVE_SQL = f"""
WITH {CHANGES_CTE}
SELECT split_part(topic, '.', 3) AS table_name, row_key, lsn, op, commit_time, commit_time::date AS commit_day,
    partition_no, msg_offset, deliveries
FROM changes JOIN (SELECT topic, row_key, lsn, count(*) AS deliveries FROM deliveries GROUP BY ALL)
    USING (topic, row_key, lsn)"""

TOPIC_COMPACTION_SQL = f"""
WITH {CHANGES_CTE}
SELECT topic, row_key, op, lsn, partition_no, msg_offset, count(*) OVER per_key - 1 AS dropped_deliveries
FROM deliveries WINDOW per_key AS (PARTITION BY topic, row_key)
QUALIFY delivery_no = 1 AND lsn = max(lsn) OVER per_key"""

DEAD_LETTER_MESSAGES_SQL = f"""
WITH {CHANGES_CTE}
SELECT topic, partition_no, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'null_value'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
        WHEN coalesce(json_type(doc, '$.payload.after'), 'NULL') = 'NULL' AND op = 'd' THEN 'delete'
        WHEN image IS NULL THEN 'no_image'
        ELSE 'no_key' END AS reason,
    octet_length(msg_value)::int AS value_bytes
FROM messages WHERE image_key IS NULL"""

# Omits the partition, offset and serialized key because they are implementation-defined.
BROKER_REPUBLISH_SQL = f"""
WITH {CHANGES_CTE}
SELECT topic, row_key, lsn, op, octet_length(msg_value)::int AS value_bytes FROM changes"""
