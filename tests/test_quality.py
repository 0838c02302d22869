"""Test the data quality audits for source tables and topics."""

import pytest

from boardflow.quality import reloads, source_tables, sql, topics
from boardflow.sinks.store import Store
from tests.comparison import assert_matches_sql, assert_same_rows, job_name
from tests.samples import events

SQL_EQUIVALENTS = [
    (topics.topic_offset_gaps, sql.TOPIC_OFFSET_GAPS_SQL),
    (topics.topic_delivery_health, sql.TOPIC_DELIVERY_HEALTH_SQL),
    (topics.replication_lag_hourly, sql.REPLICATION_LAG_HOURLY_SQL),
    (topics.source_transactions, sql.SOURCE_TRANSACTIONS_SQL),
    (topics.schema_drift_report, sql.SCHEMA_DRIFT_REPORT_SQL),
    (topics.append_only_loss, sql.APPEND_ONLY_LOSS_SQL),
    (source_tables.sink_length_violations, sql.SINK_LENGTH_VIOLATIONS_SQL),
    (source_tables.pay_text_audit, sql.PAY_TEXT_AUDIT_SQL),
    (source_tables.source_column_profile, sql.SOURCE_COLUMN_PROFILE_SQL),
    (source_tables.orphan_tracking_jobs, sql.ORPHAN_TRACKING_JOBS_SQL),
    (reloads.tracking_reload_dedup, sql.TRACKING_RELOAD_DEDUP_SQL),
]


@pytest.mark.parametrize(("job", "statement"), SQL_EQUIVALENTS, ids=job_name)
def test_job_matches_reference_sql(spark, any_data, job, statement):
    assert_matches_sql(job(spark, any_data), any_data, statement)


def test_removed_duplicates_reference_earliest_record(spark, tmp_path):
    rows = [
        {"bid": "1", "updated_at": None},
        {"bid": "1", "updated_at": "2025-03-11"},
        {"bid": "1", "updated_at": "2025-03-10"},
        {"bn": "1"},
        {"bid": "1", "bn": ""},
        {"bid": "1", "bn": "null"},
    ]
    store = Store(spark, str(tmp_path))
    assert reloads.deduplicate_reloaded_events(events(spark, rows), store) == 2
    assert_same_rows(
        store.read(reloads.REMOVED_DUPLICATES), [("e0", "e2"), ("e1", "e2")]
    )
    assert (
        reloads.deduplicate_reloaded_events(
            store.read(reloads.DEDUPLICATED_EVENTS), store
        )
        == 0
    )
    assert store.read(reloads.DEDUPLICATED_EVENTS).count() == 4
