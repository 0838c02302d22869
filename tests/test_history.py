"""Tests for rebuilding historical and current posting state from CDC messages."""

from datetime import timedelta

import pytest

from boardflow.history import lineage, sql, state, versions
from boardflow.operators.changes import UNAVAILABLE_VALUE
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    job_name,
)
from tests.samples import START, change, messages

SQL_EQUIVALENTS = [
    (versions.search_version_history, sql.SEARCH_VERSION_HISTORY_SQL),
    (versions.search_column_changes, sql.SEARCH_COLUMN_CHANGES_SQL),
    (versions.change_sequence_anomalies, sql.CHANGE_SEQUENCE_ANOMALIES_SQL),
    (state.search_state_as_of, sql.SEARCH_STATE_AS_OF_SQL),
    (state.search_full_row_rebuild, sql.SEARCH_FULL_ROW_REBUILD_SQL),
    (state.category_counts_daily, sql.CATEGORY_COUNTS_DAILY_SQL),
    (state.tracking_enrich_as_of, sql.TRACKING_ENRICH_AS_OF_SQL),
    (lineage.job_key_lineage, sql.JOB_KEY_LINEAGE_SQL),
]


@pytest.mark.parametrize(("job", "statement"), SQL_EQUIVALENTS, ids=job_name)
def test_job_matches_sql(spark, any_data, job, statement):
    assert_matches_sql(job(spark, any_data), any_data, statement)


def test_state_as_of_excludes_change_committed_at_cutoff(spark):
    df = messages(
        spark, [change("u", "1", 2, title="second"), change("c", "1", 1, title="first")]
    )
    assert collect_column(
        state.get_state_as_of(df, START + timedelta(seconds=2)), "title"
    ) == ["first"]
    assert collect_column(
        state.get_state_as_of(df, START + timedelta(seconds=2.001)), "title"
    ) == ["second"]


def test_unavailable_values_are_not_forward_filled_across_deletes(spark):
    rows = [
        change("c", "kept", 1, description="long"),
        change("u", "kept", 2, description=UNAVAILABLE_VALUE),
        change("c", "reborn", 3, description="long"),
        change("d", "reborn", 4),
        change("u", "reborn", 5, description=UNAVAILABLE_VALUE),
    ]
    rebuilt_df = state.rebuild_full_rows(messages(spark, rows)).select(
        "job_id", "description", "is_complete"
    )
    assert_same_rows(rebuilt_df, [("kept", "long", True), ("reborn", None, False)])


def test_key_lineage_handles_cycles(spark):
    key_changes = [(1, "a", "b"), (2, "b", "a"), (3, "x", "y")]
    rows = [
        change(op, key, lsn)
        for lsn, old, new in key_changes
        for op, key in (("d", old), ("c", new))
    ]
    lineage_df = lineage.build_key_lineage(
        messages(spark, [*rows, change("d", "y", 4), change("c", "y", 5)])
    )
    assert_same_rows(
        lineage_df,
        [
            (1, "a", "b", "a", 2, True),
            (2, "b", "a", "a", 1, True),
            (3, "x", "y", "y", 1, False),
        ],
    )
