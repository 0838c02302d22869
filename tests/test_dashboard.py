"""Tests for the live dashboard over a streaming sink."""

from dataclasses import replace

import pytest
from boardflow.streaming.dashboard import live_sink_dashboard
from boardflow.streaming.sql import LIVE_SINK_DASHBOARD_SQL
from tests.comparison import assert_matches_sql, collect_column
from tests.samples import messages


def test_final_refresh_matches_sql_regardless_of_batching(spark, any_data):
    dashboard_df = live_sink_dashboard(spark, any_data, max_rows=600, refresh_seconds=1)
    assert_matches_sql(dashboard_df, any_data, LIVE_SINK_DASHBOARD_SQL)
    counts = collect_column(dashboard_df, "job_count")
    assert counts == sorted(counts, reverse=True)
