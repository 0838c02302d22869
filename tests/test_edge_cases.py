"""Tests for boundaries, tie-breaking and ranking in reports and streams, against hand-computed results."""

from datetime import timedelta

import pytest

from boardflow.history.versions import version_history
from boardflow.quality.topics import compute_hourly_lag
from boardflow.reports.anomalies import detect_hourly_anomalies
from boardflow.reports.spend import compute_budget_pacing, compute_repeat_charges
from boardflow.reports.visitors import compute_funnel, attribute_to_last_click, sessions
from boardflow.schemas import SEARCH, TRACKING
from boardflow.sinks.store import Store
from boardflow.sources.topics import TopicFolder
from boardflow.streaming.alerts import BudgetAlerts, LateEvents
from boardflow.streaming.job import RunOptions
from boardflow.streaming.windows import CampaignWindows, TrendingJobs, VisitorSessions
from tests.comparison import assert_same_rows, collect_column
from tests.samples import (
    START,
    START_MS,
    change,
    make_event,
    events,
    messages,
    postings,
)

HOUR, DAY = 3600, 86_400


@pytest.fixture
def streamed(spark, tmp_path):
    """Return a function that runs a streaming job over events e0, e1, ... in order, in two micro-batches."""

    def run(job_class, rows, *args):
        batch_size = (len(rows) + 1) // 2
        topic = TopicFolder(spark, str(tmp_path / "topic"), batch_size)
        inserts = (
            change("c", f"e{i}", i, TRACKING, **row) for i, row in enumerate(rows)
        )
        topic.append("all", messages(spark, inserts))
        job = job_class(Store(spark, str(tmp_path / "store")), *args)
        return job.run(topic, str(tmp_path / "checkpoint"), RunOptions(batch_size))

    return run


def test_click_within_ten_seconds_of_previous_counts_as_repeat(spark):
    bids = {0: "1", 10: "2", 20: "4", 30.001: "8"}
    rows = [make_event("click", seconds, bid=bid) for seconds, bid in bids.items()] + [
        make_event("click", 0, bid="16")
    ]
    assert_same_rows(
        compute_repeat_charges(events(spark, rows)), [(None, None, 5, 31.0, 3, 22.0)]
    )


def test_attribution_uses_168_hour_window_and_breaks_ties_by_smallest_key(spark):
    rows = [make_event("click", 0)] * 2 + [
        make_event("conversion", t) for t in (-0.001, 0, 7 * DAY, 7 * DAY + 0.001)
    ]
    result_df = attribute_to_last_click(events(spark, rows)).select(
        "conversion_uuid", "click_uuid", "delay_ms"
    )
    assert_same_rows(
        result_df,
        [
            ("e2", None, None),
            ("e3", "e0", 0),
            ("e4", "e0", 604_800_000),
            ("e5", None, None),
        ],
    )


def test_funnel_allows_simultaneous_but_not_out_of_order_stages(spark):
    simultaneous = [
        make_event(stage, 5, uid="a")
        for stage in ("qualified", "conversion", "click", "view")
    ]
    out_of_order = [
        make_event("click", 1, uid="b"),
        make_event("view", 2, uid="b"),
        make_event("conversion", 3, uid="b"),
    ]
    skipped_stage = [
        make_event(stage, t, uid="c")
        for t, stage in enumerate(("view", "click", "qualified"))
    ]
    rows = [
        *simultaneous,
        *out_of_order,
        *skipped_stage,
        make_event("click", 1, uid="never viewed"),
    ]
    assert_same_rows(compute_funnel(events(spark, rows)), [(None, 3, 2, 1, 1, 0.5)])


def test_gap_of_exactly_thirty_minutes_ends_session(spark):
    events_df = events(spark, [make_event("view", t) for t in (0, 1799.999, 3599.999)])
    assert collect_column(
        sessions(events_df).orderBy("session_start"), "event_count"
    ) == [2, 1]


def test_spend_equal_to_budget_is_not_over_budget(spark):
    clicks = [
        make_event("click", day * DAY, campaign_id="c", bid=bid)
        for day, bid in enumerate(("0.1", "0.2", "0.0001"))
    ]
    pacing_df = compute_budget_pacing(
        events(spark, clicks),
        postings(spark, [{"campaign_id": "c", "campaign_budget": "0.3"}]),
    )
    assert collect_column(pacing_df.orderBy("spend_day"), "over_budget") == [
        False,
        False,
        True,
    ]


def test_anomaly_threshold_is_three_times_median_plus_ten(spark):
    def make_views(publisher, *daily_counts):
        days = zip(range(-len(daily_counts) + 1, 1), daily_counts)
        return [
            make_event("view", day * DAY, publisher_id=publisher)
            for day, count in days
            for _ in range(count)
        ]

    rows = (
        make_views("spike", 1, 1, 1, 1, 13)
        + make_views("almost", 1, 1, 1, 1, 12)
        + make_views("drop", 10, 10, 10, 10, 0)
    )
    rows += make_views("mostly silent", 50, 50, 50, 0)
    anomalies_df = detect_hourly_anomalies(
        events(spark, rows), START.date(), START.date()
    )
    assert_same_rows(
        anomalies_df, [("spike", START, 13, 1, "spike"), ("drop", START, 0, 10, "drop")]
    )


def test_lag_percentiles_use_nearest_rank(spark):
    rows = [change("c", str(i), i, commit_ms=START_MS + 1000) for i in range(21)]
    lag_df = compute_hourly_lag(
        messages(spark, [*rows, rows[0], change("r", "snapshot", 99)])
    )
    assert_same_rows(lag_df, [(SEARCH.topic, START, 21, 0, 0, 9000, 18_000, 19_000)])


def test_versions_increment_on_tracked_changes_and_continue_after_deletes(spark):
    steps = [
        ("c", "a", "x"),
        ("u", "a", "y"),
        ("u", None, "y"),
        ("d", None, None),
        ("c", None, "y"),
    ]
    rows = [
        change(op, "1", lsn, title=title, benefits=benefits)
        for lsn, (op, title, benefits) in enumerate(steps, 1)
    ]
    history_df = version_history(messages(spark, rows[::-1])).select(
        "version_no", "title", "from_lsn", "to_lsn"
    )
    assert_same_rows(history_df, [(1, "a", 1, 3), (2, None, 3, 4), (3, None, 5, None)])


def test_flags_events_more_than_ten_minutes_late(streamed):
    late_df = streamed(LateEvents, [make_event("view", t) for t in (600, 0, -0.001, 0)])
    assert_same_rows(late_df.select("uuid", "behind_ms"), [("e2", 600_001)])


def test_budget_alert_fires_once_at_exact_threshold(spark, streamed):
    clicks = [
        make_event("click", 0, campaign_id="c", bid=bid)
        for bid in ("0.7", "0.1", "0.1999", "0.0001", "5")
    ]
    alerts_df = streamed(
        BudgetAlerts,
        clicks,
        postings(spark, [{"campaign_id": "c", "campaign_budget": "1"}]),
    )
    assert_same_rows(
        alerts_df.select("threshold_pct", "click_uuid", "total_spend"),
        [(80, "e1", 0.8), (100, "e3", 1.0)],
    )


def test_late_click_with_numeric_bid_updates_its_window(streamed):
    rows = [
        make_event("click", 0, bid="1"),
        make_event("click", 900, bid="2"),
        make_event("click", 899.999, bid=0.0005),
    ]
    windows_df = streamed(CampaignWindows, rows).select(
        "window_start", "click_count", "spend"
    )
    assert_same_rows(
        windows_df, [(START, 2, 1.0005), (START + timedelta(minutes=15), 1, 2.0)]
    )


def test_trending_jobs_break_ties_by_id(streamed):
    ranking_df = streamed(
        TrendingJobs, [make_event("click", 0, job_id=job_id) for job_id in "cbaddd"]
    )
    assert_same_rows(
        ranking_df.drop("window_start"), [(1, "d", 3), (2, "a", 1), (3, "b", 1)] * 4
    )


def test_late_event_merges_two_stored_sessions(streamed):
    sessions_df = streamed(
        VisitorSessions,
        [make_event("view", 0), make_event("view", 3000), make_event("click", 1500)],
    )
    assert_same_rows(sessions_df, [("u", START, START + timedelta(seconds=3000), 3, 1)])
