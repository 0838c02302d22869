"""Test dashboard reports: exact results against SQL, estimates against error bounds, and query plans."""

import bisect
import re

import pytest

from boardflow.functions.sql import TIMED_EVENTS
from boardflow.reports import sketches, spend, sql, visitors
from boardflow.sinks.store import Store
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    get_physical_plan,
    fetch_sql_rows,
)
from tests.samples import START_MS, make_event, events


def test_event_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(spend.campaign_budget_pacing(spark, small_data))
    assert re.search(r"PushedFilters: .*EqualTo\(custom_track,click\)", plan)
    assert (
        "ReadSchema: struct<bid:string,campaign_id:string,custom_track:string,ts:string>"
        in plan
    )


def test_refresh_overwrites_only_affected_hours(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    spend.refresh_hourly_performance(
        events(
            spark, [make_event("click", 0), make_event("click", 3600, job_id="old")]
        ),
        store,
    )
    spend.refresh_hourly_performance(
        events(spark, [make_event("click", 3601, job_id="new")]), store
    )
    assert sorted(collect_column(store.read(spend.HOURLY_PERFORMANCE), "job_id")) == [
        "1",
        "new",
    ]


def test_gap_of_exactly_thirty_minutes_starts_new_session(spark):
    events_df = events(
        spark,
        [
            make_event("view", 0),
            make_event("click", 1799.999),
            make_event("view", 3599.999),
        ],
    )
    assert sorted(collect_column(visitors.sessions(events_df), "event_count")) == [1, 2]


def test_reach_is_exact_for_small_audiences(spark, any_data):
    assert_matches_sql(
        sketches.approx_campaign_reach(spark, any_data),
        any_data,
        sql.CAMPAIGN_REACH_SQL,
    )


def test_overlap_is_exact_for_small_audiences(spark, any_data):
    assert_matches_sql(
        sketches.approx_audience_overlap(spark, any_data),
        any_data,
        sql.AUDIENCE_OVERLAP_SQL,
    )


def test_large_audience_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    visits_df = spark.range(400_000).selectExpr(
        "CAST(id % 300000 AS string) AS uid",
        "CAST(id div 200000 AS string) AS publisher_id",
        "'c' AS campaign_id",
        f"CAST({START_MS} + id div 200000 * 86400000 AS string) AS ts",
    )
    (overlap,) = sketches.estimate_audience_overlap(visits_df).collect()
    assert overlap[2:] == pytest.approx((300_000, 100_000), abs=0.02 * 300_000)
    assert_same_rows(
        sketches.estimate_audience_overlap(visits_df.union(visits_df).repartition(3)),
        [overlap],
    )

    store = Store(spark, str(tmp_path))
    sketches.store_daily_reach(visits_df, store)
    reach_df = sketches.estimate_reach_by_period(
        store.read(sketches.DAILY_REACH)
    ).orderBy("period_kind")
    assert collect_column(reach_df, "visitors") == pytest.approx(
        [300_000, 200_000, 200_000, 300_000], rel=0.04
    )


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(
    spark, large_data
):
    results = sketches.approx_heavy_hitters(spark, large_data).collect()
    for column in ("job_id", "campaign_id", "uid"):
        counts = dict(
            fetch_sql_rows(
                large_data,
                f"SELECT {column}, count({column}) FROM tracking_events GROUP BY 1",
            )
        )
        total, reported = sum(counts.values()), {
            row.hot_value: row for row in results if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.total_count == total and counts[value] >= 0.005 * total
            assert abs(row.estimated_count - counts[value]) <= 0.0025 * total


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, large_data):
    delay_expr = "epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S.%g')) - ms"
    statement = f"WITH {TIMED_EVENTS} SELECT publisher_id, list_sort(list({delay_expr})) FROM timed"
    delays = dict(
        fetch_sql_rows(
            large_data, f"{statement} WHERE {delay_expr} IS NOT NULL GROUP BY 1"
        )
    )
    results = sketches.approx_ingest_delay(spark, large_data).collect()
    assert len(results) == 3 * len(delays)
    for publisher, pct, count, delay_ms in results:
        min_rank = bisect.bisect_left(delays[publisher], delay_ms) + 1
        max_rank = bisect.bisect(delays[publisher], delay_ms)
        tolerance = 1 + 0.002 * count
        assert count == len(delays[publisher]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
