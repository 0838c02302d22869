"""DuckDB SQL equivalents of the reports."""

from __future__ import annotations

from boardflow.functions.sql import (
    BUDGETS,
    DERIVED_EVENT_COLUMNS,
    TIMED_EVENTS,
    parse_amount,
)

JOBS_PER_MINOR_CATEGORY_SQL = "SELECT minor_category, count(*) AS job_count FROM search_sink GROUP BY 1 ORDER BY 2 DESC"

POSTING_COUNTS_DRILLDOWN_SQL = """
SELECT CASE grouping(major_category, minor_category) WHEN 0 THEN 'minor' WHEN 1 THEN 'major' ELSE 'all' END
        AS category_level,
    grouping(state) = 0 AS by_state, major_category, minor_category, state,
    count(*) AS job_count, count(DISTINCT company_name) AS company_count
FROM search_sink GROUP BY ROLLUP (major_category, minor_category), ROLLUP (state) HAVING count(*) > 0"""

TOP_JOBS_PER_CATEGORY_SQL = """
SELECT minor_category, row_number() OVER (PARTITION BY minor_category ORDER BY click_count DESC, job_id)::int AS place,
    job_id, title, company_name, click_count, conversions
FROM search_sink JOIN (
    SELECT job_id, count(*) FILTER (custom_track = 'click') AS click_count,
        count(*) FILTER (custom_track = 'conversion') AS conversions
    FROM tracking_sink GROUP BY job_id
) USING (job_id) WHERE click_count > 0 QUALIFY place <= 5"""

PAY_BENCHMARKS_SQL = f"""
WITH pays AS (
    SELECT *, {parse_amount("pay_from")} AS low, coalesce({parse_amount("pay_to")}, low) AS high, (low + high)::double / 2 AS pay
    FROM search_by_jobid
)
SELECT minor_category, pay_type, pay_currentcy, count(*) AS job_count, avg(pay) AS mean_pay,
    quantile_cont(pay, 0.25) AS p25_pay, quantile_cont(pay, 0.5) AS median_pay, quantile_cont(pay, 0.75) AS p75_pay
FROM pays WHERE low > 0 AND high >= low GROUP BY ALL"""

IDLE_ACTIVE_JOBS_SQL = f"""
WITH {TIMED_EVENTS},
week AS (SELECT * FROM timed WHERE epoch_ms(ms) >= '2025-03-24' AND epoch_ms(ms) < '2025-03-31')
SELECT job_id, title, campaign_id,
    (SELECT count(*) FROM week WHERE job_id = p.job_id AND custom_track = 'view') AS week_views,
    (SELECT epoch_ms(max(ms)) FROM timed WHERE job_id = p.job_id AND is_click AND epoch_ms(ms) < '2025-03-24')
        AS last_click_time
FROM search_by_jobid p
WHERE status = 'active' AND NOT EXISTS (SELECT 1 FROM week WHERE job_id = p.job_id AND is_click)"""

TRACKING_ENRICH_JOBS_SQL = f"""
WITH {TIMED_EVENTS}
SELECT uuid, e.job_id, custom_track, publisher_id, epoch_ms(ms) AS event_time, p.job_id IS NOT NULL AS job_found,
    company_name, title, city_name, major_category, minor_category
FROM page_events e LEFT JOIN search_by_jobid p ON e.job_id = p.job_id"""

JOB_HOURLY_PERFORMANCE_SQL = f"""
SELECT date_trunc('hour', epoch_ms(ms)) AS event_hour, job_id, campaign_id, group_id, publisher_id,
    count(*) FILTER (is_click) AS click_count, count(*) FILTER (is_conversion) AS conversions,
    count(*) FILTER (custom_track = 'qualified') AS qualified,
    count(*) FILTER (custom_track = 'unqualified') AS unqualified,
    sum(charge)::double AS spend, avg({parse_amount("bid")}) FILTER (is_click) AS avg_bid
FROM (SELECT *, {DERIVED_EVENT_COLUMNS} FROM tracking_sink)
WHERE ms IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified') GROUP BY ALL"""

CAMPAIGN_BUDGET_PACING_SQL = f"""
WITH {TIMED_EVENTS}, {BUDGETS},
daily AS (
    SELECT campaign_id, epoch_ms(ms)::date AS spend_day, count(*) AS click_count, sum(charge) AS charges,
        sum(charges) OVER (PARTITION BY campaign_id ORDER BY spend_day) AS total
    FROM timed WHERE is_click AND campaign_id IS NOT NULL GROUP BY 1, 2
)
SELECT campaign_id, spend_day, click_count, charges::double AS spend, total::double AS total_spend,
    budget::double AS budget, total > budgets.budget AS over_budget
FROM daily LEFT JOIN budgets USING (campaign_id)"""

CHANNEL_DAILY_REPORT_SQL = f"""
WITH {TIMED_EVENTS}
SELECT epoch_ms(ms)::date AS event_day, utm_source, utm_medium, utm_campaign, count(*) AS event_count,
    count(DISTINCT uid) AS visitors, count(*) FILTER (is_click) AS click_count,
    count(*) FILTER (is_conversion) AS conversions, sum(charge)::double AS spend,
    spend / nullif(conversions, 0) AS cost_per_conversion
FROM timed GROUP BY 1, 2, 3, 4"""

REPEAT_CLICK_CHARGES_SQL = f"""
WITH {TIMED_EVENTS}
SELECT campaign_id, publisher_id, count(*) AS click_count, sum(charge)::double AS spend,
    count(*) FILTER (gap <= 10000) AS repeat_clicks, sum(if(gap <= 10000, charge, 0))::double AS repeat_spend
FROM (
    SELECT *, ms - lag(ms) OVER (PARTITION BY uid, job_id ORDER BY ms, uuid) AS gap
    FROM timed WHERE is_click AND uid IS NOT NULL AND job_id IS NOT NULL
) GROUP BY ALL"""


def sessionize_sql(events_table: str) -> str:
    """Build a query that returns one row per session from a table with event time and event type columns."""
    return f"""
SELECT uid, epoch_ms(min(ms)) AS session_start, epoch_ms(max(ms)) AS session_end, count(*) AS event_count,
    count(*) FILTER (is_click) AS click_count, count(*) FILTER (is_conversion) AS conversions,
    count(DISTINCT job_id) AS jobs_seen, first(publisher_id ORDER BY ms, uuid) AS entry_publisher_id
FROM (
    SELECT *, count(*) FILTER (pause >= 1800000) OVER (PARTITION BY uid ORDER BY ms) AS session_no FROM (
        SELECT *, ms - lag(ms) OVER (PARTITION BY uid ORDER BY ms) AS pause
        FROM {events_table} WHERE uid IS NOT NULL AND ms IS NOT NULL
    )
) GROUP BY uid, session_no"""


VISITOR_SESSIONS_SQL = f"WITH {TIMED_EVENTS} {sessionize_sql('timed')}"


def _next_funnel_stage_sql(previous_stage: str, event_type: str) -> str:
    return f"""(
    SELECT p.publisher_id, p.uid, p.job_id, min(e.ms) AS ms FROM {previous_stage} p JOIN timed e
        ON e.publisher_id IS NOT DISTINCT FROM p.publisher_id AND e.uid = p.uid AND e.job_id = p.job_id
    WHERE e.custom_track = '{event_type}' AND e.ms >= p.ms GROUP BY ALL
)"""


PUBLISHER_FUNNEL_SQL = f"""
WITH {TIMED_EVENTS},
stage1 AS (
    SELECT publisher_id, uid, job_id, min(ms) AS ms FROM timed
    WHERE custom_track = 'view' AND uid IS NOT NULL AND job_id IS NOT NULL GROUP BY ALL
),
stage2 AS {_next_funnel_stage_sql("stage1", "click")},
stage3 AS {_next_funnel_stage_sql("stage2", "conversion")},
stage4 AS {_next_funnel_stage_sql("stage3", "qualified")}
SELECT publisher_id, count(*) FILTER (stage = 1) AS viewed, count(*) FILTER (stage = 2) AS clicked,
    count(*) FILTER (stage = 3) AS converted, count(*) FILTER (stage = 4) AS qualified,
    converted / nullif(clicked, 0) AS conversion_rate
FROM ({" UNION ALL ".join(f"SELECT publisher_id, {n} AS stage FROM stage{n}" for n in range(1, 5))})
GROUP BY publisher_id"""

CONVERSION_ATTRIBUTION_SQL = f"""
WITH {TIMED_EVENTS}
SELECT v.uuid AS conversion_uuid, v.uid, v.job_id, epoch_ms(v.ms) AS conversion_time, c.uuid AS click_uuid,
    c.publisher_id, c.campaign_id, v.ms - c.ms AS delay_ms
FROM timed v LEFT JOIN (SELECT * FROM timed WHERE is_click) c
    ON c.uid = v.uid AND c.job_id = v.job_id AND c.ms <= v.ms AND c.ms >= v.ms - 168 * 3600000
WHERE v.is_conversion QUALIFY row_number() OVER (PARTITION BY v.uuid ORDER BY c.ms DESC, c.uuid) = 1"""

VISITOR_RETENTION_SQL = f"""
WITH {TIMED_EVENTS},
weeks AS (SELECT DISTINCT uid, date_trunc('week', epoch_ms(ms))::date AS week FROM timed WHERE uid IS NOT NULL),
cohorts AS (
    SELECT uid, min(week) AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM weeks GROUP BY uid
)
SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_later, count(*) AS visitors, cohort_size,
    visitors / cohort_size AS retention
FROM weeks JOIN cohorts USING (uid) GROUP BY 1, 2, 4"""

TRAFFIC_ANOMALIES_SQL = f"""
WITH {TIMED_EVENTS},
grid AS (
    SELECT publisher_id,
        unnest(generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-03-30 23:00', INTERVAL 1 HOUR)) AS event_hour
    FROM (SELECT DISTINCT publisher_id FROM timed WHERE publisher_id IS NOT NULL)
),
counts AS (SELECT publisher_id, date_trunc('hour', epoch_ms(ms)) AS event_hour, count(*) AS n FROM timed GROUP BY ALL)
SELECT publisher_id, event_hour, coalesce(n, 0) AS event_count,
    quantile_disc(event_count, 0.5) OVER (
        PARTITION BY publisher_id, hour(event_hour) ORDER BY event_hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS baseline,
    CASE WHEN event_count >= 3 * baseline + 10 THEN 'spike' WHEN baseline >= 3 * event_count + 10 THEN 'drop' END
        AS anomaly
FROM grid LEFT JOIN counts USING (publisher_id, event_hour)
QUALIFY event_hour >= '2025-03-10' AND anomaly IS NOT NULL"""

# Exact counterparts of the sketch-based estimates.
CAMPAIGN_REACH_SQL = f"""
WITH {TIMED_EVENTS},
visits AS (SELECT campaign_id, uid, epoch_ms(ms)::date AS day FROM timed WHERE campaign_id || uid IS NOT NULL),
periods AS (
    SELECT *, 'day' AS period_kind, day AS period_start FROM visits
    UNION ALL SELECT *, 'week', date_trunc('week', day)::date FROM visits
    UNION ALL SELECT *, 'all', min(day) OVER (PARTITION BY campaign_id) FROM visits
)
SELECT campaign_id, period_kind, period_start, count(*) AS event_count, count(DISTINCT uid) AS visitors
FROM periods GROUP BY ALL"""

AUDIENCE_OVERLAP_SQL = """
WITH audiences AS (
    SELECT publisher_id, list(DISTINCT uid) AS uids FROM tracking_events WHERE uid IS NOT NULL GROUP BY 1
)
SELECT a.publisher_id AS publisher_a, b.publisher_id AS publisher_b,
    len(list_distinct(a.uids || b.uids)) AS combined_visitors, len(list_intersect(a.uids, b.uids)) AS shared_visitors
FROM audiences a JOIN audiences b ON a.publisher_id < b.publisher_id"""
