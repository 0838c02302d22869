"""Visitor behavior reports: sessions, funnels, attribution and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from boardflow.functions.events import count_event_type, is_event_type, timed
from boardflow.functions.times import (
    DAY_MS,
    epoch_ms_to_date,
    floor_to,
    epoch_ms_to_timestamp,
)
from boardflow.operators.as_of import join_max_as_of
from boardflow.operators.keyed import first_per_key
from boardflow.operators.sessions import SESSION_GAP_MS, with_session_start
from boardflow.operators.timeline import running_max, build_timeline
from boardflow.sources.dataset import read_table

ATTRIBUTION_WINDOW_MS = 7 * DAY_MS

# Maps each funnel stage's output column to its event type, in stage order.
FUNNEL_STAGES = {
    "viewed": "view",
    "clicked": "click",
    "converted": "conversion",
    "qualified": "qualified",
}


def sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per visitor session, splitting sessions on an inactivity gap of `gap_ms`.

    Events in the same `gap_ms`-wide time bucket always share a session, so they are pre-aggregated before sorting.
    """
    visits = timed(events, "uid").withColumnRenamed("event_ms", "start_ms")
    intervals = visits.groupBy(
        "uid", "job_id", floor_to(col("start_ms"), gap_ms).alias("slot")
    ).agg(
        F.min("start_ms").alias("start_ms"),
        F.max("start_ms").alias("end_ms"),
        F.min(struct("start_ms", "uuid", "publisher_id")).alias("entry"),
        count("*").alias("event_count"),
        count_event_type("click").alias("click_count"),
        count_event_type("conversion").alias("conversions"),
    )
    intervals, timeline = build_timeline(intervals, ["uid"], ["start_ms", "job_id"])
    session_totals = (
        with_session_start(intervals, timeline, gap_ms)
        .groupBy("uid", "session_ms")
        .agg(
            epoch_ms_to_timestamp(col("session_ms")).alias("session_start"),
            epoch_ms_to_timestamp(F.max("end_ms")).alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("event_count", "click_count", "conversions")
            ),
            count_distinct("job_id").alias("jobs_seen"),
            F.min("entry")["publisher_id"].alias("entry_publisher_id"),
        )
    )
    return session_totals.drop("session_ms")


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count, per publisher, the journeys (visitor and posting) that reach each stage after all preceding stages."""
    journey_keys = ["publisher_id", "uid", "job_id"]
    event_types = list(FUNNEL_STAGES.values())
    stage = array_position(lit(event_types), col("custom_track")).alias("stage")
    steps = timed(events.filter(is_event_type(*event_types)), "uid", "job_id").select(
        *journey_keys, "event_ms", stage
    )
    # Only a journey's earliest view matters; later stages are deduplicated by timestamp.
    grouped_steps = steps.groupBy(
        *journey_keys, "stage", expr("IF(stage = 1, NULL, event_ms) AS instant")
    )
    steps = grouped_steps.agg(F.min("event_ms").alias("event_ms")).drop("instant")
    steps, timeline = build_timeline(steps, journey_keys, ["event_ms", "stage"])

    # A step counts only if the journey has already reached the previous stage.
    steps = steps.withColumn("reached", expr("IF(stage = 1, stage, 0)"))
    for _ in event_types[1:]:
        steps = timeline.before(steps, so_far=running_max(col("reached")))
        steps = steps.withColumn(
            "reached", expr("IF(stage <= so_far + 1, stage, reached)")
        ).drop("so_far")

    max_stages = (
        steps.groupBy(*journey_keys)
        .agg(F.max("reached").alias("reached"))
        .filter("reached > 0")
    )
    stage_counts = max_stages.groupBy("publisher_id").agg(
        *(
            count_if(col("reached") >= stage_no).alias(name)
            for stage_no, name in enumerate(FUNNEL_STAGES, 1)
        )
    )
    return stage_counts.withColumn(
        "conversion_rate", try_divide("converted", "clicked")
    )


def attribute_to_last_click(
    events: DataFrame, lookback_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Join each conversion to the visitor's latest click on the same posting within the lookback window, if any."""
    join_keys = ["uid", "job_id"]
    conversions = timed(events.filter(is_event_type("conversion"))).select(
        "uuid", *join_keys, "event_ms"
    )
    click_cols = ["event_ms", "uuid", "publisher_id", "campaign_id"]
    clicks = timed(events.filter(is_event_type("click")), *join_keys).select(
        *join_keys, *click_cols
    )
    unique_clicks = first_per_key(
        clicks, [*join_keys, "event_ms"], ["uuid"]
    ).withColumn("click", struct(*click_cols))
    joined = join_max_as_of(conversions, unique_clicks, join_keys, "event_ms", "click")
    delay_ms = col("event_ms") - col("click.event_ms")
    return joined.withColumn(
        "click", when(delay_ms <= lookback_ms, col("click"))
    ).select(
        col("uuid").alias("conversion_uuid"),
        *join_keys,
        epoch_ms_to_timestamp(col("event_ms")).alias("conversion_time"),
        col("click.uuid").alias("click_uuid"),
        "click.publisher_id",
        "click.campaign_id",
        delay_ms.alias("delay_ms"),
    )


def truncate_to_week(date_col: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention by first-seen cohort, deduplicating by visitor and week before windowing."""
    visitor_weeks = (
        timed(events, "uid")
        .select(
            "uid", truncate_to_week(epoch_ms_to_date(col("event_ms"))).alias("week")
        )
        .distinct()
    )
    cohorts = visitor_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("uid"))
    )
    weeks_later = expr("CAST(datediff(week, cohort_week) div 7 AS int) AS weeks_later")
    active_counts = cohorts.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("visitors")
    )
    cohort_stats = active_counts.withColumn(
        "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week"))
    )
    return cohort_stats.withColumn("retention", col("visitors") / col("cohort_size"))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's events using a 30-minute inactivity gap."""
    return sessions(read_table(spark, data_dir, "tracking_events"))


def publisher_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's funnel from view to click, application and qualified applicant."""
    return compute_funnel(read_table(spark, data_dir, "tracking_events"))


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each job application to the visitor's last click on that posting within seven days."""
    return attribute_to_last_click(read_table(spark, data_dir, "tracking_events"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each week's new visitors return in later weeks."""
    return compute_weekly_retention(read_table(spark, data_dir, "tracking_events"))
