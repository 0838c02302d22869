"""Click spend by posting, campaign and channel. Sums use exact decimals and are cast to double for output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    try_divide,
    when,
)

from boardflow.functions.events import charge, count_event_type, is_event_type, timed
from boardflow.functions.numbers import parse_amount
from boardflow.functions.times import (
    HOUR_MS,
    epoch_ms_to_date,
    floor_to,
    epoch_ms_to_timestamp,
)
from boardflow.operators.timeline import nearest_non_null, build_timeline
from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.sources.dataset import read_table, read_tables

REPEAT_CLICK_WINDOW_MS = 10_000

HOURLY_PERFORMANCE = Table(
    "job_hourly_performance",
    "event_hour timestamp_ntz, job_id string, campaign_id string, group_id string, publisher_id string, "
    "click_count bigint, conversions bigint, qualified bigint, unqualified bigint, spend double, avg_bid double",
    key=("event_hour",),
)


def compute_hourly_performance(events: DataFrame) -> DataFrame:
    """Aggregate clicks, applications and spend by hour, posting, campaign, ad group and publisher."""
    relevant_events = timed(
        events.filter(is_event_type("click", "conversion", "qualified", "unqualified"))
    )
    hour = epoch_ms_to_timestamp(floor_to(col("event_ms"), HOUR_MS)).alias("event_hour")
    with_price = relevant_events.withColumn(
        "price", when(is_event_type("click"), parse_amount("bid"))
    )
    spend = F.sum("price").cast("double")
    return with_price.groupBy(
        hour, "job_id", "campaign_id", "group_id", "publisher_id"
    ).agg(
        count_event_type("click").alias("click_count"),
        count_event_type("conversion").alias("conversions"),
        count_event_type("qualified").alias("qualified"),
        count_event_type("unqualified").alias("unqualified"),
        coalesce(spend, lit(0.0)).alias("spend"),
        try_divide(spend, count("price")).alias("avg_bid"),
    )


def refresh_hourly_performance(events: DataFrame, store: Store) -> None:
    """Overwrite the hours covered by the events, leaving the table's other hours unchanged."""
    with store.transaction() as tx:
        tx.merge(HOURLY_PERFORMANCE, compute_hourly_performance(events))


def get_campaign_budgets(postings: DataFrame) -> DataFrame:
    """Return (campaign_id, budget), using the maximum when a campaign's postings have different budgets."""
    return (
        postings.groupBy("campaign_id")
        .agg(F.max(parse_amount("campaign_budget")).alias("budget"))
        .dropna()
    )


def compute_budget_pacing(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Compare each campaign's daily and cumulative spend with its budget.

    Clicks are pre-aggregated, so the window processes only one row per campaign and day.
    """
    clicks = timed(events.filter(is_event_type("click")), "campaign_id")
    daily_spend = clicks.groupBy(
        "campaign_id", epoch_ms_to_date(col("event_ms")).alias("spend_day")
    ).agg(count("*").alias("click_count"), F.sum(charge()).alias("spend"))
    running_total = F.sum("spend").over(
        Window.partitionBy("campaign_id").orderBy("spend_day")
    )
    pacing = daily_spend.withColumn("total_spend", running_total).join(
        get_campaign_budgets(postings), "campaign_id", "left"
    )
    amount_cols = (
        col(name).cast("double") for name in ("spend", "total_spend", "budget")
    )
    over_budget = expr("total_spend > budget AS over_budget")
    return pacing.select(
        "campaign_id", "spend_day", "click_count", *amount_cols, over_budget
    )


def build_channel_report(events: DataFrame) -> DataFrame:
    """Compute daily visitors, spend and cost per application by UTM source, medium and campaign."""
    day = epoch_ms_to_date(col("event_ms")).alias("event_day")
    report = (
        timed(events)
        .groupBy(day, "utm_source", "utm_medium", "utm_campaign")
        .agg(
            count("*").alias("event_count"),
            count_distinct("uid").alias("visitors"),
            count_event_type("click").alias("click_count"),
            count_event_type("conversion").alias("conversions"),
            F.sum(charge()).cast("double").alias("spend"),
        )
    )
    return report.withColumn("cost_per_conversion", try_divide("spend", "conversions"))


def compute_repeat_charges(
    events: DataFrame, window_ms: int = REPEAT_CLICK_WINDOW_MS
) -> DataFrame:
    """Compute total and repeat-click spend per campaign and publisher.

    A click is a repeat if it is within `window_ms` of the visitor's previous click on the same posting.
    Clicks with the same timestamp are pre-aggregated; all but the first are repeats regardless of earlier clicks.
    """
    clicks = timed(events.filter(is_event_type("click")), "uid", "job_id").withColumn(
        "charge", charge()
    )
    click_groups = clicks.groupBy(
        "uid", "job_id", "event_ms", "campaign_id", "publisher_id"
    ).agg(
        count("*").alias("clicks"),
        F.sum("charge").alias("spend"),
        min_by("charge", "uuid").alias("first_charge"),
        F.min("uuid").alias("uuid"),
    )
    click_groups, timeline = build_timeline(
        click_groups, ["uid", "job_id"], ["event_ms", "uuid"]
    )
    click_groups = timeline.before(
        click_groups, previous_ms=nearest_non_null(col("event_ms"))
    )
    is_initial_click = expr(
        f"previous_ms IS NULL OR event_ms - previous_ms > {window_ms}"
    )
    repeat_spend = col("spend") - when(is_initial_click, col("first_charge")).otherwise(
        0
    )
    return click_groups.groupBy("campaign_id", "publisher_id").agg(
        F.sum("clicks").alias("click_count"),
        F.sum("spend").cast("double").alias("spend"),
        (F.sum("clicks") - count_if(is_initial_click)).alias("repeat_clicks"),
        F.sum(repeat_spend).cast("double").alias("repeat_spend"),
    )


def job_hourly_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and return the dashboard's hourly performance table from the tracking sink."""
    store = Store.named(spark, HOURLY_PERFORMANCE.name, output_dir)
    refresh_hourly_performance(read_table(spark, data_dir, "tracking_sink"), store)
    return store.read(HOURLY_PERFORMANCE)


def campaign_budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each campaign's daily and cumulative spend against its budget."""
    return compute_budget_pacing(
        *read_tables(spark, data_dir, "tracking_events", "search_by_jobid")
    )


def channel_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily visitors, spend and cost per application for each marketing channel."""
    return build_channel_report(read_table(spark, data_dir, "tracking_events"))


def repeat_click_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend on rapid repeat clicks per campaign and publisher."""
    return compute_repeat_charges(read_table(spark, data_dir, "tracking_events"))
