"""Approximate aggregations using mergeable, bounded-size sketches built on the map side.

Distinct counts use theta sketches. These retain the smallest hashes of a set, so estimates are
unaffected by duplicates or row order, and small sets are counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from boardflow.functions.events import parse_receipt_time, timed
from boardflow.functions.times import epoch_ms_to_date, to_epoch_micros, micros_to_ms
from boardflow.reports.visitors import truncate_to_week
from boardflow.session import materialize
from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.sources.dataset import read_table

# Sketches retain 2**bits hashes, giving standard errors of 1.1% for reach and 0.4% for audiences.
REACH_BITS = 13
AUDIENCE_BITS = 16
# Delay percentiles have a relative rank error of at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 10_000
# Enough counters to keep the frequent-items sketch error below 0.1% of the total count.
HEAVY_HITTER_COUNTERS = 4096

DAILY_REACH = Table(
    "daily_reach",
    "campaign_id string, day date, event_count bigint, sketch binary",
    key=("campaign_id", "day"),
)


def _visitor_sketch(bits: int) -> Column:
    # Hash the uid first because theta sketches ignore empty strings.
    return theta_sketch_agg(xxhash64("uid"), bits).alias("sketch")


def store_daily_reach(events: DataFrame, store: Store) -> None:
    """Upsert a visitor sketch for each campaign and day present in the events."""
    day = epoch_ms_to_date(col("event_ms")).alias("day")
    grouped = timed(events, "campaign_id", "uid").groupBy("campaign_id", day)
    with store.transaction() as tx:
        tx.merge(
            DAILY_REACH,
            grouped.agg(count("*").alias("event_count"), _visitor_sketch(REACH_BITS)),
        )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct visitors per campaign using only the daily sketches."""
    periods = daily_sketches.withColumn(
        "week", truncate_to_week(col("day"))
    ).selectExpr(
        "*", "stack(3, 'day', day, 'week', week, 'all', NULL) AS (period_kind, period)"
    )
    reach = periods.groupBy("campaign_id", "period_kind", "period").agg(
        coalesce("period", F.min("day")).alias("period_start"),
        F.sum("event_count").alias("event_count"),
        theta_sketch_estimate(theta_union_agg("sketch", REACH_BITS)).alias("visitors"),
    )
    return reach.drop("period")


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate combined (union) and shared (intersection) visitor counts for each pair of publishers.

    Pairs are generated from the small list of publishers, avoiding a self-join on visitors or events.
    """
    visits = events.select("publisher_id", "uid").dropna()
    audiences = materialize(
        visits.groupBy("publisher_id").agg(_visitor_sketch(AUDIENCE_BITS))
    )
    publishers = audiences.agg(sort_array(collect_list("publisher_id")).alias("ids"))
    pairs = publishers.selectExpr(
        "ids", "posexplode(ids) AS (place, publisher_b)"
    ).selectExpr("explode(slice(ids, 1, place)) AS publisher_a", "publisher_b")
    for side in "ab":
        pairs = pairs.join(
            audiences.toDF(f"publisher_{side}", f"sketch_{side}"), f"publisher_{side}"
        )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", AUDIENCE_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "publisher_a",
        "publisher_b",
        union_size.alias("combined_visitors"),
        least(intersection_size, union_size).alias("shared_visitors"),
    )


def find_heavy_hitters(
    events: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that account for at least `min_share` of a column. Slightly rarer values may also be returned."""
    # A threshold of 75% of `min_share` allows for sketch error in either direction.
    share_threshold = 0.75 * min_share
    values = events.unpivot([], list(columns), "column_name", "value").dropna()
    top_k = expr(f"approx_top_k(value, {int(2 / min_share)}, {HEAVY_HITTER_COUNTERS})")
    summaries = values.groupBy("column_name").agg(
        count("*").alias("total_count"), top_k.alias("top")
    )
    candidates = summaries.selectExpr(
        "column_name", "inline(top) AS (hot_value, estimated_count)", "total_count"
    )
    return candidates.filter(
        col("estimated_count") >= share_threshold * col("total_count")
    )


def estimate_ingest_delays(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate browser-to-collector delay percentiles per publisher."""
    delay_ms = micros_to_ms(to_epoch_micros(parse_receipt_time())) - col("event_ms")
    delays = timed(events).select("publisher_id", delay_ms.alias("delay_ms"))
    summaries = delays.groupBy("publisher_id").agg(
        count("delay_ms").alias("event_count"),
        percentile_approx(
            "delay_ms", [pct / 100 for pct in percentiles], DELAY_ACCURACY
        ).alias("delay_ms"),
        lit(list(percentiles)).alias("pct"),
    )
    exploded = summaries.filter("event_count > 0").select(
        "publisher_id", "event_count", inline(arrays_zip("pct", "delay_ms"))
    )
    return exploded.select("publisher_id", "pct", "event_count", "delay_ms")


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each campaign's distinct visitors per day, per week and overall from stored daily sketches."""
    store = Store.named(spark, DAILY_REACH.name, output_dir)
    store_daily_reach(read_table(spark, data_dir, "tracking_events"), store)
    return estimate_reach_by_period(store.read(DAILY_REACH))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many visitors each pair of publishers shares."""
    return estimate_audience_overlap(read_table(spark, data_dir, "tracking_events"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postings, campaigns and visitors that dominate traffic, using bounded memory."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "tracking_events"), ["job_id", "campaign_id", "uid"]
    )


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's ingestion delay to help choose streaming watermarks."""
    return estimate_ingest_delays(read_table(spark, data_dir, "tracking_events"))
