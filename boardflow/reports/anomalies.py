"""Detect hourly spikes and drops in publisher traffic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from boardflow.functions.events import timed
from boardflow.functions.times import (
    DAY_MS,
    HOUR_MS,
    floor_to,
    epoch_ms_to_timestamp,
    to_epoch_ms,
)
from boardflow.sources.dataset import read_table

BASELINE_DAYS = 7
ANOMALY_FACTOR = 3
ANOMALY_MARGIN = 10


def detect_hourly_anomalies(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the hours whose event count deviates sharply from that hour's median over the previous seven days.

    Each hourly count is exploded to its own hour and the seven hours whose baseline includes it. An hour
    with no rows has a count and baseline of 0, so there is no need to cross join all publishers and hours.
    """
    hour_ms = floor_to(col("event_ms"), HOUR_MS).alias("hour_ms")
    hourly_counts = (
        timed(events, "publisher_id").groupBy("publisher_id", hour_ms).count()
    )
    exploded = hourly_counts.withColumn(
        "days_back", explode(sequence(lit(0), lit(BASELINE_DAYS)))
    )
    target_hour_ms = col("hour_ms") + col("days_back") * DAY_MS
    in_period = (target_hour_ms >= to_epoch_ms(first_day)) & (
        target_hour_ms < to_epoch_ms(last_day) + DAY_MS
    )

    baseline_counts = sort_array(
        collect_list(expr("IF(days_back > 0, count, NULL)")), asc=False
    )
    hourly_stats = (
        exploded.filter(in_period)
        .groupBy(
            "publisher_id", epoch_ms_to_timestamp(target_hour_ms).alias("event_hour")
        )
        .agg(
            expr("sum(IF(days_back = 0, count, 0)) AS event_count"),
            coalesce(get(baseline_counts, BASELINE_DAYS // 2), lit(0)).alias(
                "baseline"
            ),
        )
    )

    def exceeds_threshold(high_col: str, low_col: str) -> Column:
        return col(high_col) >= ANOMALY_FACTOR * col(low_col) + ANOMALY_MARGIN

    anomaly = when(exceeds_threshold("event_count", "baseline"), "spike").when(
        exceeds_threshold("baseline", "event_count"), "drop"
    )
    return hourly_stats.withColumn("anomaly", anomaly).filter("anomaly IS NOT NULL")


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 10),
    last_day: date = date(2025, 3, 30),
) -> DataFrame:
    """Flag the hours in which a publisher's traffic spikes or drops relative to previous days."""
    return detect_hourly_anomalies(
        read_table(spark, data_dir, "tracking_events"), first_day, last_day
    )
