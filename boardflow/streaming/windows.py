"""Streaming event-time aggregations. Each batch updates only the affected windows or sessions, regardless of age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence, when

from boardflow.functions.events import charge, count_event_type, is_event_type, timed
from boardflow.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    epoch_ms_to_timestamp,
)
from boardflow.operators.keyed import top_n_per_key, build_range_filter
from boardflow.operators.sessions import SESSION_GAP_MS, with_session_start
from boardflow.operators.timeline import Timeline
from boardflow.schemas import TRACKING
from boardflow.session import materialize
from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.streaming.dedup import streamed_events
from boardflow.streaming.job import Batch, StreamJob

QUARTER_HOUR_MS = 15 * MINUTE_MS


def _compute_updated_totals(
    batch: Batch, table: Table, increments: DataFrame
) -> DataFrame:
    """Return updated totals for the keys in `increments`. The table's composite key must include `window_ms`."""
    stored = batch.tx.read(
        table,
        keys_of=increments,
        key_filter=build_range_filter(increments, "window_ms"),
    )
    sums = (
        F.sum(name).alias(name) for name in increments.columns if name not in table.key
    )
    return increments.unionByName(stored).groupBy(*table.key).agg(*sums)


class CampaignWindows(StreamJob):
    """Aggregate events, clicks, conversions and spend per campaign in 15-minute tumbling windows."""

    tables = (TRACKING,)
    WINDOWS = Table(
        "campaign_windows",
        "window_ms bigint, campaign_id string, event_count bigint, click_count bigint, conversions bigint, "
        "spend decimal(28,4)",
        key=("window_ms", "campaign_id"),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return timed(
            streamed_events(messages, ["campaign_id", "custom_track", "bid", "ts"])
        ).select(
            floor_to(col("event_ms"), QUARTER_HOUR_MS).alias("window_ms"),
            "campaign_id",
            lit(1).alias("event_count"),
            when(is_event_type("click"), 1).otherwise(0).alias("click_count"),
            when(is_event_type("conversion"), 1).otherwise(0).alias("conversions"),
            charge().alias("spend"),
        )

    def write(self, batch: Batch) -> dict[str, int]:
        return {
            "windows": batch.tx.merge(
                self.WINDOWS, _compute_updated_totals(batch, self.WINDOWS, batch.rows)
            )
        }

    def result(self) -> DataFrame:
        return self.store.read(self.WINDOWS).select(
            epoch_ms_to_timestamp(col("window_ms")).alias("window_start"),
            "campaign_id",
            "event_count",
            "click_count",
            "conversions",
            col("spend").cast("double"),
        )


class TrendingJobs(StreamJob):
    """Rank the most clicked postings in one-hour windows that slide every 15 minutes.

    Counts only increase, so a window's new top N comes from its previous top N and the postings clicked in this batch.
    """

    tables = (TRACKING,)
    PLACES = 3
    COUNTS = Table(
        "window_clicks",
        "window_ms bigint, job_id string, click_count bigint",
        ("window_ms", "job_id"),
    )
    RANKING = Table(
        "ranking",
        "window_ms bigint, place int, job_id string, click_count bigint",
        ("window_ms",),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        events = streamed_events(messages, ["job_id", "custom_track", "ts"])
        last_start = floor_to(col("event_ms"), QUARTER_HOUR_MS)
        window_starts = sequence(
            last_start - (HOUR_MS - QUARTER_HOUR_MS), last_start, lit(QUARTER_HOUR_MS)
        )
        clicks = timed(events.filter(is_event_type("click")), "job_id")
        return clicks.select(
            explode(window_starts).alias("window_ms"),
            "job_id",
            lit(1).alias("click_count"),
        )

    def write(self, batch: Batch) -> dict[str, int]:
        tx = batch.tx
        counts = materialize(_compute_updated_totals(batch, self.COUNTS, batch.rows))
        tx.merge(self.COUNTS, counts)
        stored_ranking = tx.read(
            self.RANKING,
            keys_of=counts,
            key_filter=build_range_filter(counts, "window_ms"),
        )
        candidates = counts.unionByName(
            stored_ranking.drop("place").join(
                counts, list(self.COUNTS.key), "left_anti"
            )
        )
        ranking = top_n_per_key(
            candidates, ["window_ms"], [desc("click_count"), "job_id"], self.PLACES
        )
        return {"places": tx.merge(self.RANKING, ranking)}

    def result(self) -> DataFrame:
        window_start = epoch_ms_to_timestamp(col("window_ms")).alias("window_start")
        return self.store.read(self.RANKING).select(
            window_start, "place", "job_id", "click_count"
        )


class VisitorSessions(StreamJob):
    """Sessionize events per visitor, allowing late events to extend or merge existing sessions.

    Spark's `session_window` either needs a watermark, which would drop late events, or rewrites all sessions on
    every batch. This job merges a batch's events only with the same visitors' stored sessions that may be affected.
    """

    tables = (TRACKING,)
    SESSIONS = Table(
        "sessions",
        "uid string, start_ms bigint, end_ms bigint, event_count bigint, click_count bigint",
        key=("uid", "start_ms"),
        bucket_by=("uid",),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        events = timed(streamed_events(messages, ["uid", "custom_track", "ts"]), "uid")
        return events.selectExpr("uid", "custom_track", "event_ms AS start_ms")

    def write(self, batch: Batch) -> dict[str, int]:
        events = batch.rows.withColumn(
            "slot", floor_to(col("start_ms"), SESSION_GAP_MS)
        )
        time_buckets = events.groupBy("uid", "slot").agg(
            F.min("start_ms").alias("start_ms"),
            F.max("start_ms").alias("end_ms"),
            count("*").alias("event_count"),
            count_event_type("click").alias("click_count"),
        )
        candidate_sessions = (
            batch.tx.read(self.SESSIONS, keys_of=events.select("uid"))
            .filter(
                col("end_ms")
                > events.select(F.min("start_ms") - SESSION_GAP_MS).scalar()
            )
            .join(
                events.groupBy("uid").agg(F.min("start_ms").alias("earliest_ms")), "uid"
            )
            .filter(col("earliest_ms") - col("end_ms") < SESSION_GAP_MS)
        )
        intervals = time_buckets.unionByName(
            candidate_sessions, allowMissingColumns=True
        )
        timeline = Timeline.of(events, ["uid"], ["start_ms", "slot"], batch.row_count)
        sessions = (
            with_session_start(intervals, timeline, SESSION_GAP_MS)
            .groupBy("uid", "session_ms")
            .agg(
                F.max("end_ms").alias("end_ms"),
                *(F.sum(name).alias(name) for name in ("event_count", "click_count")),
            )
        )
        merged = sessions.withColumnRenamed("session_ms", "start_ms")
        return {
            "entries": batch.tx.merge(
                self.SESSIONS, merged, removing=candidate_sessions
            )
        }

    def result(self) -> DataFrame:
        return self.store.read(self.SESSIONS).select(
            "uid",
            epoch_ms_to_timestamp(col("start_ms")).alias("session_start"),
            epoch_ms_to_timestamp(col("end_ms")).alias("session_end"),
            "event_count",
            "click_count",
        )


def stream_campaign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracking topic and return clicks, conversions and spend per campaign and 15-minute window."""
    return CampaignWindows(Store.named(spark, "campaign_windows")).run_on_dataset(
        data_dir
    )


def stream_trending_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracking topic and return the three most clicked postings per one-hour sliding window."""
    return TrendingJobs(Store.named(spark, "trending_jobs")).run_on_dataset(data_dir)


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracking topic and return the visitor sessions."""
    return VisitorSessions(Store.named(spark, "visitor_sessions")).run_on_dataset(
        data_dir
    )
