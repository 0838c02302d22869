"""Streaming jobs that compare each event with a running aggregate, so results are independent of batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, isnotnull, lit

from boardflow.functions.events import charge, event_ms, is_event_type
from boardflow.functions.times import MINUTE_MS, epoch_ms_to_timestamp
from boardflow.operators.keyed import first_per_key
from boardflow.operators.timeline import Timeline, running_max, total
from boardflow.reports.spend import get_campaign_budgets
from boardflow.schemas import ARRIVAL_ORDER, SEARCH, TRACKING
from boardflow.session import materialize
from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.sources.dataset import read_table
from boardflow.streaming.dedup import streamed_events
from boardflow.streaming.job import Batch, StreamJob


class BudgetAlerts(StreamJob):
    """Alert once per threshold (80% and 100% of budget), on the first click at which a campaign's spend reaches it."""

    tables = (TRACKING,)
    THRESHOLDS_PCT = (80, 100)
    TOTALS = Table(
        "campaign_totals", "campaign_id string, spent decimal(28,4)", ("campaign_id",)
    )
    ALERTS = Table(
        "budget_alerts",
        "campaign_id string, threshold_pct int, click_uuid string, alert_time timestamp_ntz, "
        "total_spend double, budget double",
    )

    def __init__(self, store: Store, postings: DataFrame):
        super().__init__(store)
        self.budgets = materialize(get_campaign_budgets(postings).filter("budget > 0"))

    def prepare(self, messages: DataFrame) -> DataFrame:
        events = streamed_events(messages, ["campaign_id", "custom_track", "bid"])
        clicks = events.filter(is_event_type("click") & isnotnull("campaign_id"))
        return clicks.select(
            "campaign_id", "uuid", *ARRIVAL_ORDER, charge().alias("charge")
        )

    def write(self, batch: Batch) -> dict[str, int]:
        tx, clicks = batch.tx, batch.rows
        stored_spend = tx.read(self.TOTALS, keys_of=clicks)
        budgets = self.budgets.join(
            clicks.select("campaign_id").distinct(), "campaign_id", "left_semi"
        )
        thresholds = budgets.withColumn(
            "threshold_pct", explode(lit(list(self.THRESHOLDS_PCT)))
        )
        pending_thresholds = thresholds.join(
            tx.read(self.ALERTS), ["campaign_id", "threshold_pct"], "left_anti"
        )

        timeline = Timeline.of(clicks, ["campaign_id"], ARRIVAL_ORDER, batch.row_count)
        running_spend = timeline.before(clicks, earlier=total(col("charge")))
        joined = timeline.hot.join(
            running_spend, pending_thresholds.join(stored_spend, "campaign_id", "left")
        )
        breaches = joined.withColumn(
            "total_spend", expr("coalesce(spent, 0) + earlier + charge")
        ).filter("total_spend >= budget * threshold_pct * 0.01")
        alerts = first_per_key(
            breaches, ["campaign_id", "threshold_pct"], ARRIVAL_ORDER
        )
        alert_count = tx.append(
            self.ALERTS,
            alerts.withColumnsRenamed({"uuid": "click_uuid", "msg_time": "alert_time"}),
        )

        charges = clicks.select("campaign_id", "charge").union(stored_spend)
        tx.merge(
            self.TOTALS,
            charges.groupBy("campaign_id").agg(F.sum("charge").alias("spent")),
        )
        return {"alerts": alert_count}

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS)


class LateEvents(StreamJob):
    """Route events more than `LATE_AFTER_MS` behind their partition's event-time high-water mark to a separate table."""

    tables = (TRACKING,)
    LATE_AFTER_MS = 10 * MINUTE_MS
    _EVENT = (
        "partition_no bigint, msg_offset bigint, uuid string, event_time timestamp_ntz"
    )
    TIMELY = Table("timely_events", _EVENT)
    LATE = Table("late_events", f"{_EVENT}, high_mark timestamp_ntz, behind_ms bigint")
    MARKS = Table("high_marks", "partition_no bigint, mark_ms bigint")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return streamed_events(messages, ["ts"]).select(
            "uuid", *ARRIVAL_ORDER, event_ms().alias("event_ms")
        )

    def write(self, batch: Batch) -> dict[str, int]:
        tx, events = batch.tx, batch.rows
        marks = tx.read(self.MARKS)
        timeline = Timeline.of(events, ["partition_no"], ARRIVAL_ORDER, batch.row_count)
        with_marks = timeline.before(
            timeline.hot.join(events, marks, "left"),
            batch_mark_ms=running_max(col("event_ms")),
        )
        high_water_mark = greatest("mark_ms", "batch_mark_ms")
        events_with_lag = materialize(
            with_marks.select(
                "partition_no",
                "msg_offset",
                "uuid",
                epoch_ms_to_timestamp(col("event_ms")).alias("event_time"),
                epoch_ms_to_timestamp(high_water_mark).alias("high_mark"),
                coalesce(high_water_mark - col("event_ms"), lit(0)).alias("behind_ms"),
            )
        )
        event_times = events.select("partition_no", "event_ms").union(marks)
        tx.replace(
            self.MARKS,
            event_times.groupBy("partition_no").agg(F.max("event_ms").alias("mark_ms")),
        )
        is_late = col("behind_ms") > self.LATE_AFTER_MS
        return {
            "late": tx.append(self.LATE, events_with_lag.filter(is_late)),
            "timely": tx.append(self.TIMELY, events_with_lag.filter(~is_late)),
        }

    def result(self) -> DataFrame:
        return self.store.read(self.LATE)


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracking topic and return the budget alerts raised."""
    postings = read_table(spark, data_dir, SEARCH.name)
    return BudgetAlerts(Store.named(spark, "budget_alerts"), postings).run_on_dataset(
        data_dir
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracking topic and return events more than ten minutes behind their partition's high-water mark."""
    return LateEvents(Store.named(spark, "late_events")).run_on_dataset(data_dir)
