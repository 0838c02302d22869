"""Detect bots from visitor click behaviour so that their clicks can be excluded from billing."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, expr, isnotnull, when

from boardflow.functions.events import charge, count_event_type, is_event_type, timed
from boardflow.operators.timeline import nearest_non_null, build_timeline
from boardflow.reports.spend import REPEAT_CLICK_WINDOW_MS
from boardflow.sources.dataset import read_table


class BotSignal(NamedTuple):
    """A binomial signal: its `count` and `trials` columns and its expected rates for humans and bots."""

    count: str
    trials: str
    human_rate: float
    bot_rate: float

    def evidence(self) -> Column:
        """Return the log-likelihood ratio of bot to human."""
        positives = col(self.count)
        negatives = col(self.trials) - col(self.count)
        positive_log_ratio = math.log(self.bot_rate / self.human_rate)
        negative_log_ratio = math.log((1 - self.bot_rate) / (1 - self.human_rate))
        return positives * positive_log_ratio + negatives * negative_log_ratio


BOT_SIGNALS = (
    BotSignal("rapid_clicks", "click_gaps", human_rate=0.15, bot_rate=0.5),
    BotSignal("unviewed_jobs", "clicked_jobs", human_rate=0.15, bot_rate=0.5),
    BotSignal("unapplied_jobs", "clicked_jobs", human_rate=0.8, bot_rate=0.99),
)
BOT_PRIOR = 0.001
UNBILLED_SCORE_THRESHOLD = 0.99


def compute_bot_scores(events: DataFrame) -> DataFrame:
    """Return one row per visitor who clicked, with signal counts, a `bot_score` from 0 to 1 and unbilled spend.

    The score is the Bayesian posterior probability that the visitor is a bot. A few suspicious clicks cannot
    outweigh the low prior, but a sustained pattern does. High click volume is not a signal in itself.
    """
    actions = events.filter(
        is_event_type("view", "click", "conversion") & isnotnull("uid")
    )
    visitor_job_stats = actions.groupBy("uid", "job_id").agg(
        *(
            count_event_type(kind).alias(kind)
            for kind in ("view", "click", "conversion")
        ),
        F.sum(charge()).alias("spend"),
    )
    visitor_stats = (
        visitor_job_stats.filter("click > 0")
        .groupBy("uid")
        .agg(
            F.sum("click").alias("click_count"),
            F.sum("spend").cast("double").alias("spend"),
            F.count("job_id").alias("clicked_jobs"),
            expr("count_if(job_id IS NOT NULL AND view = 0) AS unviewed_jobs"),
            expr("count_if(job_id IS NOT NULL AND conversion = 0) AS unapplied_jobs"),
        )
    )
    visitors = visitor_stats.join(_count_click_gaps(events), "uid", "left").fillna(
        0, ["click_gaps", "rapid_clicks"]
    )

    log_odds = sum(signal.evidence() for signal in BOT_SIGNALS) + math.log(
        BOT_PRIOR / (1 - BOT_PRIOR)
    )
    is_bot = col("bot_score") >= UNBILLED_SCORE_THRESHOLD
    return visitors.withColumn("bot_score", 1 / (1 + exp(-log_odds))).withColumns(
        {"is_bot": is_bot, "unbilled_spend": when(is_bot, col("spend")).otherwise(0.0)}
    )


def _count_click_gaps(events: DataFrame) -> DataFrame:
    """Count total and short gaps between clicks per uid. Reloaded events share a timestamp and are deduplicated."""
    clicks = timed(events.filter(is_event_type("click")), "uid").select(
        "uid", "event_ms"
    )
    clicks, timeline = build_timeline(clicks.distinct(), ["uid"], ["event_ms"])
    with_previous = timeline.before(
        clicks, previous_ms=nearest_non_null(col("event_ms"))
    )
    return with_previous.groupBy("uid").agg(
        F.count("previous_ms").alias("click_gaps"),
        count_if(col("event_ms") - col("previous_ms") <= REPEAT_CLICK_WINDOW_MS).alias(
            "rapid_clicks"
        ),
    )


def bot_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score for every visitor with a click in the tracking events."""
    return compute_bot_scores(read_table(spark, data_dir, "tracking_events"))
