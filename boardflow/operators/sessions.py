"""Sessionize visitor activity by merging time intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from boardflow.functions.times import MINUTE_MS
from boardflow.operators.timeline import Timeline, running_max

SESSION_GAP_MS = 30 * MINUTE_MS


def with_session_start(
    intervals: DataFrame, timeline: Timeline, gap_ms: int
) -> DataFrame:
    """Add `session_ms`, the start of the session that contains each interval from `start_ms` to `end_ms`.

    An interval must not contain an inactivity gap of `gap_ms`. It may be one event, the events of a time bucket no
    wider than the gap, or an existing session. Intervals may overlap. `timeline` must order them by `start_ms`.
    """
    start = col("start_ms")
    intervals = timeline.before(intervals, _active_until=running_max(col("end_ms")))
    session_start = when(
        coalesce(start - col("_active_until") >= gap_ms, lit(True)), start
    )
    intervals = timeline.before(
        intervals.withColumn("_opening", session_start),
        _opened=running_max(col("_opening")),
    )
    return intervals.withColumn("session_ms", coalesce("_opening", "_opened")).drop(
        "_active_until", "_opening", "_opened"
    )
