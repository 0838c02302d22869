"""Decode the search topic's CDC events into the shared input for the history jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from boardflow.operators.changes import changes, deliveries
from boardflow.operators.timeline import Timeline, build_timeline
from boardflow.schemas import SEARCH


def posting_changes(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return (job_id, lsn, op, commit_ms, image) for each change, with the row image pruned to `fields`."""
    change_events = changes(
        deliveries(messages, [SEARCH], fields), "op", "commit_ms", "image"
    )
    return change_events.selectExpr(
        "row_key AS job_id", "lsn", "op", "commit_ms", "image"
    )


def build_posting_timeline(
    messages: DataFrame, fields: Sequence[str] = ()
) -> tuple[DataFrame, Timeline]:
    """Return `posting_changes`, decoded only once, and a timeline keyed by job_id and ordered by LSN."""
    return build_timeline(posting_changes(messages, fields), ["job_id"], ["lsn"])
