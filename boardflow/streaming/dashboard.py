"""Serve dashboard queries from the search sink while a stream writes to it."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from boardflow.schemas import SEARCH
from boardflow.session import materialize, temporary_tables, new_output_path
from boardflow.sinks.database import Database
from boardflow.sinks.database_sink import DatabaseSink, open_sink
from boardflow.sinks.keyed_sink import KeyedSink
from boardflow.sources.topics import TopicFolder
from boardflow.streaming.job import RunOptions
from boardflow.streaming.sinks import AppendToSink

log = logging.getLogger(__name__)


class Dashboard:
    """Read the search sink at `path`, or its table in `database`. Baseline counts are captured on construction.

    The table is the only state shared with the stream, and a refresh only sees fully committed batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: Database | None = None
    ):
        self._sink = open_sink(spark, path, SEARCH, database)
        self._first = materialize(self._sink.counts_by("minor_category"))

    def refresh(self) -> DataFrame:
        """Return baseline and current posting counts per minor category, largest first. Nulls form one category."""
        baseline = self._first.selectExpr(
            "minor_category", "count AS first_count", "0L AS job_count"
        )
        current = materialize(self._sink.counts_by("minor_category")).selectExpr(
            "minor_category", "0L", "count"
        )
        sums = (F.sum(name).alias(name) for name in ("first_count", "job_count"))
        return (
            baseline.union(current)
            .groupBy("minor_category")
            .agg(*sums)
            .orderBy(desc("job_count"), "minor_category")
        )

    def follow(
        self, on_refresh: Callable[[DataFrame], None], wait: Callable[[], bool | None]
    ) -> DataFrame:
        """Pass refreshed counts to `on_refresh` until `wait` returns true, then return a final refresh."""
        while True:
            with temporary_tables():
                on_refresh(self.refresh())
            if wait():
                return self.refresh()


def _log_growth(counts: DataFrame) -> None:
    totals = counts.selectExpr(
        "count(*)",
        "coalesce(sum(job_count), 0)",
        "coalesce(sum(job_count - first_count), 0)",
    )
    log.info(
        "dashboard: %d categories with %d postings, %d of them new", *totals.first()
    )


def live_sink_dashboard(
    spark: SparkSession,
    data_dir: str,
    max_rows: int | None = None,
    refresh_seconds: int = 5,
    database: Database | None = None,
) -> DataFrame:
    """Refresh the dashboard while posting messages stream into the search sink, and return each category's growth."""
    if database:
        sink = DatabaseSink.copy_of(spark, data_dir, SEARCH, database)
    else:
        sink = KeyedSink.copy_of(spark, data_dir, SEARCH)
    dashboard = Dashboard(spark, sink.path, database)
    source = TopicFolder.of_dataset(spark, data_dir)
    checkpoint = new_output_path(spark, "checkpoint")
    query = AppendToSink(sink).start(source, checkpoint, RunOptions(max_rows))
    try:
        return dashboard.follow(
            _log_growth, wait=lambda: query.awaitTermination(refresh_seconds)
        )
    finally:
        query.stop()
