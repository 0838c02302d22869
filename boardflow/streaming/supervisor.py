"""Run multiple streaming jobs concurrently and restart any that fail."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boardflow.schemas import CAPTURED_TABLES
from boardflow.session import new_output_path
from boardflow.sinks.keyed_sink import KeyedSink
from boardflow.sinks.store import Store
from boardflow.sources.topics import MessageSource, TopicFolder
from boardflow.streaming.health import HealthMonitor
from boardflow.streaming.job import RunOptions, StreamJob
from boardflow.streaming.ledger import consumed_through
from boardflow.streaming.sinks import AppendToSink

log = logging.getLogger(__name__)

POLL_SECONDS = 0.2
# Exponential backoff: the restart delay doubles with each consecutive failure.
INITIAL_BACKOFF_SECONDS = 2.0


def run_streams(
    jobs: Mapping[str, StreamJob],
    source: MessageSource,
    checkpoint_root: str,
    options: RunOptions = RunOptions(),
    max_restarts: int = 5,
    monitor: HealthMonitor | None = None,
) -> Counter[str]:
    """Run the jobs to completion, each checkpointed at `<checkpoint_root>/<name>`, and return their restart counts.

    A failed query is logged and restarted independently. If `max_restarts` consecutive restarts complete no batch,
    the other queries are stopped and its exception is raised.
    """
    restarts: Counter[str] = Counter()
    consecutive_failures: Counter[str] = Counter()
    scheduled_starts = dict.fromkeys(jobs, time.monotonic())
    active_queries: dict[str, StreamingQuery] = {}

    def schedule_restart(name: str, failed_query: StreamingQuery) -> None:
        log.error("stream %s failed: %s", name, failed_query.exception())
        prior_failures = 0 if failed_query.lastProgress else consecutive_failures[name]
        if prior_failures >= max_restarts:
            raise failed_query.exception()
        scheduled_starts[name] = (
            time.monotonic() + INITIAL_BACKOFF_SECONDS * 2**prior_failures
        )
        consecutive_failures[name] = prior_failures + 1
        restarts[name] += 1

    try:
        while active_queries or scheduled_starts:
            for name in [
                name
                for name, start_at in scheduled_starts.items()
                if start_at <= time.monotonic()
            ]:
                del scheduled_starts[name]
                active_queries[name] = jobs[name].start(
                    source, f"{checkpoint_root}/{name}", options
                )
            time.sleep(POLL_SECONDS)
            for name, query in list(active_queries.items()):
                is_terminated = not query.isActive
                if monitor:
                    monitor.poll(
                        name, query, partial(_get_backlog, source, jobs[name], query)
                    )
                if is_terminated and active_queries.pop(name).exception():
                    schedule_restart(name, query)
    finally:
        for query in active_queries.values():
            query.stop()
    return restarts


def _get_backlog(
    source: MessageSource, job: StreamJob, query: StreamingQuery
) -> int | None:
    return source.backlog(job.topics, query, consumed_through(job.store))


def _run_sink_streams(
    spark: SparkSession, data_dir: str, monitor: HealthMonitor | None = None
) -> list[AppendToSink]:
    jobs = {
        table.sink_name: AppendToSink(KeyedSink.copy_of(spark, data_dir, table))
        for table in CAPTURED_TABLES
    }
    run_streams(
        jobs,
        TopicFolder.of_dataset(spark, data_dir),
        new_output_path(spark, "checkpoints"),
        monitor=monitor,
    )
    return list(jobs.values())


def both_streams_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search and tracking sink streams concurrently and return each topic's message counts by outcome."""
    return reduce(
        DataFrame.union, (job.account() for job in _run_sink_streams(spark, data_dir))
    )


def stream_health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both sink streams with a health monitor and return the recorded batch metrics, backlog and alerts."""
    monitor = HealthMonitor(Store.named(spark, "stream_health"))
    _run_sink_streams(spark, data_dir, monitor)
    return monitor.records()
