"""Record health metrics for streaming queries, and alert when one fails or stalls."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.streaming.job import INPUT

log = logging.getLogger(__name__)

HEALTH_TABLE = Table(
    "stream_health",
    "stream string, observed_at timestamp_ntz, status string, batch_no bigint, input_rows bigint, "
    "duration_ms bigint, rows_per_second double, backlog bigint, error string, alert boolean",
)


@dataclass
class _QueryRunState:
    """Monitoring state for one run of a query."""

    progressed_at: float
    last_batch: int = -1
    last_report: str | None = None
    alerted: bool = False
    has_failed: bool = False


class HealthMonitor:
    """Record one row per completed batch, failure and stall.

    Uses polling because a hung query emits no listener events. A query is stalled when it has in-flight or
    pending data but completes no batch for `stall_seconds`. Each stall raises one alert.
    """

    def __init__(
        self,
        store: Store,
        stall_seconds: float = 600,
        on_alert: Callable[[dict], None] | None = None,
    ):
        self.store = store
        self.stall_seconds = stall_seconds
        self.on_alert = on_alert
        self._watches: dict[str, _QueryRunState] = {}

    def poll(
        self, name: str, query: StreamingQuery, get_backlog: Callable[[], int | None]
    ) -> None:
        """Record query activity since the last poll. Call `get_backlog` only on progress, failure or a possible stall."""
        now = time.monotonic()
        state = self._watches.setdefault(query.runId, _QueryRunState(progressed_at=now))
        error = None if state.has_failed else query.exception()
        entries = self._finished_batches(query, state)
        if entries:
            state.progressed_at, state.last_batch, state.alerted = (
                now,
                entries[-1]["batch_no"],
                False,
            )
        stall_suspected = (
            query.isActive
            and not state.alerted
            and now - state.progressed_at >= self.stall_seconds
        )
        if not (entries or error or stall_suspected):
            return

        backlog = get_backlog()
        later_batch_rows = 0
        for entry in reversed(entries):
            entry["backlog"] = None if backlog is None else backlog + later_batch_rows
            later_batch_rows += entry["input_rows"]
        if error:
            state.has_failed = True
            entries.append(
                {"status": "failed", "backlog": backlog, "error": str(error)}
            )
        elif stall_suspected and (backlog or query.status["isDataAvailable"]):
            state.alerted = True
            entries.append({"status": "stalled", "backlog": backlog})
        elif stall_suspected:
            state.progressed_at = now
        self._record(name, entries)

    def records(self) -> DataFrame:
        return self.store.read(HEALTH_TABLE)

    @staticmethod
    def _finished_batches(query: StreamingQuery, state: _QueryRunState) -> list[dict]:
        last_progress = query.lastProgress
        if last_progress is None or last_progress.timestamp == state.last_report:
            return []
        state.last_report = last_progress.timestamp
        return [
            _extract_batch_metrics(progress)
            for progress in query.recentProgress
            if progress.batchId > state.last_batch and "addBatch" in progress.durationMs
        ]

    def _record(self, name: str, entries: list[dict]) -> None:
        observed_at = datetime.now(timezone.utc).replace(tzinfo=None)
        for entry in entries:
            entry.update(
                stream=name,
                observed_at=observed_at.isoformat(),
                alert=entry["status"] != "ok",
            )
        with self.store.transaction() as tx:
            tx.append_values(HEALTH_TABLE, entries)
        for entry in entries:
            if entry["alert"]:
                log.error(
                    "%s has %s with a backlog of %s",
                    name,
                    entry["status"],
                    entry["backlog"],
                )
                if self.on_alert:
                    self.on_alert(entry)


def _extract_batch_metrics(progress: StreamingQueryProgress) -> dict:
    observed_input = progress.observedMetrics.get(INPUT)
    input_rows = observed_input["rows"] if observed_input else progress.numInputRows
    duration_ms = progress.durationMs["triggerExecution"]
    return {
        "status": "ok",
        "batch_no": progress.batchId,
        "input_rows": input_rows,
        "duration_ms": duration_ms,
        "rows_per_second": 1000 * input_rows / max(duration_ms, 1),
    }
