"""Streaming jobs that apply CDC inserts, updates and deletes, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from boardflow.operators.changes import CHANGE_ID, deliveries, get_latest_changes
from boardflow.replication.apply import merge_deliveries, sink_deliveries
from boardflow.schemas import ARRIVAL_ORDER, SEARCH
from boardflow.session import materialize, new_output_path
from boardflow.sinks.keyed_sink import KeyedSink
from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.streaming.job import Batch, StreamJob


class SinkMirror(StreamJob):
    """Replicate a source table to a sink. A stale change never overwrites a newer row or restores a deleted one."""

    is_replayable = True

    def __init__(self, sink: KeyedSink):
        super().__init__(sink.store)
        self.sink = sink
        self.tables = (sink.table,)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return sink_deliveries(messages, self.sink.table)

    def write(self, batch: Batch) -> dict[str, int]:
        return merge_deliveries(batch.tx, self.sink, batch.rows)

    def result(self) -> DataFrame:
        return self.sink.rows()


class CategoryCounts(StreamJob):
    """Maintain posting counts per minor category incrementally by applying each batch's deltas."""

    tables = (SEARCH,)
    POSTINGS = Table(
        "postings",
        "row_key string, lsn bigint, is_live boolean, minor_category string",
        ("row_key",),
    )
    COUNTS = Table(
        "category_counts",
        "minor_category string, job_count bigint",
        ("minor_category",),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        changes = deliveries(messages, self.tables, ["minor_category"])
        return changes.selectExpr(
            *CHANGE_ID, *ARRIVAL_ORDER, "op <> 'd' AS is_live", "image.minor_category"
        )

    def write(self, batch: Batch) -> dict[str, int]:
        tx = batch.tx
        stored = tx.read(self.POSTINGS, keys_of=batch.rows).select(
            "row_key", struct("*").alias("old")
        )
        latest = get_latest_changes(batch.rows, "is_live", "minor_category")
        changed = materialize(
            latest.join(stored, "row_key", "left").filter(
                "old IS NULL OR lsn > old.lsn"
            )
        )
        changed_count = tx.merge(self.POSTINGS, changed)

        deltas = changed.filter("is_live").selectExpr(
            "minor_category", "1L AS job_count"
        )
        deltas = deltas.union(
            changed.filter("old.is_live").selectExpr("old.minor_category", "-1L")
        )
        combined = deltas.union(tx.read(self.COUNTS, keys_of=deltas))
        counts = combined.groupBy("minor_category").agg(
            F.sum("job_count").alias("job_count")
        )
        tx.merge(
            self.COUNTS,
            counts.filter("job_count > 0"),
            removing=counts.filter("job_count = 0"),
        )
        return {"postings_changed": changed_count}

    def result(self) -> DataFrame:
        return self.store.read(self.COUNTS)


def stream_search_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search topic into an empty sink and return the resulting mirror of the postings table."""
    sink = KeyedSink(spark, new_output_path(spark, "search_mirror"), SEARCH)
    SinkMirror(sink).run_on_dataset(data_dir)
    return sink.rows("last_lsn")


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search topic and return the dashboard's posting counts per minor category."""
    return CategoryCounts(Store.named(spark, "category_counts")).run_on_dataset(
        data_dir
    )
