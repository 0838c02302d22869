"""Shared framework for streaming jobs: checkpointing and one atomic commit per micro-batch."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boardflow.schemas import CapturedTable
from boardflow.session import materialize_and_count, new_output_path
from boardflow.sinks.store import Store, Transaction
from boardflow.sources.topics import MessageSource, TopicFolder
from boardflow.streaming.backlog import read_rate_limited_stream

log = logging.getLogger(__name__)

# Observed metric counting a batch's rows from the job's topics. Spark's count includes other topics in the same files.
INPUT = "input"

# State can exceed the JVM heap, so default to RocksDB unless the session configures another provider.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job.

    With a trigger `interval`, such as '10 seconds', it runs until stopped; otherwise, until available data is consumed.
    `after_commit` is called with each batch ID once the batch's rows are visible, before Spark commits
    the batch to the checkpoint. `sample_rows` logs that many rows of each batch, with their schema.
    """

    max_rows: int | None = None
    interval: str | None = None
    after_commit: Callable[[int], None] | None = None
    sample_rows: int = 0


@dataclass(frozen=True)
class Batch:
    """A micro-batch's materialized rows and the transaction for all writes derived from them."""

    stream_id: str
    number: int
    rows: DataFrame
    row_count: int
    tx: Transaction


class StreamJob(ABC):
    """Base class for jobs that stream topics into the tables of one store.

    A batch's writes and its ID are committed atomically. An error stops the query without committing,
    and a restart retries that batch. If Spark replays a batch that is already committed, it is skipped.

    A new checkpoint reads the topics from the beginning. To prevent double counting, a job rejects a store
    populated under another checkpoint unless `is_replayable` is set.
    """

    tables: tuple[CapturedTable, ...]
    is_replayable = False

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the streaming transformations: decode messages and select only the required columns."""

    def condense(self, batch_df: DataFrame, source: MessageSource) -> DataFrame:
        """Reduce a prepared batch to the data `write` needs. Only the result is materialized as the `Batch`."""
        return batch_df

    @abstractmethod
    def write(self, batch: Batch) -> Mapping[str, int]:
        """Write a non-empty batch and return counts for logging."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    @property
    def topics(self) -> list[str]:
        return [table.topic for table in self.tables]

    @property
    def name(self) -> str:
        return (
            f"{type(self).__name__}({', '.join(table.name for table in self.tables)})"
        )

    def start(
        self, source: MessageSource, checkpoint: str, options: RunOptions = RunOptions()
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                self._commit_batch(batch_df, source, batch_id, options.sample_rows)
            except Exception:
                log.exception(
                    "%s: batch %d failed and will be redone on restart",
                    self.name,
                    batch_id,
                )
                raise
            if options.after_commit:
                options.after_commit(batch_id)

        messages = read_rate_limited_stream(
            source, self.topics, checkpoint, options.max_rows, bool(options.interval)
        )
        stream_df = self.prepare(messages.observe(INPUT, count("*").alias("rows")))
        return start_stream(stream_df, process_batch, checkpoint, options.interval)

    def run(
        self, source: MessageSource, checkpoint: str, options: RunOptions = RunOptions()
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(source, checkpoint, options).awaitTermination()
        return self.result()

    def run_on_dataset(
        self, data_dir: str, options: RunOptions = RunOptions()
    ) -> DataFrame:
        """Process a dataset's messages with a new checkpoint."""
        spark = self.store.spark
        return self.run(
            TopicFolder.of_dataset(spark, data_dir),
            new_output_path(spark, "checkpoint"),
            options,
        )

    def _commit_batch(
        self,
        batch_df: DataFrame,
        source: MessageSource,
        batch_id: int,
        sample_rows: int,
    ) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint starts a new sequence of batch IDs.
        stream_id = self.store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with self.store.transaction() as tx:
            if tx.stream_ids - {stream_id} and not self.is_replayable:
                raise ValueError(
                    f"the store of {self.name} was filled under another checkpoint; use a new store"
                )
            if tx.has_batch(stream_id, batch_id):
                # The batch must still be evaluated so that Spark updates the query's state store.
                batch_df.write.format("noop").mode("append").save()
                log.info("%s: batch %d was committed before", self.name, batch_id)
                return
            staged, row_count = materialize_and_count(self.condense(batch_df, source))
            if sample_rows:
                sample = "\n".join(map(str, staged.take(sample_rows)))
                log.info(
                    "%s: batch %d is %s\n%s",
                    self.name,
                    batch_id,
                    staged.schema.simpleString(),
                    sample,
                )
            write_counts = {}
            if row_count:
                tx.mark_batch(stream_id, batch_id)
                write_counts = self.write(
                    Batch(stream_id, batch_id, staged, row_count, tx)
                )
        log.info(
            "%s: batch %d had %d rows %s",
            self.name,
            batch_id,
            row_count,
            dict(write_counts),
        )


def build_stream_writer(
    stream_df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    writer = (
        build_stream_writer(stream_df, checkpoint, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    with _use_default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are unset in the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
