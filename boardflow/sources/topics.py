"""Kafka-backed and file-backed message topics. Both return rows that conform to `MESSAGE_SCHEMA`."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from boardflow.files import Folder
from boardflow.schemas import ARRIVAL_ORDER, MESSAGE_COLUMNS, MESSAGE_SCHEMA
from boardflow.sources.dataset import table_path

_ROWS_PER_FILE = "_rows_per_file"
_SEGMENT_GLOB = "[^_.]*"


class MessageSource(Protocol):
    def stream(self, topics: Sequence[str], max_rows: int | None = None) -> DataFrame:
        """Stream the topics from the earliest offset, in micro-batches of at most `max_rows`."""

    def backlog(
        self, topics: Sequence[str], query: StreamingQuery, positions: DataFrame | None
    ) -> int | None:
        """Return the query's offset lag, or None if unknown. `positions` holds its consumer position per partition."""


class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.servers = servers
        self.connection = {"kafka.bootstrap.servers": servers, **(options or {})}

    def reader_options(
        self, topics: Sequence[str], max_rows: int | None = None
    ) -> dict[str, str]:
        rate_limit = {} if max_rows is None else {"maxOffsetsPerTrigger": str(max_rows)}
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **rate_limit,
            **self.connection,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.connection,
        }

    def read(self, topics: Sequence[str]) -> DataFrame:
        return from_kafka_schema(
            self.spark.read.load(format="kafka", **self.reader_options(topics))
        )

    def send(self, messages: DataFrame) -> None:
        """Send each message to the partition given by `partition_no`. Order is preserved within each Spark task."""
        records = to_kafka_schema(messages, "CAST(partition_no AS int) AS partition")
        records.write.save(format="kafka", mode="append", **self.writer_options())

    def stream(self, topics: Sequence[str], max_rows: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(topics, max_rows)
        )
        return from_kafka_schema(reader.load())

    def backlog(
        self, topics: Sequence[str], query: StreamingQuery, positions: DataFrame | None
    ) -> int | None:
        progress = query.lastProgress
        return (
            compute_offset_lag(json.loads(progress.json)["sources"][0])
            if progress
            else None
        )


def from_kafka_schema(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "topic",
        "CAST(partition AS bigint) AS partition_no",
        "offset AS msg_offset",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros(timestamp) AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka_schema(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns that Spark's Kafka writer expects.

    Without a `partition` column, messages are partitioned by key. Kafka assigns new offsets.
    """
    return messages.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", *extra_cols
    )


def compute_offset_lag(source_progress: Mapping[str, Mapping | None]) -> int:
    """Sum the lag between a batch's end offsets and the latest offsets in a Kafka source's progress report."""
    end_offsets = source_progress.get("endOffset") or {}
    return sum(
        latest_offset - end_offsets.get(topic, {}).get(partition, 0)
        for topic, partitions in (source_progress.get("latestOffset") or {}).items()
        for partition, latest_offset in partitions.items()
    )


class TopicFolder:
    """Messages stored as Parquet files: either a broker dump or segments appended by jobs.

    Each segment is published atomically under a name that cannot be reused, and its file names sort in arrival
    order. Spark's file source limits batches by file count and reads files in modification time order. To support
    this, a topic with `rows_per_file` persists that setting and sets each file's modification time on append.
    Other topics are re-split when a stream's batch limit requires it (see `boardflow.streaming.backlog`).
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.rows_per_file = rows_per_file
        if not self.folder.is_file() and self.folder.has(_ROWS_PER_FILE):
            self.rows_per_file = int(self.folder.read_text(_ROWS_PER_FILE))

    @classmethod
    def of_dataset(cls, spark: SparkSession, data_dir: str) -> TopicFolder:
        return cls(spark, table_path(data_dir, "change_messages"))

    def can_keep(self, max_rows: int | None) -> bool:
        """Return whether the files can be streamed as is without exceeding `max_rows` per batch."""
        return max_rows is None or (
            self.rows_per_file is not None and self.rows_per_file <= max_rows
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def stream(self, topics: Sequence[str], max_rows: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if not self.can_keep(max_rows):
            raise ValueError(
                f"one file of {self.folder.path} may hold more than {max_rows} rows"
            )
        if max_rows is not None:
            reader = reader.option("maxFilesPerTrigger", max_rows // self.rows_per_file)
        path = self.folder.path
        if self.folder.is_file():
            # The file source accepts a folder or a glob but not a single file, so wrap the name in a glob.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        return reader.parquet(path).filter(col("topic").isin(*topics))

    def backlog(
        self, topics: Sequence[str], query: StreamingQuery, positions: DataFrame | None
    ) -> int | None:
        if positions is None:
            return None
        offset_ranges = (
            self.read()
            .filter(
                col("topic").isin(*topics)
                & (col("msg_time") >= positions.select(F.max("last_time")).scalar())
            )
            .groupBy("topic", "partition_no")
            .agg(
                F.min("msg_offset").alias("earliest"),
                F.max("msg_offset").alias("latest"),
            )
        )
        total_lag = F.sum(
            expr("greatest(latest + 1 - coalesce(next_offset, earliest), 0)")
        )
        return (
            offset_ranges.join(positions, ["topic", "partition_no"], "left")
            .agg(total_lag)
            .first()[0]
            or 0
        )

    def has_segment(self, name: str) -> bool:
        return self.folder.has(name)

    def end_offsets(self) -> dict[int, int]:
        """Return each partition's exclusive end offset. The topic is scanned only if the offsets were not recorded."""
        if self.folder.has(offsets_file := self._ends_record()):
            return dict(json.loads(self.folder.read_text(offsets_file)))
        if not self.folder.names(_SEGMENT_GLOB):
            return {}
        return dict(
            self.read().groupBy("partition_no").agg(F.max("msg_offset") + 1).collect()
        )

    def record_end_offsets(self, end_offsets: Mapping[int, int]) -> None:
        """Persist the end offsets for the current set of segments."""
        self.folder.publish_text(
            self._ends_record(), json.dumps(list(end_offsets.items()))
        )

    def _ends_record(self) -> str:
        return f"_ends-after-{len(self.folder.names(_SEGMENT_GLOB))}-segments"

    def append(self, segment: str, messages: DataFrame) -> None:
        """Append messages as a new segment, preserving their topic partitions and offsets."""
        sorted_df = messages.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(
            *ARRIVAL_ORDER, "topic"
        )
        self.append_sorted(segment, sorted_df)

    def append_sorted(self, segment: str, messages: DataFrame) -> None:
        """Append messages that are already in arrival order, both across and within Spark partitions."""

        def write_segment(path: str) -> None:
            writer = messages.select(*MESSAGE_COLUMNS).write
            writer.option("maxRecordsPerFile", self.rows_per_file or 0).parquet(path)
            if self.rows_per_file:
                _set_mtimes_in_name_order(Folder(self.spark, path))

        if self.rows_per_file and not self.folder.has(_ROWS_PER_FILE):
            self.folder.publish_text(_ROWS_PER_FILE, str(self.rows_per_file))
        self.folder.publish(segment, write_segment)


def _set_mtimes_in_name_order(segment: Folder) -> None:
    modified_ms = 0
    for name in segment.names("part-*"):
        modified_ms = max(modified_ms + 1, time.time_ns() // 1_000_000)
        segment.set_modified(name, modified_ms)
