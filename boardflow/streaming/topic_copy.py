"""Copy topics to a dataset for the audit and history jobs to read, or to a Kafka cluster."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from boardflow.schemas import CAPTURED_TABLES
from boardflow.sources.dataset import table_path
from boardflow.sources.topics import KafkaTopics, MessageSource, to_kafka_schema
from boardflow.streaming.backlog import read_rate_limited_stream
from boardflow.streaming.job import build_stream_writer

_TOPICS = [table.topic for table in CAPTURED_TABLES]


def copy_topics(
    source: MessageSource,
    data_dir: str,
    checkpoint: str,
    max_rows: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends raw CDC messages to the dataset's `change_messages` table exactly once."""
    messages = read_rate_limited_stream(
        source, _TOPICS, checkpoint, max_rows, bool(interval)
    )
    writer = build_stream_writer(messages, checkpoint, interval)
    return writer.format("parquet").start(table_path(data_dir, "change_messages"))


def send_to_kafka(
    source: MessageSource,
    kafka: KafkaTopics,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start publishing CDC messages to Kafka at least once. Consumers drop duplicates from replayed batches."""
    writer = build_stream_writer(
        to_kafka_schema(source.stream(_TOPICS)), checkpoint, interval
    )
    return writer.start(format="kafka", **kafka.writer_options())
