"""Test the export file and message topic sources."""

import csv
import gzip
import io
import random
from datetime import datetime, timezone
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc
from boardflow.schemas import MESSAGE_COLUMNS, SEARCH
from boardflow.sources.dataset import read_table
from boardflow.sources.topics import (
    KafkaTopics,
    TopicFolder,
    from_kafka_schema,
    compute_offset_lag,
)
from boardflow.streaming.job import start_stream
from tests.comparison import assert_same_rows, collect_column
from tests.samples import change, create_df, lines, messages


@pytest.fixture
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", 400)
    configure("spark.sql.files.openCostInBytes", 0)


def test_topic_folder_streams_in_arrival_order_within_batch_limit(spark, tmp_path):
    topic = TopicFolder(spark, str(tmp_path / "topic"), rows_per_file=2)
    topic.append(
        "z-first",
        messages(spark, [change("c", "1", 1)] * 7).orderBy(desc("msg_offset")),
    )
    topic.append("a-second", messages(spark, [change("c", "1", 1)] * 3, first_offset=7))
    batches = []

    def collect_offsets(batch_df, _):
        batches.append(sorted(collect_column(batch_df, "msg_offset")))

    start_stream(
        topic.stream([SEARCH.topic], max_rows=5),
        collect_offsets,
        str(tmp_path / "point"),
        None,
    ).awaitTermination()
    assert batches == [[0, 1, 2, 3], [4, 5, 6], [7, 8, 9]]
    with pytest.raises(ValueError, match="more than 1 rows"):
        topic.stream([SEARCH.topic], max_rows=1)


def test_kafka_reader_starts_at_earliest_offset_with_batch_limit(spark):
    topics = KafkaTopics(
        spark, "broker.example:9092", {"kafka.security.protocol": "SSL"}
    )
    assert topics.reader_options(["a", "b"], max_rows=100) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = create_df(
        spark,
        schema,
        [(b"k", b"v", "t", 2, 5, datetime(2025, 3, 3, 12, tzinfo=timezone.utc))],
    )
    converted_df = from_kafka_schema(kafka_df)
    assert tuple(converted_df.columns) == MESSAGE_COLUMNS
    assert_same_rows(converted_df, [("t", 2, 5, datetime(2025, 3, 3, 12), b"k", b"v")])


def test_kafka_offset_lag_includes_unread_partitions():
    assert (
        compute_offset_lag(
            {"endOffset": {"t": {"0": 4}}, "latestOffset": {"t": {"0": 10, "1": 3}}}
        )
        == 9
    )
