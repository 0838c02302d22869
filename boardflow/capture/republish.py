"""Republish deduplicated changes, partitioned by key and in log order within each partition."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from boardflow.capture.archive import filter_messages
from boardflow.capture.publish import TOPIC_PARTITIONS, message_key, partition_of_key
from boardflow.functions.times import utc_now
from boardflow.operators.changes import CHANGE_ID, changes, deliveries
from boardflow.operators.timeline import build_timeline, total
from boardflow.schemas import CAPTURED_TABLES, MESSAGE_ID
from boardflow.session import temporary_tables, new_output_path
from boardflow.sources.dataset import read_table
from boardflow.sources.topics import KafkaTopics, TopicFolder

OFFSETS_PER_SEND = 500_000
_SEGMENT = "in-log-order"


def in_log_order(messages: DataFrame, partitions: int) -> DataFrame:
    """Return the first delivery of each change as a message for a new topic, with its value unchanged.

    Offsets in each partition are contiguous from 0, ordered by LSN and then by key. They are computed without the
    message values, and large partitions are split into ranges for numbering.
    """
    if partitions < 2:
        raise ValueError(f"a topic needs at least 2 partitions, not {partitions}")
    changes_df = changes(deliveries(messages, CAPTURED_TABLES)).withColumn(
        "new_partition", partition_of_key(partitions)
    )
    changes_df, timeline = build_timeline(
        changes_df, ["topic", "new_partition"], ["lsn", "row_key"]
    )
    offsets_df = timeline.before(changes_df, new_offset=total(lit(1)))
    values_df = filter_messages(messages.select(*MESSAGE_ID, "msg_value"), changes_df)
    return values_df.join(offsets_df, list(MESSAGE_ID)).select(
        "topic",
        col("new_partition").alias("partition_no"),
        col("new_offset").alias("msg_offset"),
        utc_now().alias("msg_time"),
        message_key().alias("msg_key"),
        "msg_value",
    )


def send_in_order(
    topic: TopicFolder, broker: KafkaTopics, offsets_per_send: int = OFFSETS_PER_SEND
) -> None:
    """Send the messages that this broker has not acknowledged yet, preserving their partition assignments.

    Kafka only guarantees ordering per producer, so all partitions advance together, one batch of offsets at a time.
    Each completed batch is checkpointed. An interrupted batch is resent, so delivery is at-least-once.
    """
    marker_prefix = (
        f"_sent-to-{hashlib.sha256(broker.servers.encode()).hexdigest()[:16]}-through-"
    )
    start_offset = max(
        (
            int(name.removeprefix(marker_prefix))
            for name in topic.folder.names(f"{marker_prefix}*")
        ),
        default=0,
    )
    end_offsets = topic.end_offsets()
    max_end_offset = max(end_offsets.values(), default=0)
    for batch_start in range(start_offset, max_end_offset, offsets_per_send):
        batch_end = min(batch_start + offsets_per_send, max_end_offset)
        batch_df = topic.read().filter(
            col("msg_offset").between(batch_start, batch_end - 1)
        )
        partitioned_df = batch_df.repartitionById(
            max(end_offsets) + 1, col("partition_no").cast("int")
        )
        broker.send(partitioned_df.sortWithinPartitions("topic", "msg_offset"))
        topic.folder.publish_text(f"{marker_prefix}{batch_end}", "")


def republish_changes(
    messages: DataFrame,
    target: TopicFolder,
    partitions: int = TOPIC_PARTITIONS,
    broker: KafkaTopics | None = None,
) -> DataFrame:
    """Publish the changes to `target` and then to `broker`, if given; read them back and return their metadata.

    The broker's topics must exist, be empty and have `partitions` partitions. A restart skips completed work.
    """
    if not target.has_segment(_SEGMENT):
        with temporary_tables():
            target.append(_SEGMENT, in_log_order(messages, partitions))
    if broker:
        send_in_order(target, broker)
    published_df = (
        broker.read([table.topic for table in CAPTURED_TABLES])
        if broker
        else target.read()
    )
    key = col("msg_key").cast("string").alias("msg_key")
    value_size = length("msg_value").alias("value_bytes")
    changes_df = changes(
        deliveries(published_df, CAPTURED_TABLES), "op", key, value_size
    )
    return changes_df.select(
        *CHANGE_ID, "op", "partition_no", "msg_offset", "msg_key", "value_bytes"
    )


def broker_republish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
    broker: KafkaTopics | None = None,
) -> DataFrame:
    """Republish the changes from both topics so that consumers can replay them in commit order."""
    target = TopicFolder(
        spark, output_dir or new_output_path(spark, "republished_topics")
    )
    return republish_changes(
        read_table(spark, data_dir, "change_messages"), target, partitions, broker
    )
