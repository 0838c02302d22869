"""Archive changes to a durable log, and compact topics for consumers that only need the latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, from_json, lit, when

from boardflow.functions.times import epoch_ms_to_date, epoch_ms_to_timestamp
from boardflow.operators.changes import (
    lookup_by_topic,
    changes,
    deliveries,
    get_latest_changes,
)
from boardflow.operators.keyed import build_range_filter, null_safe_anti_join
from boardflow.schemas import CAPTURED_TABLES, MESSAGE_ID
from boardflow.session import materialize, new_output_path
from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.sources.dataset import read_table
from boardflow.sources.topics import TopicFolder

CHANGE_LOG = Table(
    "change_log",
    "table_name string, row_key string, lsn bigint, op string, commit_time timestamp_ntz, commit_day date, "
    "partition_no bigint, msg_offset bigint, deliveries bigint, image_json string",
    key=("table_name", "row_key", "lsn"),
    partition_by=("table_name", "commit_day"),
)


def archive_changes(messages: DataFrame, store: Store) -> int:
    """Append new changes to the change log with their full row images, and return the number appended.

    Archived changes are never updated, so `deliveries` only counts deliveries in the first batch with that change.
    """
    after_image = from_json(
        col("msg_value").cast("string"), "payload struct<after: string>"
    )["payload"]["after"]
    changes_df = changes(
        deliveries(messages, CAPTURED_TABLES),
        "op",
        "commit_ms",
        when(col("op") != "d", after_image).alias("image_json"),
        deliveries=count_distinct("partition_no", "msg_offset"),
    )
    entries_df = changes_df.withColumns(
        {
            "table_name": lookup_by_topic(
                CAPTURED_TABLES, lambda table: lit(table.name)
            ),
            "commit_time": epoch_ms_to_timestamp(col("commit_ms")),
            "commit_day": epoch_ms_to_date(col("commit_ms")),
        }
    )
    with store.transaction() as tx:
        if not tx.is_empty(CHANGE_LOG):
            entries_df = materialize(entries_df)
            archived_df = tx.read(
                CHANGE_LOG,
                keys_of=entries_df,
                key_filter=build_range_filter(entries_df, "lsn"),
            )
            entries_df = null_safe_anti_join(entries_df, archived_df, CHANGE_LOG.key)
        # Rebalance so that a small daily partition is written as one file and a skewed one is split across tasks.
        return tx.append(
            CHANGE_LOG, entries_df.hint("rebalance", *CHANGE_LOG.partition_by)
        )


def filter_messages(messages: DataFrame, message_ids: DataFrame) -> DataFrame:
    """Return the deduplicated captured messages in `message_ids`, filtering first to avoid shuffling other values."""
    captured_df = messages.filter(
        col("topic").isin(*(table.topic for table in CAPTURED_TABLES))
    )
    return captured_df.join(message_ids, list(MESSAGE_ID), "left_semi").dropDuplicates(
        list(MESSAGE_ID)
    )


def compact_messages(messages: DataFrame, target: TopicFolder) -> DataFrame:
    """Write the first delivery of each key's latest change, including deletes, to `target`; return their metadata."""
    latest_df = materialize(
        get_latest_changes(
            deliveries(messages, CAPTURED_TABLES),
            "op",
            dropped_deliveries=count_distinct("partition_no", "msg_offset") - 1,
        )
    )
    target.append("compacted", filter_messages(messages, latest_df))
    return latest_df.select(
        "topic",
        "row_key",
        "op",
        "lsn",
        "partition_no",
        "msg_offset",
        "dropped_deliveries",
    )


def change_log_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive both topics to a table partitioned by source table and commit day, and return that table."""
    store = Store.named(spark, "change_log", output_dir)
    archive_changes(read_table(spark, data_dir, "change_messages"), store)
    return store.read(CHANGE_LOG)


def topic_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact both topics to the latest change per key, writing to a new topic folder."""
    target = TopicFolder(
        spark, output_dir or new_output_path(spark, "compacted_topics")
    )
    return compact_messages(read_table(spark, data_dir, "change_messages"), target)
