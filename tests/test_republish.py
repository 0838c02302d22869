"""Test republishing change events in log sequence number (LSN) order."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from boardflow.capture.republish import (
    broker_republish,
    in_log_order,
    republish_changes,
    send_in_order,
)
from boardflow.capture.sql import BROKER_REPUBLISH_SQL
from boardflow.schemas import CAPTURED_TABLES, SEARCH, TRACKING
from boardflow.sources.topics import KafkaTopics, TopicFolder
from tests.comparison import assert_matches_sql, assert_same_rows, collect_column
from tests.samples import change, make_message, messages

KEY_COLUMNS = {table.topic: table.key for table in CAPTURED_TABLES}


def test_changes_are_published_once_partitioned_by_key_in_lsn_order(spark, any_data):
    records_df = broker_republish(spark, any_data, partitions=3)
    assert_matches_sql(
        records_df.drop("partition_no", "msg_offset", "msg_key"),
        any_data,
        BROKER_REPUBLISH_SQL,
    )

    partition_logs = defaultdict(list)
    partition_by_key = {}
    for record in records_df.orderBy("msg_offset").collect():
        partition_logs[record.topic, record.partition_no].append(record)
        assert (
            partition_by_key.setdefault(
                (record.topic, record.row_key), record.partition_no
            )
            == record.partition_no
        )
        assert json.loads(record.msg_key) == {
            "payload": {KEY_COLUMNS[record.topic]: record.row_key}
        }
    assert set(partition_by_key.values()) == {0, 1, 2}
    for log in partition_logs.values():
        assert [record.msg_offset for record in log] == list(range(len(log)))
        assert [record.lsn for record in log] == sorted(record.lsn for record in log)


def test_republish_preserves_first_delivery_bytes_and_is_idempotent(spark, tmp_path):
    delete = change("d", "", 9)
    create = change("c", "", 5, title="first")
    input_df = messages(
        spark,
        [
            delete,
            make_message(None),
            create,
            change("c", "", 5, title="again"),
            make_message("{"),
        ],
    )
    topic = TopicFolder(spark, str(tmp_path))
    published = republish_changes(input_df.union(input_df), topic).collect()
    assert collect_column(topic.read().orderBy("msg_offset"), "msg_value") == [
        create["msg_value"],
        delete["msg_value"],
    ]
    assert_same_rows(republish_changes(input_df, topic), published)
    assert topic.read().count() == 2


def test_rejects_single_partition(spark):
    with pytest.raises(ValueError, match="at least 2"):
        in_log_order(messages(spark, []), 1)


def test_send_preserves_partition_order_and_resumes_without_duplicates(
    spark, tmp_path, monkeypatch
):
    partition_logs, save_calls = defaultdict(list), []

    def fake_save(writer, **options):
        save_calls.append(options)
        if len(save_calls) == 2:
            raise ConnectionError("the broker is gone")
        task_by_partition = {}
        for record in writer._df.withColumn("task", spark_partition_id()).collect():
            assert (
                task_by_partition.setdefault(record.partition, record.task)
                == record.task
            )
            partition_logs[record.topic, record.partition].append(
                (record.key, record.value)
            )

    changes = [
        change("u", str(lsn % 7), lsn, table)
        for lsn in range(20, 0, -1)
        for table in (SEARCH, TRACKING)
    ]
    topic = TopicFolder(spark, str(tmp_path))
    republish_changes(messages(spark, changes), topic, partitions=2)
    broker = KafkaTopics(
        spark, "broker.example:9092", {"kafka.security.protocol": "SSL"}
    )
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    with pytest.raises(ConnectionError):
        send_in_order(topic, broker, offsets_per_send=3)
    send_in_order(topic, broker, offsets_per_send=5)
    send_in_order(topic, broker)

    received = [
        (*partition, offset, *record)
        for partition, log in partition_logs.items()
        for offset, record in enumerate(log)
    ]
    assert_same_rows(received, topic.read().drop("msg_time"))
    assert (
        save_calls[0].items()
        >= {"format": "kafka", "kafka.acks": "all", **broker.connection}.items()
    )
