"""Tests for publishing, routing, archiving and compacting CDC messages."""

import json
from datetime import datetime, timedelta

import pytest

from boardflow.capture import sql
from boardflow.capture.archive import (
    CHANGE_LOG,
    archive_changes,
    change_log_archive,
    compact_messages,
    filter_messages,
    topic_compaction,
)
from boardflow.capture.dead_letters import dead_letter_messages
from boardflow.capture.routing import ROUTED_MESSAGES, route_messages, topic_routing
from boardflow.sinks.store import Store
from boardflow.sources.dataset import read_table
from boardflow.sources.topics import TopicFolder
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    job_name,
    get_physical_plan,
    fetch_sql_rows,
)
from tests.samples import change, make_message, messages, postings

SQL_EQUIVALENTS = [
    (topic_routing, sql.TOPIC_ROUTING_SQL),
    (topic_compaction, sql.TOPIC_COMPACTION_SQL),
    (dead_letter_messages, sql.DEAD_LETTER_MESSAGES_SQL),
]


def load_row_images_by_key(data_dir, table_name, table):
    def encode_value(value):
        return (
            (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
            if isinstance(value, datetime)
            else value
        )

    rows = fetch_sql_rows(data_dir, f"FROM {table_name}")
    return {
        row[0]: dict(zip(table.source_schema.names, map(encode_value, row)))
        for row in rows
    }


@pytest.mark.parametrize(("job", "statement"), SQL_EQUIVALENTS, ids=job_name)
def test_job_matches_sql(spark, any_data, job, statement):
    assert_matches_sql(job(spark, any_data), any_data, statement)


def test_archive_matches_sql(spark, any_data):
    assert_matches_sql(
        change_log_archive(spark, any_data).drop("image_json"),
        any_data,
        sql.CHANGE_LOG_ARCHIVE_SQL,
    )


def test_compaction_pushes_down_topic_filter(spark, small_data):
    df = read_table(spark, small_data, "change_messages")
    assert "PushedFilters: [In(topic" in get_physical_plan(
        filter_messages(df, messages(spark, [change("c", "1", 1)]))
    )


def test_routing_counts_dropped_messages(spark, tmp_path):
    rows = [
        make_message(b"\xff", topic="live.shop.orders"),
        make_message(b"\xff", topic="live.shop.orders", msg_offset=0),
        make_message(None, topic="live.shop.orders"),
        make_message("x", topic="live.shop.orders_old"),
    ]
    store = Store(spark, str(tmp_path))
    counts = route_messages(
        messages(spark, rows), store, prefix="live", allow_list=["shop.orders"]
    )
    assert counts == {"routed": 1, "tombstones": 1, "foreign": 1}
    assert_same_rows(
        store.read(ROUTED_MESSAGES).select("table_name", "msg_value"),
        [("orders", b"\xff")],
    )


def test_archive_rerun_appends_only_new_changes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    image = {"job_id": "1", "title": None, "new": {"nested": [1, 2.5, "é"]}}
    first_batch = [change("c", "1", 1, **image), change("d", "", 2)]
    assert archive_changes(messages(spark, first_batch), store) == 2
    assert (
        archive_changes(messages(spark, [*first_batch, change("d", "1", 3)]), store)
        == 1
    )
    images = collect_column(store.read(CHANGE_LOG).orderBy("lsn"), "image_json")
    assert (json.loads(images[0]), *images[1:]) == (image, None, None)
    assert list(
        tmp_path.glob("change_log/*/table_name=search_by_jobid/commit_day=2025-03-10")
    )


def test_compaction_preserves_bytes_and_is_idempotent(spark, tmp_path):
    df = messages(
        spark,
        [
            change("u", "1", 5),
            change("c", "1", 1),
            change("u", "1", 5),
            change("d", "2", 3),
        ],
    )
    first_pass = TopicFolder(spark, str(tmp_path / "once"))
    second_pass = TopicFolder(spark, str(tmp_path / "twice"))
    compact_messages(df, first_pass)
    compact_messages(first_pass.read(), second_pass)
    assert_same_rows(first_pass.read(), df.filter("msg_offset IN (0, 3)"))
    assert_same_rows(second_pass.read(), first_pass.read())
