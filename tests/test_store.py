"""Test that stores commit atomically, merge by key, and never modify external files."""

import random
from pathlib import Path

import pytest

from boardflow.files import Folder
from boardflow.session import materialize, get_shared_folder, temporary_tables
from boardflow.sinks.store import Store
from boardflow.sinks.tables import BUCKET_BYTES_CONF, Table
from tests.comparison import assert_same_rows, get_physical_plan
from tests.samples import create_df

ITEMS = Table("items", "key string, value bigint", key=("key",))
NOTES = Table("notes", "text string")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def items(spark, *rows):
    return create_df(spark, ITEMS.schema, rows)


def test_multi_table_commit_is_atomic(spark, store):
    with store.transaction() as tx:
        assert tx.append(ITEMS, items(spark, ("a", 1))) == 1
        tx.append_values(NOTES, [{"text": "first"}])
        assert tx.read(ITEMS).count() == 1
        assert store.read(ITEMS).count() == store.read(NOTES).count() == 0
    assert store.read(ITEMS).count() == store.read(NOTES).count() == 1


def test_failed_transaction_commits_nothing(spark, store):
    with pytest.raises(RuntimeError), store.transaction() as tx:
        tx.append(ITEMS, items(spark, ("a", 1)))
        raise RuntimeError
    assert store.snapshot().version == 0


def test_empty_append_commits_nothing(spark, store):
    with store.transaction() as tx:
        assert tx.append(ITEMS, items(spark)) == 0
    assert store.snapshot().version == 0


def test_join_with_empty_table_is_optimized_away(spark, store):
    assert "Join" not in get_physical_plan(
        items(spark, ("a", 1)).join(store.read(ITEMS), "key", "left_anti")
    )


def test_conflicting_concurrent_commit_is_rejected(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_tx:
        slow_tx.append_values(NOTES, [{"text": "slow"}])
        with store.transaction() as quick_tx:
            quick_tx.append_values(NOTES, [{"text": "quick"}])
    assert_same_rows(store.read(NOTES), [("quick",)])


def test_reads_use_snapshot_isolation(spark, store):
    with store.transaction() as tx:
        tx.append(ITEMS, items(spark, ("a", 1)))
    snapshot_df = store.read(ITEMS)
    with store.transaction() as tx:
        tx.replace(ITEMS, items(spark, ("b", 2)))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(store.read(store.table("items")), [("b", 2)])
    assert_same_rows(spark.read.parquet(*store.unused_folders()), [("a", 1)])


@pytest.mark.parametrize("stored_rows", [0, 20_000])
def test_merge_upserts_and_deletes_with_single_or_multiple_buckets(
    spark, store, configure, stored_rows
):
    configure(BUCKET_BYTES_CONF, 50_000)
    rng = random.Random(5)
    expected = {str(i): i for i in range(stored_rows)}
    with store.transaction() as tx:
        tx.append(ITEMS, items(spark, *expected.items()))
    for step in range(8):
        delete_key, *upsert_keys = rng.sample([None, "", "1", "2", "3", "x"], 3)
        expected.pop(delete_key, None)
        expected.update(dict.fromkeys(upsert_keys, step))
        with store.transaction() as tx:
            tx.merge(
                ITEMS,
                items(spark, *((key, step) for key in upsert_keys)),
                removing=items(spark, (delete_key, 0)),
            )
    assert_same_rows(store.read(ITEMS), expected.items())


def test_small_merge_prunes_buckets_and_reads_back_without_join_or_shuffle(
    spark, store, configure
):
    configure(BUCKET_BYTES_CONF, 10_000)
    for rows in ([(str(i), i) for i in range(20_000)], [("new", 0)]):
        with store.transaction() as tx:
            tx.append(ITEMS, items(spark, *rows))
    files_before = set(store.read(ITEMS).inputFiles())
    updates_df = items(spark, ("7", -7), (None, -1))
    with store.transaction() as tx:
        assert (
            len(tx.read(ITEMS, keys_of=updates_df).inputFiles())
            <= 3
            < len(files_before) / 8
        )
        assert_same_rows(tx.read(ITEMS, keys_of=updates_df), [("7", 7)])
        tx.merge(ITEMS, updates_df)
    merged_df = store.read(ITEMS)
    assert len(set(merged_df.inputFiles()) - files_before) <= 2
    assert not any(
        operator in get_physical_plan(merged_df) for operator in ("Join", "Exchange")
    )
    assert merged_df.count() == 20_002
    assert_same_rows(merged_df.filter("value < 0"), updates_df)
    assert not any(
        f"{folder}/" in path
        for folder in store.unused_folders()
        for path in merged_df.inputFiles()
    )


def test_growing_append_only_table_is_never_fully_rewritten(
    store, configure, monkeypatch
):
    configure(BUCKET_BYTES_CONF, 1)
    monkeypatch.setattr("boardflow.sinks.store.MAX_FOLDERS", 2)
    for i in range(5):
        with store.transaction() as tx:
            tx.append_values(NOTES, [{"text": str(i)}])
    assert store.read(NOTES).count() == 5 and store.unused_folders() == []


def test_small_appends_are_compacted_within_folder_limit(store, monkeypatch):
    monkeypatch.setattr("boardflow.sinks.store.MAX_FOLDERS", 3)
    for i in range(8):
        with store.transaction() as tx:
            tx.append_values(NOTES, [{"text": str(i)}])
    assert_same_rows(store.read(NOTES), [(str(i),) for i in range(8)])
    assert len({Path(path).parent for path in store.read(NOTES).inputFiles()}) <= 3


def test_external_seed_files_are_not_modified(spark, store, tmp_path):
    seed_path = str(tmp_path / "original")
    items(spark, ("a", 1), ("b", 2)).write.parquet(seed_path)
    store.start_from(ITEMS, seed_path)
    with store.transaction() as tx:
        tx.merge(ITEMS, items(spark, ("a", 3)), removing=items(spark, ("b", 0)))
    store.start_from(ITEMS, seed_path)
    assert_same_rows(store.read(ITEMS), [("a", 3)])
    assert_same_rows(spark.read.parquet(seed_path), [("a", 1), ("b", 2)])


def test_temporary_tables_use_shared_folder_and_are_removed_on_exit(spark):
    shared_folder = get_shared_folder(spark)
    assert shared_folder.path == spark.conf.get("spark.checkpoint.dir")
    names_before = shared_folder.names("*")
    with temporary_tables():
        assert materialize(spark.range(3)).count() == 3
        assert len(shared_folder.names("*")) == len(names_before) + 1
    assert shared_folder.names("*") == names_before


def test_failed_publish_leaves_no_partial_output(spark, tmp_path):
    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError

    with pytest.raises(RuntimeError):
        Folder(spark, str(tmp_path)).publish("table", write_then_fail)
    assert not list(tmp_path.iterdir())
