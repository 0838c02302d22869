"""A Parquet store with atomic multi-table commits.

Jobs write rows to new folders and then publish one small commit record that lists the current folders of each
table's buckets. Readers scan the folders in the latest record, so partial batches and output from failed jobs are
never visible. Committed files are never modified or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType

from boardflow.files import StagingPath, Folder
from boardflow.operators.keyed import null_safe_semi_join, null_safe_anti_join
from boardflow.session import materialize_and_count, temporary_tables, new_output_path
from boardflow.sinks.tables import BUCKET_COLUMN, Table, compute_bucket_count

MAX_FOLDERS = 32


class Snapshot:
    """A view of a store's tables as of one commit."""

    def __init__(self, folder: Folder, record: dict):
        self.spark = folder.spark
        self.version: int = record["version"]
        self.stream_ids: set[str] = set(record["streams"])
        self._folder = folder
        self._record = record

    def has_batch(self, stream_id: str, batch_id: int) -> bool:
        return batch_id <= self._record["streams"].get(stream_id, -1)

    def is_empty(self, table: Table) -> bool:
        return not any(self._layout(table)["buckets"])

    def read(
        self,
        table: Table,
        keys_of: DataFrame | None = None,
        key_filter: Column | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by `key_filter` and semi-joined to `keys_of` on shared key columns."""
        df = self.read_buckets(table, keys_of).filter(
            lit(True) if key_filter is None else key_filter
        )
        join_keys = [
            name
            for name in table.key
            if keys_of is not None and name in keys_of.columns
        ]
        return (
            null_safe_semi_join(df, keys_of.select(*join_keys).distinct(), join_keys)
            if join_keys
            else df
        )

    def read_buckets(self, table: Table, keys_df: DataFrame | None) -> DataFrame:
        """Read all rows from the buckets that may contain the given keys."""
        return self._scan(
            table, table.buckets_of(keys_df, len(self._layout(table)["buckets"]))
        )

    def _layout(self, table: Table) -> dict:
        return self._record["tables"].get(table.name, {"bytes": 0, "buckets": [[]]})

    def _scan(self, table: Table, bucket_ids: Sequence[int]) -> DataFrame:
        folders = (
            folder
            for bucket_id in bucket_ids
            for folder in self._layout(table)["buckets"][bucket_id]
        )
        return table.scan(
            self.spark,
            [
                self._folder.child(name[2:]) if name[:2] == "./" else name
                for name in folders
            ],
        )


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads within the transaction see its uncommitted writes."""

    batch: tuple[str, int] | None = None

    def mark_batch(self, stream_id: str, batch_id: int) -> None:
        self.batch = stream_id, batch_id
        self._record["streams"][stream_id] = batch_id

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table's entire contents, without copying or modifying them."""
        source = Folder(self.spark, path)
        self._record["definitions"][table.name] = table.definition()
        self._record["tables"][table.name] = {
            "bytes": source.size_in_bytes(),
            "buckets": [[source.qualified_path()]],
        }

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows and return the row count. Buckets that have reached `MAX_FOLDERS` are compacted first."""
        buckets = self._layout(table)["buckets"]
        buckets_to_compact = [
            bucket_id
            for bucket_id, folders in enumerate(buckets)
            if len(folders) >= MAX_FOLDERS
        ]
        if self._is_outgrown(table) and table.bucket_by:
            self.replace(table, self.read(table))
        elif self._is_outgrown(table):
            self._layout(table).update(bytes=0, buckets=[*buckets, []])
        elif buckets_to_compact:
            self._write(
                table,
                self._scan(table, buckets_to_compact),
                replacing=buckets_to_compact,
            )
        return self._write(table, df)

    def append_values(self, table: Table, rows: Sequence[Mapping[str, object]]) -> int:
        """Append a small number of JSON-serializable rows, such as batch counts."""
        parsed = from_json(lit(json.dumps(rows)), ArrayType(table.schema))
        return (
            self.append(table, self.spark.range(0, 1, 1, 1).select(inline(parsed)))
            if rows
            else 0
        )

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table and return the row count. Bucketed tables are sized for twice their previous bytes."""
        num_buckets = (
            compute_bucket_count(self.spark, 2 * self._layout(table)["bytes"])
            if table.bucket_by
            else 1
        )
        self._record["tables"][table.name] = {
            "bytes": 0,
            "buckets": [[] for _ in range(num_buckets)],
        }
        return self._write(table, df)

    def merge(
        self, table: Table, df: DataFrame, removing: DataFrame | None = None
    ) -> int:
        """Delete the keys in `removing` and upsert `df` by key, rewriting only the affected buckets.

        Returns the number of input rows plus requested deletes. Deletes are ignored if the table is empty.
        """
        if self.is_empty(table):
            return self._write(table, df)
        changes = df.to(table.schema).withColumn("_stays", lit(True))
        if removing is not None:
            changes = changes.unionByName(
                removing.select(*table.key), allowMissingColumns=True
            )
        changes, change_count = materialize_and_count(changes)
        if change_count:
            needs_rebucketing = self._is_outgrown(table)
            bucket_ids = table.buckets_of(
                None if needs_rebucketing else changes,
                len(self._layout(table)["buckets"]),
            )
            unchanged_df = null_safe_anti_join(
                self._scan(table, bucket_ids), changes, table.key
            )
            merged_df = unchanged_df.union(changes.filter("_stays").drop("_stays"))
            if needs_rebucketing:
                self.replace(table, merged_df)
            else:
                self._write(table, merged_df, replacing=bucket_ids)
        return change_count

    def _open_buckets(self, table: Table) -> int:
        """Return the number of buckets accepting writes. The layout's `bytes` estimates their total size."""
        return len(self._layout(table)["buckets"]) if table.bucket_by else 1

    def _is_outgrown(self, table: Table) -> bool:
        return compute_bucket_count(
            self.spark, self._layout(table)["bytes"]
        ) > self._open_buckets(table)

    def _write(self, table: Table, df: DataFrame, replacing: Sequence[int] = ()) -> int:
        layout = self._record["tables"][table.name] = self._layout(table)
        buckets = layout["buckets"]
        staging = StagingPath(self._folder, f"{table.name}/{self.version:08d}")
        row_count, bucket_subfolders = table.write(df, staging.path, len(buckets))
        layout["bytes"] -= int(
            layout["bytes"] * min(len(replacing) / self._open_buckets(table), 1)
        )
        for bucket_id in replacing:
            buckets[bucket_id] = []
        if not row_count:
            staging.discard()
            return 0
        for bucket_id, subfolder in bucket_subfolders.items():
            buckets[bucket_id].append(f"./{staging.name}{subfolder}")
        layout["bytes"] += Folder(self.spark, staging.path).size_in_bytes()
        self._record["definitions"][table.name] = table.definition()
        return row_count


class Store:
    """A folder of tables that share one commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._commits = Folder(spark, self._folder.child("_commits"))
        self._known_version = 0

    @classmethod
    def named(cls, spark: SparkSession, label: str, path: str | None = None) -> Store:
        """Open the store at `path`, or create one in the shared folder if no path is given."""
        return cls(spark, path or new_output_path(spark, label))

    def snapshot(self) -> Snapshot:
        return Snapshot(self._folder, self._newest_record())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def table(self, name: str) -> Table:
        """Return the latest committed definition of a table."""
        definitions = self._newest_record()["definitions"]
        if name not in definitions:
            raise KeyError(
                f"{self._folder.path} has no table {name!r}, only {sorted(definitions)}"
            )
        return Table.defined_by(name, definitions[name])

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit. They are safe to delete when no job is using the store."""
        record = self._newest_record()
        used = {
            folder
            for layout in record["tables"].values()
            for folders in layout["buckets"]
            for folder in folders
        }
        write_dirs = (
            f"{table}/{name}"
            for table in record["definitions"]
            for name in self._folder.names(f"{table}/*")
        )
        folders = (
            write_dir + subfolder
            for write_dir in write_dirs
            for subfolder in [
                f"/{name}"
                for name in self._folder.names(f"{write_dir}/{BUCKET_COLUMN}=*")
            ]
            or [""]
        )
        return [
            self._folder.child(folder)
            for folder in folders
            if f"./{folder}" not in used
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block succeeds. No commit is written if nothing changed.

        Tables materialized within the block are deleted on exit.
        """
        base_record = self._newest_record()
        base_record["version"] += 1
        record = copy.deepcopy(base_record)
        with temporary_tables():
            yield Transaction(self._folder, record)
        record["tables"] = {
            name: layout
            for name, layout in record["tables"].items()
            if any(layout["buckets"])
        }
        if record != base_record:
            self._commits.publish_text(
                _commit_file_name(record["version"]), json.dumps(record, indent=1)
            )

    def start_from(self, table: Table, path: str) -> None:
        """Seed a new store from an existing Parquet table. No-op if the store already has commits."""
        with self.transaction() as tx:
            if tx.version == 1:
                tx.adopt(table, path)

    def _newest_record(self) -> dict:
        # Versions are contiguous, so an exponential search finds the latest without listing every commit.
        version, step = self._known_version, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        if not version:
            return {"version": 0, "streams": {}, "definitions": {}, "tables": {}}
        return json.loads(self._commits.read_text(_commit_file_name(version)))


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Overwrite table `name` with `df` in the store at `path` (a new store by default) and read it back."""
    store = Store.named(df.sparkSession, name, path)
    table = Table(name, df.schema)
    with store.transaction() as tx:
        tx.replace(table, df)
    return store.read(table)


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
