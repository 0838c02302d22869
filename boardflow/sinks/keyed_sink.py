"""Keyed sink tables for the dashboard, with a quarantine table for rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from boardflow.functions.rows import fits, too_long_columns
from boardflow.functions.times import utc_now
from boardflow.schemas import CapturedTable
from boardflow.session import new_output_path
from boardflow.sinks.store import Store, Transaction
from boardflow.sinks.tables import Table
from boardflow.sources.dataset import table_path


class KeyedSink:
    """The sink for one CDC source table, backed by a `Store`.

    In addition to the sink columns, each row stores the LSN of the change that wrote it. Deleted rows are kept as
    tombstones with only their key and LSN, so a late-arriving older change cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, path: str, table: CapturedTable):
        self.path = path
        self.table = table
        self.store = Store(spark, path)
        self.entries = Table(
            table.sink_name,
            table.sink_schema.add("last_lsn", "long").add("is_deleted", "boolean"),
            (table.key,),
        )
        lineage_cols = ("lsn", "partition_no", "msg_offset")
        quarantine_schema = table.sink_schema.add("reason", "string")
        for name in lineage_cols:
            quarantine_schema.add(name, "long")
        self.refused = Table(
            "quarantine", quarantine_schema, (table.key, *lineage_cols)
        )

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, table: CapturedTable
    ) -> KeyedSink:
        """Create a sink in the shared folder, seeded from the dataset's sink table."""
        sink = cls(spark, new_output_path(spark, table.sink_name), table)
        sink.store.start_from(sink.entries, table_path(data_dir, table.sink_name))
        return sink

    def rows(self, *extra_cols: str) -> DataFrame:
        """Return the sink columns of non-deleted rows, plus any `extra_cols` such as `updated_at` or `last_lsn`."""
        active_df = self.store.read(self.entries).filter("is_deleted IS NOT TRUE")
        return active_df.select(*self.table.sink_columns, *extra_cols)

    def counts_by(self, column: str) -> DataFrame:
        """Return the row `count` for each value of a string column, read from a single snapshot."""
        return self.rows().groupBy(column).count()

    def quarantined(self) -> DataFrame:
        return self.store.read(self.refused)

    def insert_new(self, tx: Transaction, df: DataFrame) -> int:
        """Insert rows whose key has no existing row or tombstone and return the count. Keys in `df` must be unique."""
        return self.insert(
            tx, df.join(self._known(tx, df), self.table.key, "left_anti")
        )

    def insert(self, tx: Transaction, df: DataFrame) -> int:
        """Insert rows like `insert_new`, but skip the key lookup. The caller must ensure the keys are new."""
        return tx.append(
            self.entries,
            df.select(*self.table.sink_columns, utc_now().alias("updated_at")),
        )

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matches neither an active row nor a tombstone in the sink."""
        return df.join(self.store.read(self.entries), self.table.key, "left_anti")

    def standing(self, tx: Transaction, keys_df: DataFrame) -> DataFrame:
        """Return (key, last_lsn, was_live) for the given keys that exist in the sink, including tombstones."""
        return self._known(tx, keys_df).selectExpr(
            self.table.key, "last_lsn", "is_deleted IS NOT TRUE AS was_live"
        )

    def write_changes(self, tx: Transaction, changes: DataFrame) -> None:
        """Upsert changes. Expects one row per key, with an `lsn` and with deletes flagged by `is_deleted`."""
        tx.merge(
            self.entries,
            changes.withColumns({"last_lsn": col("lsn"), "updated_at": utc_now()}),
        )

    def overwrite(self, tx: Transaction, df: DataFrame, removing: DataFrame) -> None:
        """Unconditionally upsert `df` (one row per key) and delete the keys in `removing`."""
        tx.merge(self.entries, df.withColumn("updated_at", utc_now()), removing)

    def quarantine_misfits(self, tx: Transaction, df: DataFrame) -> int:
        """Idempotently quarantine rows that exceed the sink's column length limits."""
        reason = concat(lit("too long: "), too_long_columns(self.table))
        rejected_df = df.filter(~fits(self.table)).withColumns(
            {"reason": reason, "updated_at": utc_now()}
        )
        return tx.merge(self.refused, rejected_df.to(self.refused.schema).distinct())

    def _known(self, tx: Transaction, keys_df: DataFrame) -> DataFrame:
        """Look up rows by key. Small key sets are broadcast; large ones share a shuffle with the caller's join."""
        return tx.read_buckets(self.entries, keys_df).join(
            keys_df, self.table.key, "left_semi"
        )
