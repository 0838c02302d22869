"""Repair a sink from a source table snapshot when the topic no longer retains the missed messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from boardflow.functions.rows import fits, sink_projection
from boardflow.replication.reconcile import compare_with_source
from boardflow.schemas import SEARCH, TRACKING
from boardflow.session import materialize, materialize_and_count
from boardflow.sinks.keyed_sink import KeyedSink
from boardflow.sources.dataset import read_table

log = logging.getLogger(__name__)


def resync(source: DataFrame, sink: KeyedSink) -> DataFrame:
    """Sync the sink to the snapshot, writing only the differences, and return its rows with their `outcome`.

    A source row that exceeds the sink's length limits is quarantined, and any existing row for its key is unchanged.
    """
    key = sink.table.key
    comparison = compare_with_source(source, sink.rows(), sink.table)
    discrepancies = comparison.filter("finding <> 'matching' OR NOT source.fits")
    drift, drift_count = materialize_and_count(
        discrepancies.select(key, "finding", "source")
    )
    upserts = drift.filter("source.fits")
    with sink.store.transaction() as tx:
        sink.overwrite(
            tx, upserts.select("source.*"), removing=drift.filter("finding = 'extra'")
        )
        quarantined_count = sink.quarantine_misfits(tx, drift.select("source.*"))
    log.info(
        "%s: %d rows had drifted, %d quarantined",
        sink.table.sink_name,
        drift_count,
        quarantined_count,
    )

    outcome = when(col("finding") == "missing", "inserted").when(
        col("finding") == "different", "updated"
    )
    result = sink.rows().join(upserts.select(key, "finding"), key, "left")
    return result.select(
        *sink.table.sink_columns, outcome.otherwise("kept").alias("outcome")
    )


def backfill(source: DataFrame, sink: KeyedSink) -> DataFrame:
    """Append and return the source rows whose key has never been in the sink. Existing rows are unchanged."""
    table = sink.table
    missing_rows = materialize(sink.lacking(source.select(*sink_projection(table))))
    valid_rows = missing_rows.filter(fits(table))
    with sink.store.transaction() as tx:
        appended_count = sink.insert(tx, valid_rows)
        quarantined_count = sink.quarantine_misfits(tx, missing_rows)
    log.info(
        "%s: %d rows appended, %d quarantined",
        table.sink_name,
        appended_count,
        quarantined_count,
    )
    return valid_rows


def search_sink_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the search sink from the postings snapshot."""
    return resync(
        read_table(spark, data_dir, SEARCH.name),
        KeyedSink.copy_of(spark, data_dir, SEARCH),
    )


def tracking_sink_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tracking sink after lost batches and return the appended rows."""
    return backfill(
        read_table(spark, data_dir, TRACKING.name),
        KeyedSink.copy_of(spark, data_dir, TRACKING),
    )
