"""Reconcile a sink against its source table to measure drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from boardflow.functions.events import event_ms
from boardflow.functions.rows import differing_columns, fits, sink_projection
from boardflow.functions.times import epoch_ms_to_date
from boardflow.operators.keyed import outer_join_as_structs
from boardflow.schemas import SEARCH, TRACKING, CapturedTable
from boardflow.sources.dataset import read_tables


def compare_with_source(
    source: DataFrame, sink: DataFrame, table: CapturedTable
) -> DataFrame:
    """Return one row per key with its `source` and `sink` structs, `finding` and `differing_columns`.

    The finding is matching, different, extra (only in the sink), missing (only in the source), or
    too_long (only in the source, and exceeds the sink's column length limits).
    """
    expected = source.select(*sink_projection(table)).withColumn("fits", fits(table))
    joined = outer_join_as_structs(
        table.key, source=expected, sink=sink.select(*table.sink_columns)
    )
    in_both = isnotnull("source") & isnotnull("sink")
    column_diff = when(in_both, differing_columns("source", "sink", table.sink_columns))
    finding = (
        when(isnotnull("differing_columns"), "different")
        .when(in_both, "matching")
        .when(isnull("source"), "extra")
        .when(col("source.fits"), "missing")
        .otherwise("too_long")
    )
    return joined.withColumn("differing_columns", column_diff).withColumn(
        "finding", finding
    )


def compute_daily_tracking_drift(events: DataFrame, sink: DataFrame) -> DataFrame:
    """Count findings per event date, using the source row's timestamp, or the sink's if there is no source row."""
    comparison = compare_with_source(events, sink, TRACKING)
    findings = comparison.selectExpr(
        "finding", "IF(source IS NULL, sink.ts, source.ts) AS ts"
    )
    finding = col("finding")
    return findings.groupBy(epoch_ms_to_date(event_ms()).alias("event_day")).agg(
        count_if(finding == "matching").alias("matching"),
        count_if(finding == "different").alias("different"),
        count_if(finding.isin("missing", "too_long")).alias("missing"),
        count_if(finding == "extra").alias("extra"),
    )


def search_sink_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every posting that is missing, extra or stale in the search sink."""
    comparison = compare_with_source(
        *read_tables(spark, data_dir, "search_by_jobid", "search_sink"), SEARCH
    )
    return comparison.filter("finding <> 'matching'").select(
        "job_id", "finding", "differing_columns"
    )


def tracking_sink_reconcile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of matching, different, missing and extra rows in the tracking sink."""
    return compute_daily_tracking_drift(
        *read_tables(spark, data_dir, "tracking_events", "tracking_sink")
    )
