"""Data quality checks for the source tables: values the sinks would reject or corrupt, and orphan events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StringType

from boardflow.functions.events import charge, count_event_type, event_ms
from boardflow.functions.numbers import finite_or_null, parse_float
from boardflow.functions.rows import fits
from boardflow.functions.times import epoch_ms_to_timestamp
from boardflow.schemas import CAPTURED_TABLES, CapturedTable
from boardflow.sources.dataset import read_table, read_tables


def find_length_violations(df: DataFrame, table: CapturedTable) -> DataFrame:
    """Return one row per value that exceeds its sink column's character limit."""
    stack_args = ", ".join(
        f"'{name}', length({name}), {limit}"
        for name, limit in table.sink_limits.items()
    )
    lengths = df.filter(~fits(table)).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS row_key",
        f"stack({len(table.sink_limits)}, {stack_args}) AS (column_name, char_count, max_chars)",
    )
    return lengths.filter("char_count > max_chars")


def find_invalid_pay(postings: DataFrame) -> DataFrame:
    """Return the postings whose pay range is unparseable, negative or reversed (`pay_from` > `pay_to`)."""
    parsed = postings.select(
        "job_id",
        col("pay_from").alias("pay_from_text"),
        col("pay_to").alias("pay_to_text"),
        finite_or_null(parse_float("pay_from")).alias("pay_from"),
        finite_or_null(parse_float("pay_to")).alias("pay_to"),
    )

    def is_unparseable(name: str) -> Column:
        return isnotnull(f"{name}_text") & isnull(name)

    problem = (
        when(is_unparseable("pay_from") | is_unparseable("pay_to"), "unreadable")
        .when(least("pay_from", "pay_to") < 0, "negative")
        .when(col("pay_from") > col("pay_to"), "reversed")
    )
    return parsed.select(
        "job_id", problem.alias("problem"), *parsed.columns[1:]
    ).filter("problem IS NOT NULL")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts and min/max lengths for every string column in a single scan.

    Equal values are aggregated map-side, so an all-null or constant column adds negligible cost.
    """
    names = [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]
    unpivoted = df.select(posexplode(array(*names)).alias("column_no", "value"))
    profiles = (
        unpivoted.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("sum(IF(value = '', count, 0)) AS empty_count"),
            count("value").alias("distinct_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
        )
    )
    columns_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(lit(names)).alias("column_no", "column_name")
    )
    count_columns = ["row_count", "null_count", "empty_count", "distinct_count"]
    return (
        columns_df.join(profiles, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )


def summarize_orphan_traffic(
    events: DataFrame, postings: DataFrame, prior_postings: DataFrame
) -> DataFrame:
    """Return traffic and spend for each job_id that has no posting. Events are aggregated before the join."""
    traffic = (
        events.filter("job_id IS NOT NULL")
        .groupBy("job_id")
        .agg(
            count("*").alias("event_count"),
            count_event_type("click").alias("click_count"),
            F.sum(charge()).cast("double").alias("spend"),
            epoch_ms_to_timestamp(F.max(event_ms())).alias("last_event_time"),
        )
    )
    prior_ids = prior_postings.select("job_id", lit(True).alias("in_prior"))
    return (
        traffic.join(postings, "job_id", "left_anti")
        .join(prior_ids, "job_id", "left")
        .fillna(False, "in_prior")
    )


def sink_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in both source tables that are too long for their sink columns."""
    violations = (
        find_length_violations(read_table(spark, data_dir, table.name), table)
        for table in CAPTURED_TABLES
    )
    return reduce(DataFrame.union, violations)


def pay_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postings whose pay would be lost or misleading after numeric conversion."""
    return find_invalid_pay(read_table(spark, data_dir, "search_by_jobid"))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in both source tables, to size sink columns and detect empty feeds."""
    profiles = (
        profile_columns(read_table(spark, data_dir, table.name)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in CAPTURED_TABLES
    )
    return reduce(DataFrame.union, profiles)


def orphan_tracking_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic and spend that reference postings missing from the source table."""
    tables = read_tables(
        spark, data_dir, "tracking_events", "search_by_jobid", "search_by_jobid_prior"
    )
    return summarize_orphan_traffic(*tables)
