"""Reconstruct posting state: current, point-in-time, end-of-day, or as of each click."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from boardflow.functions.events import is_event_type, timed
from boardflow.functions.rows import sink_projection
from boardflow.functions.times import (
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    to_epoch_ms,
)
from boardflow.history.posting_changes import posting_changes
from boardflow.operators.as_of import join_max_as_of
from boardflow.operators.changes import UNAVAILABLE_VALUE
from boardflow.operators.keyed import last_per_key
from boardflow.schemas import POSTING_COLUMNS, SEARCH
from boardflow.sinks.store import save_table
from boardflow.sources.dataset import read_table, read_tables


def get_state_as_of(messages: DataFrame, moment: datetime) -> DataFrame:
    """Return sink rows for the postings that existed just before `moment`, including late-arriving changes."""
    committed_changes = posting_changes(messages, SEARCH.sink_columns).filter(
        col("commit_ms") < to_epoch_ms(moment)
    )
    live_postings = last_per_key(committed_changes, ["job_id"], ["lsn"]).filter(
        "op <> 'd'"
    )
    return live_postings.select(
        *sink_projection(SEARCH, "image."),
        "lsn",
        epoch_ms_to_timestamp(col("commit_ms")).alias("commit_time"),
    )


def rebuild_full_rows(messages: DataFrame) -> DataFrame:
    """Rebuild all columns of the live postings, forward-filling large text values that updates omitted.

    Each column is resolved from the latest change that either provides a value or is a delete. This is a
    simple max aggregation, so frequently updated postings are partially aggregated before the shuffle.
    """
    columns = [name for name in POSTING_COLUMNS if name != "job_id"]
    latest_value_exprs = (
        expr(
            f"max_by(IF(op = 'd', NULL, array(image.{name})), "
            f"IF(op = 'd' OR NOT image.{name} <=> '{UNAVAILABLE_VALUE}', lsn, NULL)) AS {name}"
        )
        for name in columns
    )
    latest_state = (
        posting_changes(messages, columns)
        .groupBy("job_id")
        .agg(
            F.max("lsn").alias("last_lsn"),
            max_by("op", "lsn").alias("last_op"),
            *latest_value_exprs,
        )
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return latest_state.filter("last_op <> 'd'").selectExpr(
        "job_id",
        *(f"{name}[0] AS {name}" for name in columns),
        "last_lsn",
        f"{is_complete} AS is_complete",
    )


def daily_category_counts(
    messages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count postings per minor category at the end of each day.

    To avoid exploding every posting across all days, category entries and exits are summed into daily
    deltas and then into a running total. Both windows have at most one row per day in each partition.
    """
    day = greatest(epoch_ms_to_date(col("commit_ms")), lit(first_day))
    dated_changes = (
        posting_changes(messages, ["minor_category"])
        .withColumn("day", day)
        .filter(col("day") <= last_day)
    )
    daily_latest = dated_changes.groupBy("job_id", "day").agg(
        F.max(struct("lsn", "op", "image.minor_category")).alias("change")
    )

    posting_window = Window.partitionBy("job_id").orderBy("day")
    current_state = F.max("change").over(posting_window)
    previous_state = F.max("change").over(
        posting_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = daily_latest.select(
        "day", current_state.alias("entered"), previous_state.alias("left_behind")
    ).selectExpr("day", "stack(2, entered, 1, left_behind, -1) AS (state, step)")
    net_deltas = (
        deltas.filter("state.op <> 'd'")
        .groupBy("state.minor_category", "day")
        .agg(F.sum("step").alias("step"))
    )

    category_window = Window.partitionBy("minor_category").orderBy("day")
    running_counts = net_deltas.withColumns(
        {
            "job_count": F.sum("step").over(category_window),
            "until": coalesce(
                date_sub(lead("day").over(category_window), 1), lit(last_day)
            ),
        }
    )
    count_day = explode(sequence("day", "until")).alias("count_day")
    return running_counts.filter("job_count > 0").select(
        count_day, "minor_category", "job_count"
    )


def enrich_clicks_with_posting_state(
    events: DataFrame, messages: DataFrame
) -> DataFrame:
    """As-of join each click to its posting's latest change committed at or before the click time."""
    clicks = timed(events.filter(is_event_type("click"))).select(
        "uuid", "job_id", "event_ms", "bid"
    )
    change_events = posting_changes(messages, ["bid", "status", "minor_category"])
    posting_versions = change_events.selectExpr(
        "job_id",
        "commit_ms AS event_ms",
        "struct(lsn, IF(op = 'd', NULL, image) AS image) AS posting",
    )
    posting_state = (
        when(isnull("posting"), "unknown")
        .when(isnull("posting.image"), "deleted")
        .otherwise("live")
    )
    return join_max_as_of(
        clicks, posting_versions, ["job_id"], "event_ms", "posting"
    ).select(
        "uuid",
        "job_id",
        epoch_ms_to_timestamp(col("event_ms")).alias("event_time"),
        col("bid").alias("charged_bid"),
        posting_state.alias("posting_state"),
        col("posting.lsn").alias("posting_lsn"),
        col("posting.image.bid").alias("posting_bid"),
        "posting.image.status",
        "posting.image.minor_category",
    )


def search_state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 3, 22)
) -> DataFrame:
    """Return a point-in-time snapshot of the postings table as of `moment` (UTC)."""
    return get_state_as_of(read_table(spark, data_dir, "change_messages"), moment)


def search_full_row_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all columns of the postings table from its CDC topic, then write and return the result."""
    rebuilt_postings = rebuild_full_rows(read_table(spark, data_dir, "change_messages"))
    return save_table(rebuilt_postings, SEARCH.name, output_dir)


def category_counts_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 3),
    last_day: date = date(2025, 4, 1),
) -> DataFrame:
    """Return the dashboard's posting counts per minor category as a daily time series."""
    return daily_category_counts(
        read_table(spark, data_dir, "change_messages"), first_day, last_day
    )


def tracking_enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each click with the posting state at click time so that charges can be audited."""
    return enrich_clicks_with_posting_state(
        *read_tables(spark, data_dir, "tracking_events", "change_messages")
    )
