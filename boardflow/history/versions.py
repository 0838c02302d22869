"""Version history, column-level changes and CDC sequence checks for postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from boardflow.functions.times import epoch_ms_to_timestamp
from boardflow.history.posting_changes import build_posting_timeline
from boardflow.operators.changes import UNAVAILABLE_VALUE
from boardflow.operators.timeline import nearest_non_null, total
from boardflow.schemas import POSTING_COLUMNS
from boardflow.sinks.store import save_table
from boardflow.sources.dataset import read_table

TRACKED_COLUMNS = (
    "title",
    "minor_category",
    "city_name",
    "pay_from",
    "pay_to",
    "bid",
    "status",
)


def version_history(
    messages: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history. A version is valid until a tracked column changes or the posting is deleted."""
    change_events, timeline = build_posting_timeline(messages, tracked_columns)
    change_events = timeline.before(
        change_events, previous=nearest_non_null(struct("op", "image"))
    )
    is_new_version = expr(
        "op <> 'd' AND (previous IS NULL OR previous.op = 'd' OR NOT previous.image <=> image)"
    )
    version_boundaries = change_events.withColumn("opens", is_new_version).filter(
        "opens OR op = 'd'"
    )
    version_boundaries = timeline.before(
        version_boundaries, earlier_versions=total(col("opens").cast("int"))
    )
    version_boundaries = timeline.after(
        version_boundaries, closing=nearest_non_null(struct("lsn", "commit_ms"))
    )
    return version_boundaries.filter("opens").select(
        "job_id",
        (col("earlier_versions") + 1).alias("version_no"),
        *(f"image.{name}" for name in tracked_columns),
        col("lsn").alias("from_lsn"),
        col("closing.lsn").alias("to_lsn"),
        epoch_ms_to_timestamp(col("commit_ms")).alias("valid_from"),
        epoch_ms_to_timestamp(col("closing.commit_ms")).alias("valid_to"),
    )


def get_column_changes(messages: DataFrame) -> DataFrame:
    """Return one row per column changed by an update. The old value comes from the previous change."""
    columns = [name for name in POSTING_COLUMNS if name != "job_id"]
    change_events, timeline = build_posting_timeline(messages, columns)
    change_events = timeline.before(
        change_events, previous=nearest_non_null(struct("op", "image"))
    )
    stack_args = ", ".join(
        f"'{name}', previous.image.{name}, image.{name}" for name in columns
    )
    unpivoted = change_events.filter("op = 'u' AND previous.op <> 'd'").selectExpr(
        "job_id",
        "lsn",
        "commit_ms",
        f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
    )
    old, new = col("old_value"), col("new_value")
    is_changed = ~(
        old.eqNullSafe(new)
        | old.eqNullSafe(UNAVAILABLE_VALUE)
        | new.eqNullSafe(UNAVAILABLE_VALUE)
    )
    commit_time = epoch_ms_to_timestamp(col("commit_ms")).alias("commit_time")
    return unpivoted.filter(is_changed).select(
        "job_id", "lsn", "column_name", commit_time, old, new
    )


def find_sequence_anomalies(messages: DataFrame) -> DataFrame:
    """Find operations that are invalid after the previous one, indicating a missing change in between."""
    change_events, timeline = build_posting_timeline(messages)
    change_events = timeline.before(
        change_events,
        previous_op=nearest_non_null(col("op")),
        previous_lsn=nearest_non_null(col("lsn")),
    )
    op = col("op")
    row_exists = expr("coalesce(previous_op, 'd') <> 'd'")
    anomaly = (
        when((op == "u") & ~row_exists, "update_without_row")
        .when((op == "d") & ~row_exists, "delete_without_row")
        .when((op == "c") & row_exists, "create_over_row")
    )
    classified_changes = change_events.select(
        "job_id", "lsn", anomaly.alias("anomaly"), "previous_op", "previous_lsn"
    )
    return classified_changes.filter("anomaly IS NOT NULL")


def search_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of every posting, with validity intervals, and return it."""
    history = version_history(read_table(spark, data_dir, "change_messages"))
    return save_table(history, "version_history", output_dir)


def search_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of posting column changes with their old and new values."""
    return get_column_changes(read_table(spark, data_dir, "change_messages"))


def change_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing posting changes from invalid sequences of creates, updates and deletes."""
    return find_sequence_anomalies(read_table(spark, data_dir, "change_messages"))
