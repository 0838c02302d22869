"""Track job_id changes so that historical events can still be joined to their postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from boardflow.history.posting_changes import build_posting_timeline
from boardflow.operators.graph import resolve_terminal_nodes
from boardflow.operators.timeline import nearest_non_null
from boardflow.session import materialize
from boardflow.sources.dataset import read_table


def build_key_lineage(messages: DataFrame) -> DataFrame:
    """Return one row per key change, with the final job_id in its chain.

    A key change is an LSN that contains only one delete and one create.
    """
    change_events, timeline = build_posting_timeline(messages)
    changes_by_lsn = change_events.groupBy("lsn").agg(
        count("*").alias("changes"),
        expr("max(IF(op = 'd', job_id, NULL)) AS old_job_id"),
        expr("max(IF(op = 'c', job_id, NULL)) AS new_job_id"),
    )
    key_changes = (
        changes_by_lsn.filter("changes = 2")
        .dropna()
        .selectExpr("new_job_id AS job_id", "lsn", "old_job_id")
    )

    deletes = change_events.filter("op = 'd'").selectExpr(
        "job_id", "lsn", "lsn AS delete_lsn"
    )
    key_events = key_changes.unionByName(deletes, allowMissingColumns=True)
    key_events = timeline.after(
        key_events, next_delete=nearest_non_null(col("delete_lsn"))
    )
    lineage_steps = materialize(
        key_events.filter("delete_lsn IS NULL").selectExpr(
            "lsn", "old_job_id", "job_id AS new_job_id", "next_delete"
        )
    )

    edges = lineage_steps.selectExpr(
        "lsn AS node",
        "next_delete AS successor",
        "struct(new_job_id, next_delete IS NULL AS still_live) AS value",
    )
    return lineage_steps.join(
        resolve_terminal_nodes(edges), col("lsn") == col("node")
    ).selectExpr(
        "lsn",
        "old_job_id",
        "new_job_id",
        "value.new_job_id AS final_job_id",
        "hops",
        "value.still_live",
    )


def job_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of posting key changes to its final job_id."""
    return build_key_lineage(read_table(spark, data_dir, "change_messages"))
