"""CDC topic audits: offset gaps, out-of-order delivery, lag, transactions, schema drift and append-only data loss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    transform_values,
    try_variant_get,
    when,
)

from boardflow.functions.json import json_type_name, get_member
from boardflow.functions.rows import sink_projection
from boardflow.functions.times import (
    HOUR_MS,
    to_epoch_micros,
    floor_to,
    epoch_ms_to_timestamp,
    micros_to_ms,
)
from boardflow.operators.changes import (
    CHANGE_ID,
    ROW_ID,
    lookup_by_topic,
    changes,
    decode,
    deliveries,
    decode_message_value,
)
from boardflow.operators.parsing import with_json_document
from boardflow.operators.quantiles import value_at_rank, compute_value_ranks
from boardflow.operators.skew import salted_join
from boardflow.operators.timeline import Timeline, running_max, nearest_non_null
from boardflow.schemas import ARRIVAL_ORDER, CAPTURED_TABLES, MESSAGE_ID, CapturedTable
from boardflow.session import materialize_and_count
from boardflow.sources.dataset import read_table

_OP_COUNTS = {"creates": "c", "updates": "u", "deletes": "d"}


def _op_counts() -> dict[str, Column]:
    return {name: count_if(col("op") == op) for name, op in _OP_COUNTS.items()}


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per offset gap between consecutive messages in a partition, without reading message values."""
    offsets = messages.select(*MESSAGE_ID, "msg_time")
    timeline = Timeline.of(offsets, ["topic", "partition_no"], ["msg_offset"])
    with_previous = timeline.before(
        offsets.distinct(), previous=nearest_non_null(struct("msg_offset", "msg_time"))
    )
    return with_previous.filter("msg_offset - previous.msg_offset > 1").selectExpr(
        "topic",
        "partition_no",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous.msg_offset - 1 AS missing_count",
        "previous.msg_time AS time_before",
        "msg_time AS time_after",
    )


def compute_delivery_health(messages: DataFrame) -> DataFrame:
    """Compute message volume, redeliveries and out-of-order deliveries per partition and day.

    A delivery is out of order if it arrives after a newer change to the same row.
    """
    metadata = decode(messages, CAPTURED_TABLES).select(
        *CHANGE_ID, *ARRIVAL_ORDER, coalesce(length("msg_value"), lit(0)).alias("bytes")
    )
    deduplicated, row_count = materialize_and_count(metadata.distinct())
    delivered = deduplicated.filter("row_key IS NOT NULL")
    timeline = Timeline.of(delivered, ROW_ID, ARRIVAL_ORDER, row_count)
    out_of_order = timeline.before(
        delivered, newest_lsn=running_max(col("lsn"))
    ).filter("newest_lsn > lsn")

    def select_metrics(df: DataFrame, *metric_exprs: str) -> DataFrame:
        return df.selectExpr(
            "topic", "partition_no", "CAST(msg_time AS date) AS msg_day", *metric_exprs
        )

    metrics = (
        select_metrics(deduplicated, "bytes", "row_key")
        .unionByName(
            select_metrics(changes(delivered), "1 AS first_delivery"),
            allowMissingColumns=True,
        )
        .unionByName(
            select_metrics(out_of_order, "1 AS overtaken"), allowMissingColumns=True
        )
    )
    return metrics.groupBy("topic", "partition_no", "msg_day").agg(
        count("bytes").alias("messages"),
        F.sum("bytes").alias("value_bytes"),
        count("row_key").alias("deliveries"),
        (count("row_key") - count("first_delivery")).alias("redeliveries"),
        count("overtaken").alias("out_of_order"),
    )


def compute_hourly_lag(messages: DataFrame) -> DataFrame:
    """Compute change counts and exact commit-to-broker lag percentiles per topic and commit hour."""
    change_events = changes(
        deliveries(messages, CAPTURED_TABLES), "op", "commit_ms"
    ).filter("op <> 'r'")
    commit_ms = col("commit_ms")
    lags = change_events.select(
        "topic",
        "op",
        epoch_ms_to_timestamp(floor_to(commit_ms, HOUR_MS)).alias("commit_hour"),
        (micros_to_ms(to_epoch_micros(col("msg_time"))) - commit_ms).alias("lag_ms"),
    )

    def lag_percentile(pct: int) -> Column:
        return value_at_rank("lag_ms", expr(f"(group_size * {pct} - 1) div 100")).alias(
            f"p{pct}_ms"
        )

    ranked = compute_value_ranks(
        lags, ["topic", "commit_hour"], "lag_ms", **_op_counts()
    )
    return ranked.groupBy("topic", "commit_hour").agg(
        *(F.sum(name).alias(name) for name in _OP_COUNTS),
        lag_percentile(50),
        lag_percentile(95),
        F.max("lag_ms").alias("max_ms"),
    )


def summarize_transactions(messages: DataFrame) -> DataFrame:
    """Return one row per source transaction, including the time between its first and last change arriving."""
    change_events = changes(
        deliveries(messages, CAPTURED_TABLES), "op", "commit_ms", "tx_id"
    )
    arrival_micros = to_epoch_micros(col("msg_time"))
    table_count = sum(
        F.max((col("topic") == table.topic).cast("int")) for table in CAPTURED_TABLES
    )
    return (
        change_events.filter("op <> 'r' AND tx_id IS NOT NULL")
        .groupBy("tx_id")
        .agg(
            *(op_count.alias(name) for name, op_count in _op_counts().items()),
            table_count.alias("tables_touched"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            epoch_ms_to_timestamp(F.max("commit_ms")).alias("commit_time"),
            micros_to_ms(F.max(arrival_micros) - F.min(arrival_micros)).alias(
                "delivery_span_ms"
            ),
        )
    )


def profile_image_fields(messages: DataFrame) -> DataFrame:
    """List each field name and JSON type in the after images, and whether the field is in the source schema."""
    captured = messages.filter(
        col("topic").isin([table.topic for table in CAPTURED_TABLES])
    )
    after_image = try_variant_get(
        get_member(col("document"), "$.payload.after"), "$", "map<string, variant>"
    )
    field_types = map_entries(
        transform_values(after_image, lambda _, value: schema_of_variant(value))
    )
    image_schemas = with_json_document(
        captured, "document", decode_message_value()
    ).select(*MESSAGE_ID, "msg_time", field_types.alias("layout"))
    # Most images share a schema, so aggregate by schema before exploding into fields.
    schema_counts = (
        image_schemas.distinct()
        .groupBy("topic", "layout")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    # With plain `inline`, Catalyst would push down a non-empty filter that evaluates `layout` two more times.
    fields = schema_counts.selectExpr(
        "*", "inline_outer(layout) AS (field_name, sql_type)"
    ).filter("field_name IS NOT NULL")
    is_known = lookup_by_topic(
        CAPTURED_TABLES, lambda table: col("field_name").isin(table.source_schema.names)
    )
    return fields.groupBy(
        "topic", "field_name", json_type_name(col("sql_type")).alias("json_type")
    ).agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        is_known.alias("is_known"),
    )


def find_append_only_errors(messages: DataFrame, table: CapturedTable) -> DataFrame:
    """Find keys whose first version, the only one an append-only sink stores, is now stale or deleted."""
    delivered = deliveries(messages, [table], table.sink_columns)
    change_events, row_count = materialize_and_count(
        changes(delivered, "op", struct(*sink_projection(table, "image.")).alias("row"))
    )
    change = struct("lsn", "op", "row")
    first_and_last = change_events.groupBy(*ROW_ID).agg(
        F.min(when(col("op") != "d", change)).alias("kept"),
        F.max(change).alias("last"),
    )
    outdated = first_and_last.filter(
        "kept IS NOT NULL AND (last.op = 'd' OR NOT kept.row <=> last.row)"
    ).selectExpr(
        *ROW_ID,
        "IF(last.op = 'd', 'deleted', 'stale') AS loss",
        "kept.lsn AS kept_lsn",
        "last.lsn AS last_lsn",
    )
    ignored = salted_join(
        change_events.select(*CHANGE_ID), outdated, ROW_ID, row_count=row_count
    ).filter("lsn > kept_lsn")
    return ignored.groupBy(*outdated.columns).agg(count("*").alias("ignored_changes"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return find_offset_gaps(read_table(spark, data_dir, "change_messages"))


def topic_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, redeliveries and out-of-order deliveries for each topic partition."""
    return compute_delivery_health(read_table(spark, data_dir, "change_messages"))


def replication_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly change volume and replication lag from source commit to broker."""
    return compute_hourly_lag(read_table(spark, data_dir, "change_messages"))


def source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the change events from both topics by source transaction."""
    return summarize_transactions(read_table(spark, data_dir, "change_messages"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in the row images."""
    return profile_image_fields(read_table(spark, data_dir, "change_messages"))


def append_only_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows from both topics that an append-only sink would fail to update or delete."""
    messages = read_table(spark, data_dir, "change_messages")
    return reduce(
        DataFrame.union,
        (find_append_only_errors(messages, table) for table in CAPTURED_TABLES),
    )
