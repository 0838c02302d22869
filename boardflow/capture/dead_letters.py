"""Store messages that produce no sink row in a dead-letter table, with the reason for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    try_variant_get,
    when,
)

from boardflow.functions.json import json_type, get_member
from boardflow.operators.changes import decode, decode_message_value
from boardflow.operators.parsing import with_json_document
from boardflow.schemas import CAPTURED_TABLES, MESSAGE_COLUMNS, MESSAGE_ID
from boardflow.sinks.store import save_table
from boardflow.sources.dataset import read_table


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the original messages from captured topics that lack a keyed row image, with a `reason` column."""
    rejected_df = (
        decode(messages, CAPTURED_TABLES)
        .filter("image_key IS NULL")
        .select(*MESSAGE_COLUMNS)
    )
    parsed_df = with_json_document(
        rejected_df.dropDuplicates(list(MESSAGE_ID)), "document", decode_message_value()
    )
    document = col("document")
    value_type, payload_type, after_type = (
        coalesce(json_type(get_member(document, path)), lit("null"))
        for path in ("$", "$.payload", "$.payload.after")
    )
    reason = (
        when(isnull("msg_value"), "null_value")
        .when(value_type != "object", "not_json")
        .when(payload_type != "object", "no_payload")
        .when(
            (after_type == "null")
            & (try_variant_get(document, "$.payload.op", "string") == "d"),
            "delete",
        )
        .when(after_type != "object", "no_image")
        .otherwise("no_key")
    )
    return parsed_df.select(*MESSAGE_COLUMNS, reason.alias("reason"))


def dead_letter_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dead-letter table with the original bytes, and return each message's ID, reason and size."""
    dead_letters_df = dead_letters(read_table(spark, data_dir, "change_messages"))
    stored_df = save_table(dead_letters_df, "dead_letters", output_dir)
    return stored_df.select(
        *MESSAGE_ID, "reason", length("msg_value").alias("value_bytes")
    )
