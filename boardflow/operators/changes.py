"""Decode CDC messages in both batch and streaming jobs.

A message is identified by (topic, partition_no, msg_offset). Its image is payload.after, if that is an object.
A delivery is a message that also has an operation, a log sequence number (lsn), a commit time and a row key.
A change is identified by (topic, row_key, lsn). The broker may redeliver it; deduplication keeps the first delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    struct,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from boardflow.functions.json import (
    allow_duplicate_keys,
    end_mark,
    is_integer,
    is_object,
    get_member,
    with_end_marker,
)
from boardflow.operators.keyed import first_per_key
from boardflow.operators.parsing import with_column_no_pushdown
from boardflow.schemas import ARRIVAL_ORDER, DECIMAL_COLUMNS, CapturedTable

ROW_ID = ("topic", "row_key")
CHANGE_ID = (*ROW_ID, "lsn")

# Placeholder that an update sends for an unchanged large text value.
UNAVAILABLE_VALUE = "__unavailable_value"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_SCIENTIFIC_NOTATION_PATTERN = r"\A-?[0-9]\.[0-9]+E-?[0-9]+\z"
_IS_VALID_CHANGE = "op IN ('r', 'c', 'u', 'd') AND lsn >= 0 AND commit_ms BETWEEN 1000000000000 AND 9999999999999"


def decode_message_value() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def lookup_by_topic(
    tables: Sequence[CapturedTable], get_value: Callable[[CapturedTable], Column]
) -> Column:
    """Return `get_value(table)` for the table that matches each message's topic."""
    return coalesce(
        *(when(col("topic") == table.topic, get_value(table)) for table in tables)
    )


def decode(
    messages: DataFrame, tables: Sequence[CapturedTable], fields: Sequence[str] = ()
) -> DataFrame:
    """Filter messages to the tables' topics and add op, lsn, commit_ms, tx_id, image, image_key and row_key.

    `image` holds the key column and `fields` as strings. `row_key` is null unless the message is a delivery.
    Each value is parsed once, against a schema pruned to these fields. It is reparsed as a variant only if it
    does not match the schema, to distinguish malformed JSON from a field of the wrong type, or if Spark has
    reformatted a decimal in scientific notation, such as 0.0005 as 5.0E-4.
    """
    allow_duplicate_keys(messages.sparkSession)
    text = decode_message_value()
    schema = _envelope_schema([table.key for table in tables], fields)
    wrapped = concat(lit('{"parts":'), with_end_marker(col("_text")), lit("}"))
    topic_messages = messages.filter(
        col("topic").isin(*(table.topic for table in tables))
    )
    parsed = with_column_no_pushdown(
        topic_messages.withColumn("_text", text),
        "_json",
        from_json(wrapped, schema, _STRICT_JSON),
    )

    is_complete = expr("get(_json.parts, 1).end_mark") == end_mark(col("_text"))
    matches_schema = col("_json.flaw").isNull()
    document = try_parse_json(col("_text"))

    def get_typed_field(path: str, has_type: Callable[[Column], Column]) -> Column:
        is_valid = matches_schema | has_type(get_member(document, f"$.payload.{path}"))
        return when(is_valid, expr(f"get(_json.parts, 0).payload.{path}"))

    image = get_typed_field("after", is_object)
    for name in (name for name in fields if name in DECIMAL_COLUMNS):
        value = expr(f"get(_json.parts, 0).payload.after.{name}")
        reparsed = try_variant_get(document, f"$.payload.after.{name}", "string")
        image = image.withField(
            name,
            when(value.rlike(_SCIENTIFIC_NOTATION_PATTERN), reparsed).otherwise(value),
        )

    payload = struct(
        expr("get(_json.parts, 0).payload.op").alias("op"),
        get_typed_field("source.lsn", is_integer).alias("lsn"),
        get_typed_field("source.ts_ms", is_integer).alias("commit_ms"),
        get_typed_field("source.txId", is_integer).alias("tx_id"),
        get_typed_field("before", is_object).alias("before"),
        image.alias("image"),
    )
    flattened = parsed.select(
        *messages.columns, inline(array(when(is_complete, payload)))
    )
    image_key = lookup_by_topic(tables, lambda table: col(f"image.{table.key}"))
    deleted_key = lookup_by_topic(tables, lambda table: col(f"before.{table.key}"))
    row_key = when(
        expr(_IS_VALID_CHANGE), when(col("op") == "d", deleted_key).otherwise(image_key)
    )
    return flattened.withColumns({"image_key": image_key, "row_key": row_key}).drop(
        "before"
    )


def deliveries(
    messages: DataFrame, tables: Sequence[CapturedTable], fields: Sequence[str] = ()
) -> DataFrame:
    """Return the decoded messages that contain a valid change, including duplicates."""
    return (
        decode(messages, tables, fields).filter("row_key IS NOT NULL").drop("image_key")
    )


def changes(
    deliveries_df: DataFrame, *columns: Column | str, **aggregates: Column
) -> DataFrame:
    """Deduplicate to one row per change, keeping the first delivery's arrival order columns and `columns`."""
    projected = deliveries_df.select(*CHANGE_ID, *ARRIVAL_ORDER, *columns)
    return first_per_key(projected, CHANGE_ID, ARRIVAL_ORDER, **aggregates)


def get_latest_changes(
    deliveries_df: DataFrame, *columns: Column | str, **aggregates: Column
) -> DataFrame:
    """Like `changes`, but keep only the change with the highest lsn for each source row. Uses a single shuffle."""
    projected = deliveries_df.select(
        *CHANGE_ID, *ARRIVAL_ORDER, *columns, (-col("lsn")).alias("_age")
    )
    return first_per_key(
        projected, ROW_ID, ("_age", *ARRIVAL_ORDER), **aggregates
    ).drop("_age")


def _envelope_schema(keys: Sequence[str], fields: Sequence[str]) -> str:
    def build_string_struct(names: Sequence[str]) -> str:
        return (
            "struct<"
            + ", ".join(f"`{name}`: string" for name in dict.fromkeys(names))
            + ">"
        )

    source = "struct<lsn: bigint, ts_ms: bigint, txId: bigint>"
    payload = f"struct<op: string, source: {source}, before: {build_string_struct(keys)}, after: {build_string_struct([*keys, *fields])}>"
    return f"parts array<struct<payload: {payload}, end_mark: bigint>>, flaw string"
