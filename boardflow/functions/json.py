"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect trailing content,
the input is parsed as the first element of an array whose second element is an end marker derived
from the input's hash. The marker only stays in that position if the input is one complete JSON value.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    create_map,
    expr,
    lit,
    map_concat,
    map_filter,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    to_variant_object,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

log = logging.getLogger(__name__)

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Captures the text since the previous match (group 1) and the next number outside a string literal (group 2).
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_NUMBER_MARKER = uuid.uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in variants, keeping the last value as `from_json` does.

    `build_session` enables this. Spark reads the setting at execution time, so other sessions must keep it enabled too.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF) != "true":
        log.warning("setting %s for this session", _ALLOW_DUPLICATE_KEYS_CONF)
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def end_mark(text: Column) -> Column:
    return xxhash64(text)


def with_end_marker(text: Column) -> Column:
    return concat(
        lit("["), text, lit(',{"end_mark":'), end_mark(text).cast("string"), lit("}]")
    )


def extract_complete_value(parsed_array: Column, text: Column) -> Column:
    """Extract the variant from the parsed `with_end_marker(text)`; null unless `text` is one complete JSON value."""
    is_complete = try_variant_get(parsed_array, "$[1].end_mark", "bigint") == end_mark(
        text
    )
    return when(is_complete, get_member(parsed_array, "$[0]"))


def get_member(document: Column, path: str) -> Column:
    return try_variant_get(document, path, "variant")


def is_integer(value: Column) -> Column:
    """Check whether a variant was parsed from an integer literal that fits in 64 bits."""
    return schema_of_variant(value) == "BIGINT"


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def is_object(value: Column) -> Column:
    return schema_of_variant(value).startswith("OBJECT")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type (string, number, boolean, null, object or array); SQL NULL for a missing field."""
    return json_type_name(schema_of_variant(value))


def json_type_name(sql_type: Column) -> Column:
    """Map a variant's SQL type to its JSON type name."""
    type_mapping = expr(
        "map('STRING', 'string', 'VOID', 'null', 'BIGINT', 'number', 'DECIMAL', 'number', "
        "'DOUBLE', 'number', 'BOOLEAN', 'boolean', 'OBJECT', 'object', 'ARRAY', 'array')"
    )
    return try_element_at(type_mapping, regexp_extract(sql_type, "^[A-Z]+", 0))


def get_members(value: Column) -> Column:
    """Return a variant's members as a map keyed by name, or null if it is not an object."""
    return try_variant_get(value, "$", "map<string, variant>")


def with_object_member(members: Column, name: str, nested_members: Column) -> Column:
    """Return the `members` map with `name` set to an object built from `nested_members`."""
    other_members = map_filter(members, lambda key, _: key != name)
    return map_concat(
        other_members, create_map(lit(name), to_variant_object(nested_members))
    )


def quote_numbers(text: Column) -> Column:
    """Encode the numbers in valid JSON as tagged strings, since a variant would lose precision and write 5.0 as 5."""
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def unquote_numbers(text: Column) -> Column:
    """Restore the numeric literals encoded by `quote_numbers`."""
    return regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
