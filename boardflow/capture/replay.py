"""Repair and replay dead letters that were rejected only because of a malformed envelope."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    get,
    isnull,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    size,
    struct,
    to_json,
    to_variant_object,
    transform_keys,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from boardflow.functions.json import (
    is_object,
    get_members,
    quote_numbers,
    unquote_numbers,
    with_object_member,
)
from boardflow.functions.times import utc_now
from boardflow.operators.changes import (
    CHANGE_ID,
    lookup_by_topic,
    decode,
    deliveries,
    decode_message_value,
)
from boardflow.operators.parsing import with_column_no_pushdown, with_json_document
from boardflow.schemas import CAPTURED_TABLES, MESSAGE_COLUMNS, MESSAGE_ID
from boardflow.session import (
    materialize,
    materialize_and_count,
    observe_metrics,
    new_output_path,
)
from boardflow.sources.dataset import read_table
from boardflow.sources.topics import TopicFolder

log = logging.getLogger(__name__)

_SEGMENT_PREFIX = "replay-"


@dataclass(frozen=True)
class ReplayReport:
    """Results of a replay. `unusable` counts unrecoverable messages, including the null-valued `tombstones`."""

    mended: int
    published: int
    unusable: int
    tombstones: int
    messages: DataFrame = field(repr=False)


def repair_envelopes(messages: DataFrame) -> DataFrame:
    """Return messages whose value is a single repairable JSON object, with the new value and the `repairs` applied.

    Repairs run in order: 'wrap' nests an object that has no payload under a new payload field. 'unlist' unwraps a
    single-object array in payload.after. 'recase' restores a missing key column when exactly one image field
    matches it, ignoring ASCII case. All other fields and the formatting of numbers are preserved.
    """
    objects_df = with_json_document(
        messages, "document", decode_message_value()
    ).filter(is_object(col("document")))
    df = with_column_no_pushdown(
        objects_df,
        "root",
        get_members(try_parse_json(quote_numbers(decode_message_value()))),
    )
    root = col("root")
    payload = col("payload")
    image = col("image")

    needs_wrap = ~map_contains_key(root, "payload")
    df = with_column_no_pushdown(
        df, "payload", when(needs_wrap, root).otherwise(get_members(root["payload"]))
    )

    after_array = try_variant_get(payload["after"], "$", "array<variant>")
    needs_unlist = (size(after_array) == 1) & is_object(get(after_array, 0))
    df = with_column_no_pushdown(
        df,
        "image",
        get_members(
            when(needs_unlist, get(after_array, 0)).otherwise(payload["after"])
        ),
    )

    key_name = lookup_by_topic(CAPTURED_TABLES, lambda table: lit(table.key))

    def matches_key(name: Column) -> Column:
        return translate(name, ascii_uppercase, ascii_lowercase) == key_name

    key_matches = F.filter(map_keys(image), matches_key)
    needs_recase = (size(key_matches) == 1) & (get(key_matches, 0) != key_name)
    recased_image = transform_keys(
        image, lambda name, _: when(matches_key(name), key_name).otherwise(name)
    )

    new_image = when(needs_recase, recased_image).otherwise(image)
    new_payload = when(
        needs_unlist | needs_recase, with_object_member(payload, "after", new_image)
    ).otherwise(payload)
    new_root = with_object_member(
        map_filter(root, lambda _name, _value: ~needs_wrap), "payload", new_payload
    )
    repairs = concat_ws(
        ",",
        when(needs_wrap, "wrap"),
        when(needs_unlist, "unlist"),
        when(needs_recase, "recase"),
    )
    new_value = unquote_numbers(to_json(to_variant_object(new_root))).cast("binary")
    repaired_df = (
        df.withColumn("repairs", repairs)
        .filter("repairs <> ''")
        .withColumn("msg_value", new_value)
    )
    return repaired_df.select(*MESSAGE_COLUMNS, "repairs")


def replay_dead_letters(messages: DataFrame, target: TopicFolder) -> ReplayReport:
    """Publish dead letters that are valid after repair to `target`, skipping those already published.

    A repaired message keeps its topic, partition, offset and key, but gets the replay timestamp so that sinks do not
    treat it as a duplicate. All are reported, with `was_lost` set if no valid message delivered the same change.
    """
    # Parse the topics only once, keeping just the change ID for valid messages.
    dead_letter = when(isnull("row_key"), struct(*MESSAGE_COLUMNS)).alias("letter")
    decoded_df = materialize(
        decode(messages, CAPTURED_TABLES).select(*CHANGE_ID, dead_letter)
    )
    dead_letters_df = (
        decoded_df.filter("row_key IS NULL")
        .select("letter.*")
        .dropDuplicates(list(MESSAGE_ID))
    )
    dead_letters_df, observation = observe_metrics(
        dead_letters_df, tombstones=count_if(isnull("msg_value"))
    )
    dead_letters_df, dead_letter_count = materialize_and_count(dead_letters_df)

    recovered_df = deliveries(repair_envelopes(dead_letters_df), CAPTURED_TABLES)
    repaired_df, repaired_count = materialize_and_count(
        recovered_df.select(*MESSAGE_COLUMNS, "repairs", "row_key", "op", "lsn")
    )
    delivered_df = (
        decoded_df.select(*CHANGE_ID)
        .join(repaired_df, list(CHANGE_ID), "left_semi")
        .distinct()
    )
    report_df = repaired_df.join(
        delivered_df.withColumn("was_lost", lit(False)), list(CHANGE_ID), "left"
    )

    report = ReplayReport(
        mended=repaired_count,
        published=_publish_new_messages(repaired_df, target),
        unusable=dead_letter_count - repaired_count,
        tombstones=observation.get["tombstones"],
        messages=report_df.fillna({"was_lost": True}),
    )
    log.log(
        logging.WARNING if report.unusable > report.tombstones else logging.INFO,
        "%s",
        report,
    )
    return report


def _publish_new_messages(messages: DataFrame, target: TopicFolder) -> int:
    target.folder.create()
    unpublished_df, count = materialize_and_count(
        messages.join(target.read(), list(MESSAGE_ID), "left_anti")
    )
    if count:
        existing_segments = target.folder.names(f"{_SEGMENT_PREFIX}*")
        target.append(
            f"{_SEGMENT_PREFIX}{len(existing_segments):06d}",
            unpublished_df.withColumn("msg_time", utc_now()),
        )
    return count


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair messages with malformed envelopes, publish them for the sink streams, and return them."""
    target = TopicFolder(spark, output_dir or new_output_path(spark, "replayed_topics"))
    repaired_df = replay_dead_letters(
        read_table(spark, data_dir, "change_messages"), target
    ).messages
    return repaired_df.selectExpr(
        *MESSAGE_ID,
        "repairs",
        "row_key",
        "op",
        "lsn",
        "was_lost",
        "CAST(msg_value AS string)",
    )
