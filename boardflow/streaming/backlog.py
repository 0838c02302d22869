"""Enforce a batch size limit on topic folders whose files exceed it or have no guaranteed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from boardflow.files import Folder
from boardflow.sources.topics import MessageSource, TopicFolder

_MAX_ROWS_PER_FILE = 1_000_000


def read_rate_limited_stream(
    source: MessageSource,
    topics: Sequence[str],
    checkpoint: str,
    max_rows: int | None,
    is_long_running: bool,
) -> DataFrame:
    """Read the topics in micro-batches of at most `max_rows` messages, for the query that uses `checkpoint`.

    If the source cannot enforce the limit, its unread messages are first staged in the checkpoint directory, in
    arrival order and in files within the limit. Every later run of the query also reads through the staging folder.
    """
    if not isinstance(source, TopicFolder):
        return source.stream(topics, max_rows)
    checkpoint_dir = Folder(source.spark, checkpoint)
    if not checkpoint_dir.has("backlog"):
        if source.can_keep(max_rows):
            return source.stream(topics, max_rows)
        if checkpoint_dir.has("offsets"):
            raise ValueError(
                f"a limit of {max_rows} rows needs a new checkpoint for {source.folder.path}"
            )
    if is_long_running:
        raise ValueError(
            f"to be followed under a batch limit, {source.folder.path} needs a rows_per_file within it"
        )

    staging = TopicFolder(
        source.spark,
        checkpoint_dir.child("backlog"),
        min(max_rows or _MAX_ROWS_PER_FILE, _MAX_ROWS_PER_FILE),
    )
    staging.folder.create()

    def stage_batch(messages: DataFrame, batch_id: int) -> None:
        if not staging.has_segment(f"run-{batch_id}"):
            staging.append(f"run-{batch_id}", messages)

    writer = source.stream(topics).writeStream.option(
        "checkpointLocation", checkpoint_dir.child("backlog_progress")
    )
    writer.trigger(availableNow=True).foreachBatch(
        stage_batch
    ).start().awaitTermination()
    return staging.stream(topics, max_rows)
