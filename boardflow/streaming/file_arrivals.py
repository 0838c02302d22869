"""Watch a landing folder and ingest tracking exports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from boardflow.files import Folder
from boardflow.functions.events import count_event_type, event_ms
from boardflow.ingest.source_table import SourceTable
from boardflow.ingest.tracking_load import load_tracking_lines
from boardflow.session import temporary_tables
from boardflow.sources.exports import Exports
from boardflow.streaming.job import start_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_landing_folder(
    landing_dir: str,
    target: SourceTable,
    checkpoint: str,
    max_files: int = 10_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads each export exactly once. Files must appear atomically, e.g. through a rename.

    The stream only discovers file paths, at most `max_files` per batch. The batch loader reads the files
    and commits its progress together with their rows, so a replayed batch skips files that are already loaded.
    """
    spark = target.store.spark

    def load_batch(files: DataFrame, _: int) -> None:
        exports = Exports(spark, (), Folder(spark, landing_dir).depth()).only(files)
        if exports.paths:
            with temporary_tables():
                load_tracking_lines(exports.listing(), exports.lines(), target)

    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    new_files = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    ).load(landing_dir)
    return start_stream(new_files.select("path"), load_batch, checkpoint, interval)


def summarize_loaded_files(target: SourceTable) -> DataFrame:
    """Count each loaded file's total rows, rows with a job ID, clicks, and rows with an event time."""
    return (
        target.rows("file_id")
        .groupBy("file_id")
        .agg(
            count("*").alias("rows_loaded"),
            count("job_id").alias("rows_with_job"),
            count_event_type("click").alias("click_count"),
            count(event_ms()).alias("timed_rows"),
        )
    )
