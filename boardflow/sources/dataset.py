"""A dataset is a folder with one Parquet file or folder per table, named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardflow.schemas import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSET_SCHEMA,
    RECORD_SCHEMA,
    SEARCH,
    TRACKING,
)

TABLE_SCHEMAS = {
    "tracking_raw_lines": LINE_SCHEMA,
    "tracking_pipe_lines": LINE_SCHEMA,
    "search_csv_records": RECORD_SCHEMA,
    "load_offsets": OFFSET_SCHEMA,
    "search_by_jobid": SEARCH.source_schema,
    "search_by_jobid_prior": SEARCH.source_schema,
    "tracking_events": TRACKING.source_schema,
    "change_messages": MESSAGE_SCHEMA,
    "search_sink": SEARCH.sink_schema,
    "tracking_sink": TRACKING.sink_schema,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
