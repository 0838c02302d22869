"""Builders for small test inputs. All rows, messages and files built by the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardflow.functions.times import to_epoch_ms
from boardflow.schemas import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    SEARCH,
    TRACKING,
    CapturedTable,
)
from boardflow.sources.dataset import table_path

START = datetime(2025, 3, 10)
START_MS = to_epoch_ms(START)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def texts(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "text string", ([value] for value in values))


def lines(spark: SparkSession, files: Mapping[int, Sequence[str]]) -> DataFrame:
    rows = (
        (file_id, line_no, text)
        for file_id, content in files.items()
        for line_no, text in enumerate(content, 1)
    )
    return create_df(spark, LINE_SCHEMA, rows)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def write_dataset(directory: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(table_path(str(directory), name))
    return str(directory)


def make_event(event_type: str | None, seconds: float, **columns: str | None) -> dict:
    """Build a tracking event timestamped the given number of seconds after START."""
    return {
        "custom_track": event_type,
        "ts": str(START_MS + round(seconds * 1000)),
        "uid": "u",
        "job_id": "1",
        **columns,
    }


def events(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of tracking events, with uuid defaulting to e0, e1, ..."""
    return create_df(
        spark,
        TRACKING.source_schema,
        ({"uuid": f"e{i}", **row} for i, row in enumerate(rows)),
    )


def postings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, SEARCH.source_schema, rows)


def make_message(
    value: str | bytes | None, table: CapturedTable = SEARCH, **columns: object
) -> dict:
    return {
        "topic": table.topic,
        "msg_value": value.encode() if isinstance(value, str) else value,
        **columns,
    }


def change(
    op: str,
    key: str,
    lsn: int,
    table: CapturedTable = SEARCH,
    commit_ms: int | None = None,
    **image: object,
) -> dict:
    """Build a CDC message. The commit time defaults to `lsn` seconds after START."""
    row = {table.key: key, **image}
    source = {
        "lsn": lsn,
        "txId": lsn // 10,
        "ts_ms": commit_ms or START_MS + 1000 * lsn,
    }
    before, after = (row, None) if op == "d" else (None, row)
    return make_message(
        json.dumps(
            {"payload": {"before": before, "after": after, "source": source, "op": op}}
        ),
        table,
    )


def messages(
    spark: SparkSession, rows: Iterable[Mapping], first_offset: int = 0
) -> DataFrame:
    """Create a DataFrame of messages that, by default, arrive one per second in partition 0."""

    def add_metadata(offset: int, row: Mapping) -> dict:
        offset = row.get("msg_offset", offset)
        return {
            "partition_no": 0,
            "msg_offset": offset,
            "msg_time": START + timedelta(seconds=offset),
            **row,
        }

    return create_df(
        spark,
        MESSAGE_SCHEMA,
        (add_metadata(offset, row) for offset, row in enumerate(rows, first_offset)),
    )
