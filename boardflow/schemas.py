"""Schemas for the source tables, their sink tables and topic messages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TOPIC_PREFIX = "cdc"
SOURCE_NAMESPACE = "public"

# String columns of the postings table, in table order. The "pay_currentcy" typo matches the source database.
POSTING_COLUMNS = (
    "job_id",
    "benefits",
    "bid",
    "campaign_budget",
    "campaign_id",
    "city_name",
    "company_logo",
    "company_name",
    "description",
    "feed_id",
    "lat",
    "lon",
    "major_category",
    "minor_category",
    "pay_currentcy",
    "pay_from",
    "pay_option",
    "pay_to",
    "pay_type",
    "postal_code",
    "requirements",
    "state",
    "status",
    "title",
    "work_schedule",
)

# Columns in a tracking export, in table order. The loader adds uuid and updated_at.
EVENT_COLUMNS = (
    "create_time",
    "bid",
    "bn",
    "campaign_id",
    "cd",
    "custom_track",
    "de",
    "dl",
    "dt",
    "ed",
    "ev",
    "group_id",
    "id",
    "job_id",
    "md",
    "publisher_id",
    "rl",
    "sr",
    "ts",
    "tz",
    "ua",
    "uid",
    "utm_campaign",
    "utm_content",
    "utm_medium",
    "utm_source",
    "utm_term",
    "v",
    "vp",
)

# String columns containing decimal values, which some producers send as JSON numbers.
DECIMAL_COLUMNS = ("bid", "campaign_budget", "lat", "lon", "pay_from", "pay_to")

MESSAGE_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, msg_time timestamp_ntz, "
    "msg_key binary, msg_value binary"
)
MESSAGE_ID = ("topic", "partition_no", "msg_offset")
MESSAGE_COLUMNS = (*MESSAGE_ID, "msg_time", "msg_key", "msg_value")
ARRIVAL_ORDER = ("msg_time", "partition_no", "msg_offset")

LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
RECORD_SCHEMA = "file_id bigint, record_no bigint, record_text string"
OFFSET_SCHEMA = "file_id bigint, offset_text string"


def string_fields(names: Iterable[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


@dataclass(frozen=True, eq=False)
class CapturedTable:
    """A CDC source table, replicated through a topic to a sink table with a subset of its columns.

    `sink_limits` maps each string column in the sink to its maximum length in characters. The other
    sink columns are 32-bit floats.
    """

    name: str
    key: str
    source_schema: StructType
    sink_name: str
    sink_columns: tuple[str, ...]
    sink_limits: Mapping[str, int]

    @property
    def qualified_name(self) -> str:
        return f"{SOURCE_NAMESPACE}.{self.name}"

    @property
    def topic(self) -> str:
        return f"{TOPIC_PREFIX}.{self.qualified_name}"

    @property
    def float_columns(self) -> tuple[str, ...]:
        return tuple(name for name in self.sink_columns if name not in self.sink_limits)

    @property
    def sink_schema(self) -> StructType:
        fields = [
            StructField(name, StringType() if name in self.sink_limits else FloatType())
            for name in self.sink_columns
        ]
        return StructType([*fields, StructField("updated_at", TimestampNTZType())])


SEARCH = CapturedTable(
    name="search_by_jobid",
    key="job_id",
    source_schema=StructType(
        [*string_fields(POSTING_COLUMNS), StructField("updated_at", TimestampNTZType())]
    ),
    sink_name="search_sink",
    sink_columns=(
        "job_id",
        "company_name",
        "title",
        "city_name",
        "state",
        "major_category",
        "minor_category",
        "pay_from",
        "pay_to",
        "pay_type",
        "work_schedule",
    ),
    sink_limits={
        "job_id": 50,
        "company_name": 255,
        "title": 255,
        "city_name": 255,
        "state": 255,
        "major_category": 255,
        "minor_category": 255,
        "pay_type": 50,
        "work_schedule": 50,
    },
)

_TRACKING_SINK_COLUMNS = (
    "uuid",
    "create_time",
    "job_id",
    "custom_track",
    "bid",
    "campaign_id",
    "group_id",
    "publisher_id",
    "ev",
    "ts",
)
TRACKING = CapturedTable(
    name="tracking_events",
    key="uuid",
    source_schema=StructType(string_fields(("uuid", *EVENT_COLUMNS, "updated_at"))),
    sink_name="tracking_sink",
    sink_columns=_TRACKING_SINK_COLUMNS,
    sink_limits=dict.fromkeys(_TRACKING_SINK_COLUMNS, 50),
)

CAPTURED_TABLES = (SEARCH, TRACKING)
