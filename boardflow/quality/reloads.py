"""Deduplicate events that a crashed loader reinserted with new keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, isnull, sha2, to_json, unhex
from pyspark.sql.types import StructType

from boardflow.operators.keyed import first_per_key
from boardflow.operators.skew import salted_join
from boardflow.schemas import EVENT_COLUMNS, TRACKING
from boardflow.session import materialize, materialize_and_count
from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.sources.dataset import read_table

DEDUPLICATED_EVENTS = Table(
    TRACKING.name, StructType(list(TRACKING.source_schema)).add("copies", "long")
)
REMOVED_DUPLICATES = Table("removed_copies", "uuid string, kept_uuid string")


def deduplicate_reloaded_events(events: DataFrame, store: Store) -> int:
    """Store each event's earliest record, map its duplicates to the retained uuid, and return the number removed.

    Duplicates match on all event columns. They are grouped by a SHA-256 digest of those columns, so that
    only digests and keys are shuffled to find them, not the wide rows.
    """
    events = events.select(*TRACKING.source_schema.names)
    digest = unhex(sha2(to_json(array(*EVENT_COLUMNS)), 256))
    with store.transaction() as tx:
        digests, row_count = materialize_and_count(
            events.select(
                digest.alias("digest"),
                isnull("updated_at").alias("unstamped"),
                "updated_at",
                "uuid",
            )
        )
        earliest = first_per_key(
            digests, ["digest"], ["unstamped", "updated_at", "uuid"], copies=count("*")
        )
        duplicate_groups = earliest.filter("copies > 1").selectExpr(
            "digest", "uuid AS kept_uuid", "copies"
        )
        uuid_mapping = salted_join(
            digests.select("digest", "uuid"),
            duplicate_groups,
            ["digest"],
            row_count=row_count,
        )
        uuid_mapping = materialize(uuid_mapping.drop("digest"))
        deduplicated = events.join(uuid_mapping, "uuid", "left").filter(
            "kept_uuid IS NULL OR kept_uuid = uuid"
        )
        tx.replace(DEDUPLICATED_EVENTS, deduplicated.fillna(1, "copies"))
        return tx.replace(REMOVED_DUPLICATES, uuid_mapping.filter("kept_uuid <> uuid"))


def tracking_reload_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the tracking events and return each retained event with its number of occurrences."""
    store = Store.named(spark, "deduplicated_events", output_dir)
    deduplicate_reloaded_events(read_table(spark, data_dir, TRACKING.name), store)
    return store.read(DEDUPLICATED_EVENTS).select(
        "uuid", "updated_at", "job_id", "custom_track", "ts", "copies"
    )
