"""Route messages from the multi-topic feed by captured table."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, substring_index, when

from boardflow.capture.publish import ALLOW_LIST
from boardflow.schemas import MESSAGE_ID, MESSAGE_SCHEMA, TOPIC_PREFIX
from boardflow.session import observe_metrics
from boardflow.sinks.store import Store
from boardflow.sinks.tables import Table
from boardflow.sources.dataset import read_table

log = logging.getLogger(__name__)

ROUTED_MESSAGES = Table(
    "routed", f"{MESSAGE_SCHEMA}, table_name string", partition_by=("table_name",)
)


def route_messages(
    messages: DataFrame,
    store: Store,
    prefix: str = TOPIC_PREFIX,
    allow_list: Collection[str] = ALLOW_LIST,
) -> dict[str, int]:
    """Write the raw messages for allow-listed tables, partitioned by table.

    Returns the counts of messages routed, dropped as tombstones, and dropped as foreign (not on the allow list).
    """
    is_allowed = col("topic").isin([f"{prefix}.{name}" for name in allow_list])
    is_routable = is_allowed & isnotnull("msg_value")
    # Foreign messages are only counted, so null out their keys and values to reduce the shuffle size.
    pruned_df = messages.withColumns(
        {name: when(is_allowed, col(name)) for name in ("msg_key", "msg_value")}
    )
    deduped_df, observation = observe_metrics(
        pruned_df.dropDuplicates(list(MESSAGE_ID)),
        routed=count_if(is_routable),
        tombstones=count_if(is_allowed & ~is_routable),
        foreign=count_if(~is_allowed),
    )
    with store.transaction() as tx:
        tx.replace(
            ROUTED_MESSAGES,
            deduped_df.filter(is_routable).withColumn(
                "table_name", substring_index("topic", ".", -1)
            ),
        )
    log.info("routing: %s", observation.get)
    return observation.get


def topic_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route the dataset's messages, and return each routed message's metadata with its key and value sizes."""
    store = Store.named(spark, "routing", output_dir)
    route_messages(read_table(spark, data_dir, "change_messages"), store)
    return store.read(ROUTED_MESSAGES).selectExpr(
        "table_name",
        "partition_no",
        "msg_offset",
        "msg_time",
        "length(msg_key) AS key_bytes",
        "length(msg_value) AS value_bytes",
    )
