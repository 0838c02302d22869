"""Graph analytics: visitor identity resolution and PageRank of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct, when

from boardflow.functions.events import is_event_type, timed
from boardflow.functions.json import is_string, get_member
from boardflow.operators.graph import connected_components, page_rank
from boardflow.operators.parsing import with_json_document
from boardflow.operators.sessions import SESSION_GAP_MS
from boardflow.operators.skew import salted_join
from boardflow.operators.timeline import nearest_non_null, build_timeline
from boardflow.session import materialize_and_count
from boardflow.sources.dataset import read_table


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group uids connected by shared accounts, and return each uid with its group's smallest uid and size."""
    details = with_json_document(events.filter("uid IS NOT NULL"), "details", col("ed"))
    account = get_member(col("details"), "$.account")
    account_name = when(is_string(account), nullif(account.cast("string"), lit("")))
    links, link_count = materialize_and_count(
        details.select("uid", account_name.alias("account")).distinct()
    )

    # Link each account's uids to its smallest uid (a star graph) to avoid generating all pairs.
    signed_in = links.filter("account IS NOT NULL")
    owners = signed_in.groupBy("account").agg(F.min("uid").alias("owner"))
    edges = salted_join(
        signed_in, owners, ["account"], row_count=link_count
    ).selectExpr("uid AS src", "owner AS dst")
    components = connected_components(edges).toDF("uid", "component")

    account_counts = links.selectExpr("uid", "0 AS accounts").union(
        owners.selectExpr("owner", "1")
    )
    visitors = (
        account_counts.groupBy("uid")
        .agg(F.sum("accounts").alias("accounts"))
        .join(components, "uid", "left")
    )
    members, member_count = materialize_and_count(
        visitors.withColumn("component", coalesce("component", "uid"))
    )
    groups = members.groupBy("component").agg(
        F.min("uid").alias("identity_uid"),
        count("*").alias("uid_count"),
        F.sum("accounts").alias("account_count"),
    )
    return salted_join(members, groups, ["component"], row_count=member_count).drop(
        "component", "accounts"
    )


def compute_navigation_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for viewed postings, using transitions between consecutive views in a session as edges."""
    views = timed(events.filter(is_event_type("view")), "uid", "job_id").select(
        "uid", "event_ms", "uuid", "job_id"
    )
    views, timeline = build_timeline(views, ["uid"], ["event_ms", "uuid"])
    with_previous = timeline.before(
        views, previous=nearest_non_null(struct("event_ms", "job_id"))
    )
    transitions = with_previous.filter(
        f"job_id <> previous.job_id AND event_ms - previous.event_ms < {SESSION_GAP_MS}"
    )
    edges = transitions.groupBy(
        col("previous.job_id").alias("src"), col("job_id").alias("dst")
    )
    nodes = views.selectExpr("job_id AS node").distinct()
    return page_rank(
        nodes, edges.agg(count("*").alias("weight")), iterations, damping
    ).toDF("job_id", "score")


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor cookies that share accounts, so that each person is counted once across devices."""
    return resolve_identities(read_table(spark, data_dir, "tracking_events"))


def job_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank postings by PageRank over the visitor navigation graph."""
    return compute_navigation_rank(read_table(spark, data_dir, "tracking_events"))
