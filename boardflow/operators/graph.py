"""Iterative graph algorithms. Each iteration is materialized to shared storage to truncate its lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from boardflow.operators.skew import HotKeys, salted_join
from boardflow.session import materialize, materialize_and_count, observe_metrics

EDGES_PER_TASK = 250_000
_ITERATIONS_PER_DRAW = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another node by an edge (src, dst).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is replaced by the member of its
    neighbourhood with the smallest hash. That removes a constant fraction of the nodes regardless of the graph's
    shape, so even a long chain takes a logarithmic number of progressively smaller iterations. The hash seed is
    reused for a few iterations, so a hub that has merged with its lowest-hash neighbour absorbs all the others.
    """
    levels = []
    edges, edge_count = materialize_and_count(_to_undirected(edges))
    while edge_count:
        neighbours = edges.select(
            explode(array("src", "dst")).alias("node"),
            explode(array("src", "dst")).alias("other"),
        )
        priority = struct(
            xxhash64(lit(len(levels) // _ITERATIONS_PER_DRAW), "other"), "other"
        )
        parents = materialize(
            neighbours.groupBy("node").agg(min_by("other", priority).alias("component"))
        )
        levels.append((parents, 2 * edge_count))
        remapped = edges
        for endpoint in ("src", "dst"):
            remapped = HotKeys.find(edges, [endpoint], edge_count).join(
                remapped, parents.toDF(endpoint, f"new_{endpoint}")
            )
        contracted = _to_undirected(
            remapped.selectExpr("new_src AS src", "new_dst AS dst")
        )
        edges, edge_count = materialize_and_count(contracted)

    components = edges.toDF("node", "component").limit(0)
    for parents, node_count in reversed(levels):
        later_merges = components.toDF("component", "merged_into")
        components = salted_join(
            parents, later_merges, ["component"], "left", node_count
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return components


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def resolve_terminal_nodes(links: DataFrame) -> DataFrame:
    """Follow acyclic (node, successor, value) links until the successor is null or does not exist.

    Returns (node, value, hops): the terminal node's value and the number of nodes on the path. Pointer jumping
    doubles the distance covered in each iteration; resolved nodes are then used only as join targets.
    """
    is_unresolved = col("successor").isNotNull()
    resolved = []
    paths = links.select(
        "node", "successor", "value", lit(1).cast("bigint").alias("hops")
    )
    while True:
        paths, metrics = observe_metrics(paths, unfinished=count_if(is_unresolved))
        paths = materialize(paths)
        targets = reduce(DataFrame.union, resolved, paths).select(
            col("node").alias("successor"),
            struct("successor", "value", "hops").alias("target"),
        )
        resolved.append(paths.filter(~is_unresolved))
        if not metrics.get["unfinished"]:
            return reduce(DataFrame.union, resolved).drop("successor")
        paths = salted_join(
            paths.filter(is_unresolved),
            targets,
            ["successor"],
            "left",
            metrics.get["unfinished"],
        )
        paths = paths.selectExpr(
            "node",
            "target.successor",
            "IF(target IS NULL, value, target.value) AS value",
            "hops + coalesce(target.hops, 0) AS hops",
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank (node, score) from distinct nodes and edges (src, dst, weight).

    Scores start uniform, and a dangling node distributes its score to all nodes. Scores sum to 1, so the mass
    not propagated along edges is a uniform base score: a scalar derived from a metric observed during the write.
    """
    nodes, node_count = materialize_and_count(nodes)
    edges, edge_count = materialize_and_count(edges)
    hot_keys = HotKeys.find(edges, ["src"], edge_count)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = hot_keys.salted(
        hot_keys.join(edges, out_weights).selectExpr(
            "src", "dst", "weight / outgoing AS share"
        )
    )
    num_partitions = max(
        edge_count // EDGES_PER_TASK, edges.sparkSession.sparkContext.defaultParallelism
    )
    # Partition by join key and cache to shuffle only once. Lost blocks are recomputed from the materialized edges.
    transitions = transitions.repartition(
        num_partitions, *hot_keys.salted_keys
    ).persist()

    base_score = 1 / max(node_count, 1)
    contributions = edges.select("src", lit(0.0).alias("received")).limit(0)
    try:
        for _ in range(iterations if edge_count else 0):
            by_dst = transitions.join(
                hot_keys.copied(contributions), hot_keys.salted_keys, "left"
            ).groupBy(col("dst").alias("src"))
            damped_sum = expr(
                f"sum((coalesce(received, 0) + {base_score!r}D) * share) * {damping}D AS received"
            )
            contributions, metrics = observe_metrics(
                by_dst.agg(damped_sum), total=F.sum("received")
            )
            contributions = materialize(contributions)
            base_score = (1 - metrics.get["total"]) / node_count
    finally:
        transitions.unpersist()

    score = coalesce("received", lit(0.0)) + base_score
    return nodes.join(contributions.toDF("node", "received"), "node", "left").select(
        "node", score.alias("score")
    )
