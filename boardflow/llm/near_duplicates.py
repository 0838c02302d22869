"""Near-duplicate clustering with b-bit MinHash, verified on full shingle sets.

No step enumerates all pairs in a cluster, and no task holds more than two blocks of texts:

1. Sketch the texts and deduplicate identical shingle sets into a single node.
2. Pick the best-connected node in each LSH bucket as its hub. A hub's buckets form its neighbourhood, so every
   candidate pair falls within one, and each text is shuffled once per hub instead of once per band.
3. Partition neighbourhoods into blocks and compare each block's members with each other and with the hub. This
   resolves small neighbourhoods, and large ones of nearly identical texts, in linear time.
4. Compare the unmatched members with all other blocks, unless they have too many unique shingles to match.
5. Merge the per-block results using connected components.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from boardflow.llm.minhash import SKETCH_COLUMNS, MinHash
from boardflow.llm.rows import (
    bytes_or_empty,
    document_key,
    read_corpus_table,
    with_row_results,
)
from boardflow.operators.graph import connected_components
from boardflow.operators.keyed import first_per_key
from boardflow.operators.skew import salted_join, find_duplicate_key_rows
from boardflow.session import (
    materialize,
    materialize_and_count,
    materialize_steps,
    observe_metrics,
)

BLOCK_TEXTS = 256
_BLOCK_BYTES = 4 << 20


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, kept, row_key and keeper_key for each (doc_id, text) row.

    Text is split on ASCII whitespace, with A-Z lowercased. By default, texts match at a Jaccard similarity of at
    least 0.8 on five-word shingles. `component_id` is the smallest id in the connected component, and the document
    with that id is marked `kept`. Null or blank text matches nothing. Null ids sort last, so one is chosen only if
    its component has no other id. Rows that tie on the smallest id are all `kept`; `keeper_key` is the `row_key`
    of one of them. Extra columns are ignored, and empty input returns an empty DataFrame. `block_texts` does not
    affect the result.
    """
    minhash = minhash or MinHash()
    texts = docs.select("doc_id", document_key(), bytes_or_empty("text").alias("text"))

    def build_clusters() -> DataFrame:
        sketches = with_row_results(texts, minhash.sketch, SKETCH_COLUMNS, col("text"))
        block_share = greatest(
            lit(1 / block_texts), least(length("text") / _BLOCK_BYTES, lit(1.0))
        )
        sketches = sketches.withColumns(
            {"node": monotonically_increasing_id(), "block_share": block_share}
        )
        sketches, row_count = materialize_and_count(sketches.drop("text"))

        non_empty = sketches.filter("n_shingles > 0").withColumn(
            "no_id", isnull("doc_id")
        )
        nodes = materialize(
            first_per_key(non_empty, ["set_key"], ["no_id", "doc_id", "row_key"])
        )
        members = _build_neighbourhoods(nodes).join(
            texts.select("row_key", "text").dropDuplicates(["row_key"]), "row_key"
        )
        components = connected_components(
            _build_edges(materialize(members.drop("row_key")), minhash)
        )

        documents = sketches.select(
            "node", "doc_id", "row_key", "n_shingles", "set_key"
        )
        clustered = salted_join(
            documents,
            _select_representatives(nodes, components),
            ["set_key"],
            "left",
            row_count,
        )
        component_id = when(col("n_shingles") > 0, col("keeper.doc_id")).otherwise(
            col("doc_id")
        )
        return clustered.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "row_key",
            coalesce("keeper.row_key", "row_key").alias("keeper_key"),
        )

    return materialize_steps(docs.sparkSession, build_clusters)


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return one sketch row per (hub, node) for nodes that share an LSH bucket.

    Each row includes its neighbourhood's block count (`blocks`) and minimum shingle count (`fewest`).
    """
    entries = find_duplicate_key_rows(
        nodes.select("node", explode("bands").alias("bucket")), "bucket"
    )
    entries, entry_count = materialize_and_count(entries)
    degrees = entries.groupBy("node").agg(F.sum("key_rows").alias("reach"))
    hubs = (
        entries.join(degrees, "node")
        .groupBy("bucket")
        .agg(max_by("node", struct("reach", "node")).alias("hub"))
    )
    members = (
        salted_join(entries, hubs, ["bucket"], row_count=entry_count)
        .select("hub", "node")
        .distinct()
    )

    sketches = nodes.select(
        "node", "row_key", "n_shingles", "block_share", "bands", "signature"
    )
    members, member_count = materialize_and_count(members.join(sketches, "node"))
    stats = members.groupBy("hub").agg(
        expr("ceil(sum(block_share)) AS blocks"), expr("min(n_shingles) AS fewest")
    )
    return salted_join(members, materialize(stats), ["hub"], row_count=member_count)


def _build_edges(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Build (src, dst) edges that have the same connected components as the full similarity graph."""
    is_hub = col("node") == col("hub")
    block_ids = when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_assign_block("blocks"))
    )
    labels = _label_tiles(
        members.withColumns({"tile": explode(block_ids), "label": col("node")}), minhash
    )
    labels, observation = observe_metrics(
        labels, left_over=expr("count_if(blocks > 1 AND label <> hub)")
    )
    labels = materialize(labels)

    if observation.get["left_over"]:
        multi_block = members.filter("blocks > 1")
        block_labels = (
            labels.filter("blocks > 1")
            .select("hub", "node", "label")
            .dropDuplicates(["hub", "node"])
        )
        pairs = _build_block_pairs(
            _filter_link_candidates(multi_block, minhash).join(
                block_labels, ["hub", "node"]
            )
        )
        tiles = multi_block.join(pairs, ["hub", "node"]).withColumn(
            "tile", explode("tiles")
        )
        labels = labels.union(_label_tiles(tiles, minhash, only_changed=True))
    return labels.selectExpr("node AS src", "label AS dst")


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), block_count_col)


def _label_tiles(
    tiles: DataFrame, minhash: MinHash, only_changed: bool = False
) -> DataFrame:
    """Label each tile member with a node from its connected component, preferring the hub."""

    def label_tile(tile: pa.Table) -> pa.Table:
        hub = tile["hub"][0].as_py()
        old_labels = tile["label"].to_numpy()
        labels = minhash.merge_linked(tile)
        if hub in old_labels:
            labels[labels == labels[old_labels == hub][0]] = hub
        labelled = tile.select(["hub", "blocks", "node"]).append_column(
            "label", pa.array(labels)
        )
        return labelled.filter(labels != old_labels) if only_changed else labelled

    udf_input = tiles.select(
        "hub", "tile", "blocks", "node", "label", "bands", "signature", "text"
    )
    return udf_input.groupBy("hub", "tile").applyInArrow(
        label_tile, "hub long, blocks long, node long, label long"
    )


def _filter_link_candidates(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (hub, node, block_share) for members that share enough shingles with their neighbourhood to match.

    Sets of sizes m and n need at least (m + n) t / (1 + t) shared shingles to reach a Jaccard similarity of t. This
    bound is exact, and it prunes the large buckets of unrelated texts caused by shared boilerplate.
    """
    shingle_sets = with_row_results(
        members,
        lambda text: (minhash.shingle_set(text).view("int64"),),
        "shingles array<long>",
        col("text"),
    )
    shingle_counts = (
        shingle_sets.select("hub", "node", explode("shingles").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("owners"))
    )
    unique_counts = (
        shingle_counts.filter("owners = 1")
        .groupBy("hub", "node")
        .agg(count("*").alias("n_private"))
    )
    n_shared = col("n_shingles") - coalesce("n_private", lit(0))
    threshold = float(minhash.threshold)
    size = col("n_shingles")
    min_match_size = greatest("fewest", threshold * size)
    can_match = n_shared >= floor((size + min_match_size) * threshold / (1 + threshold))
    return (
        members.join(unique_counts, ["hub", "node"], "left")
        .filter(can_match)
        .select("hub", "node", "block_share")
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Return (hub, node, label, tiles) with one tile per block pair, skipping pairs already in the hub's cluster."""
    members, member_count = materialize_and_count(members)
    unmatched = col("label") != col("hub")
    block_counts = members.groupBy("hub").agg(
        ceil(F.sum(when(unmatched, col("block_share")).otherwise(0))).alias(
            "loose_blocks"
        ),
        ceil(F.sum(when(~unmatched, col("block_share")).otherwise(0))).alias(
            "hub_blocks"
        ),
    )
    members = salted_join(
        members,
        block_counts.filter("loose_blocks > 0"),
        ["hub"],
        row_count=member_count,
    )
    block = when(unmatched, _assign_block("loose_blocks")).otherwise(
        col("loose_blocks") + _assign_block("hub_blocks")
    )
    other_blocks = sequence(
        lit(0),
        col("loose_blocks") + when(unmatched, col("hub_blocks")).otherwise(0) - 1,
    )
    pairs = transform(
        other_blocks, lambda other: array(least(block, other), greatest(block, other))
    )
    return members.repartition("hub", "node").select(
        "hub", "node", "label", pairs.alias("tiles")
    )


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each `set_key` to its component's representative (`keeper`), the document with the smallest id."""
    candidates = nodes.select(
        "node", "set_key", struct("no_id", "doc_id", "row_key").alias("first")
    )
    candidates = candidates.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    candidates, node_count = materialize_and_count(candidates)
    representatives = candidates.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    return salted_join(
        candidates, representatives, ["component"], row_count=node_count
    ).select("set_key", "keeper")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each cluster found by `find_near_duplicates`.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    keys_to_keep = (
        find_near_duplicates(docs, minhash)
        .filter("row_key = keeper_key")
        .select("row_key")
        .distinct()
    )
    keyed_docs = docs.select(
        document_key(), struct("*").alias("document")
    ).dropDuplicates(["row_key"])
    return keyed_docs.join(keys_to_keep, "row_key").select("document.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(3, 0.85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")
