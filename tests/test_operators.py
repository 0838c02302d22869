"""Test the shared operators against brute-force references, with and without hot keys."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from boardflow.operators.as_of import join_max_as_of
from boardflow.operators.graph import (
    resolve_terminal_nodes,
    connected_components,
    page_rank,
)
from boardflow.operators.keyed import (
    first_per_key,
    top_n_per_key,
    null_safe_semi_join,
    null_safe_anti_join,
)
from boardflow.operators.quantiles import value_at_rank, compute_value_ranks
from boardflow.operators.skew import (
    HotKeys,
    many_to_many_join,
    salted_join,
    find_duplicate_key_rows,
)
from boardflow.operators.timeline import Timeline, running_max, nearest_non_null, total
from tests.comparison import assert_same_rows, collect_column, get_physical_plan
from tests.samples import START, create_df

SCHEMA = "key string, place bigint, value bigint"


def generate_skewed_rows(count=900):
    rng = random.Random(1)
    keys = rng.choices(
        ["hot", None, *map(str, range(30))], [20, 12, *[1] * 30], k=count
    )
    return [
        (key, position, rng.choice([None, rng.randrange(100)]))
        for position, key in enumerate(keys)
    ]


def test_timeline_aggregates_preceding_and_following_rows(spark, both_layouts):
    data = generate_skewed_rows()
    df = create_df(spark, SCHEMA, data)
    value_col = col("value")
    timeline = Timeline.of(df, ["key"], ["place"])
    agg_df = timeline.before(
        df,
        so_far=total(value_col),
        peak=running_max(value_col),
        previous=nearest_non_null(value_col),
    )
    agg_df = timeline.after(agg_df, following=nearest_non_null(value_col))

    def compute_expected_row(key, position):
        key_values = [
            (i, value)
            for row_key, i, value in data
            if row_key == key and value is not None
        ]
        preceding = [value for i, value in key_values if i < position]
        following = next((value for i, value in key_values if i > position), None)
        return (
            position,
            sum(preceding),
            max(preceding, default=None),
            preceding[-1] if preceding else None,
            following,
        )

    result_df = agg_df.select("place", "so_far", "peak", "previous", "following")
    assert_same_rows(
        result_df, [compute_expected_row(key, position) for key, position, _ in data]
    )


def test_timeline_splits_hot_key_with_identical_timestamps(spark, hot_keys):
    timestamp = START + timedelta(microseconds=7)
    data = [
        ("crawler" if i % 3 == 0 else str(i), timestamp, f"{i:05d}")
        for i in range(6000)
    ]
    df = create_df(spark, "key string, time timestamp_ntz, id string", data)
    timeline = Timeline.of(df, ["key"], ["time", "id"])
    agg_df = timeline.before(df, earlier=total(lit(1))).filter("key = 'crawler'")
    results = agg_df.select(timeline.range_column, "id", "earlier").collect()
    assert (
        max(Counter(range_id for range_id, _, _ in results).values()) < len(data) / 12
    )
    assert all(
        preceding_count == int(row_id) // 3 for _, row_id, preceding_count in results
    )


def test_only_keys_exceeding_per_task_row_share_are_hot(spark, hot_keys):
    df = create_df(spark, SCHEMA, generate_skewed_rows())
    detected_keys = HotKeys.find(df, ["key"])
    assert set(collect_column(df.filter(detected_keys.is_hot()), "key")) == {
        "hot",
        None,
    }
    assert not HotKeys.find(df, ["place"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_keys, how):
    left_df = create_df(spark, SCHEMA, generate_skewed_rows())
    right_df = create_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("3", "c"), (None, "d")],
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_as_of_lookup(spark, both_layouts):
    rng = random.Random(2)
    lookups = [(key, i, rng.randrange(40)) for key, i, _ in generate_skewed_rows(300)]
    facts = [(key, rng.randrange(40), i) for key, i, _ in generate_skewed_rows(200)]
    result_df = join_max_as_of(
        create_df(spark, "key string, no bigint, time bigint", lookups),
        create_df(spark, "key string, time bigint, fact bigint", facts),
        ["key"],
        "time",
        "fact",
    )

    def get_max_as_of(key, time):
        return max(
            (
                fact
                for fact_key, ts, fact in facts
                if key is not None and fact_key == key and ts <= time
            ),
            default=None,
        )

    assert_same_rows(
        result_df,
        [(key, i, time, get_max_as_of(key, time)) for key, i, time in lookups],
    )


def test_order_statistics(spark, both_layouts):
    groups = defaultdict(list)
    for key, _, value in generate_skewed_rows():
        groups[key].append(value or 0)
    ranked_df = compute_value_ranks(
        create_df(spark, SCHEMA, generate_skewed_rows()).fillna(0), ["key"], "value"
    )
    result_df = ranked_df.groupBy("key").agg(
        value_at_rank("value", expr("group_size * 3 div 4"))
    )
    assert_same_rows(
        result_df,
        [(key, sorted(values)[len(values) * 3 // 4]) for key, values in groups.items()],
    )


def test_first_and_top_n_per_key_reduce_rows_before_shuffle(spark):
    df = create_df(
        spark, SCHEMA, [("a", 2, 20), ("a", 1, None), (None, 3, 30), (None, 4, 40)]
    )
    first_df = first_per_key(df, ["key"], ["place"], rows_seen=F.count("*"))
    assert_same_rows(first_df, [("a", 1, None, 2), (None, 3, 30, 2)])
    assert "partial_min_by" in get_physical_plan(first_df)
    top_df = top_n_per_key(df, ["key"], [desc("place")], 1)
    assert_same_rows(top_df.select("key", "value"), [("a", 20), (None, 40)])
    assert "row_number(), 1, Partial" in get_physical_plan(top_df)


def test_null_safe_joins_match_null_keys(spark):
    left_df = create_df(spark, "key string", [["a"], [""], [None]])
    right_df = create_df(spark, "key string", [[None], [None]])
    assert collect_column(null_safe_semi_join(left_df, right_df, ["key"]), "key") == [
        None
    ]
    assert collect_column(null_safe_anti_join(left_df, right_df, ["key"]), "key") == [
        "a",
        "",
    ]


def test_connected_components_of_chain_star_and_ring(spark, both_layouts):
    chain = list(range(150))
    star = list(range(1000, 1200))
    ring = [2000, 2001, 2002]
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in star),
        *zip(ring, ring[1:] + ring),
        (7000, 7000),
    ]
    groups = defaultdict(list)
    for node, component in sorted(
        connected_components(
            create_df(spark, "src bigint, dst bigint", edges)
        ).collect()
    ):
        groups[component].append(node)
    assert list(groups.values()) == [chain, star, ring]


def test_chains_resolve_to_terminal_nodes(spark):
    edges = [
        *((node, node + 1, f"v{node}") for node in range(20)),
        (20, None, "end"),
        (50, 99, "cut"),
        (51, 19, "x"),
    ]
    result_df = resolve_terminal_nodes(
        create_df(spark, "node bigint, successor bigint, value string", edges)
    )
    assert_same_rows(
        result_df,
        [
            *((node, "end", 21 - node) for node in range(21)),
            (50, "cut", 1),
            (51, "end", 3),
        ],
    )


def test_page_rank_without_edges_is_uniform(spark):
    edges_df = create_df(spark, "src string, dst string, weight bigint", [])
    assert_same_rows(
        page_rank(create_df(spark, "node string", ["a", "b"]), edges_df, 3, 0.85),
        [("a", 0.5), ("b", 0.5)],
    )


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(400, 300), (3, 40_000), (40_000, 3)]
)
def test_many_to_many_join_distributes_skew_on_either_side(
    spark, left_rows, right_rows
):
    left_df = spark.range(left_rows + 1, numPartitions=1).selectExpr(
        "id > 0 AS key", "id AS left_no"
    )
    right_df = spark.range(right_rows + 1, numPartitions=1).selectExpr(
        "id > 0 AS key", "id AS right_no"
    )
    partition_sizes = collect_column(
        many_to_many_join(left_df, right_df, ["key"])
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert (
        sum(partition_sizes) == left_rows * right_rows + 1
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_duplicate_key_rows_include_key_count(spark, both_layouts):
    df = spark.range(50).selectExpr("greatest(id, 46) AS key", "id")
    assert_same_rows(
        find_duplicate_key_rows(df, "key").select("id", "key_rows"),
        [(i, 47) for i in range(47)],
    )
