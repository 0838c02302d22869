"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from boardflow.llm.minhash import MinHash
from boardflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    replace_random_words,
    generate_prose,
    stored_rows,
    table,
    with_edge_case_rows,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_dataset_matches_brute_force(spark, small_data):
    rows = stored_rows(small_data, "documents", "doc_id", "text")
    assert_same_rows(
        near_duplicate_groups(spark, small_data),
        brute_force.near_duplicates(rows, 3, "0.85"),
    )


def test_thresholds_transitive_chains_and_edge_cases_match_brute_force(spark):
    at_threshold = [make_numbered_words(0, 102), make_numbered_words(0, 87)]
    below_threshold = [make_numbered_words(200, 302), make_numbered_words(200, 286)]
    chain = [make_numbered_words(start, start + 100) for start in range(1000, 1100, 5)]
    long_text = generate_prose(60_000, 1)
    rows = with_edge_case_rows(
        [
            *at_threshold,
            *below_threshold,
            *chain,
            long_text,
            replace_random_words(long_text, 40, 1),
            long_text.upper(),
        ]
    )
    rows.append((None, chain[3]))
    expected = brute_force.near_duplicates(rows, 3, "0.85")
    assert [row[2] for row in expected[:4]] == [0, 0, 2, 3]
    assert_same_rows(
        find_near_duplicates(table(spark, rows), MinHash(3, 0.85)).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_splitting_large_groups_into_blocks_preserves_components(spark, hot_keys):
    original = generate_prose(150, 1)
    passage = generate_prose(100, 2)
    variants = [
        replace_random_words(original, 1 + seed % 7, seed) for seed in range(150)
    ]
    outlier_variants = [
        replace_random_words(text, 1, 1000 + seed)
        for seed, text in enumerate(variants[6::7])
    ]
    unrelated = [
        f"{passage} {generate_prose(8 + seed % 30, 100 + seed)}" for seed in range(80)
    ]
    rows = list(
        enumerate([*variants, *outlier_variants, *unrelated, *[variants[9]] * 120])
    )
    result_df = find_near_duplicates(
        table(spark, rows), MinHash(3, 0.85), block_texts=8
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS), brute_force.near_duplicates(rows, 3, "0.85")
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 200, 360])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shared):
    minhash, estimates = MinHash(1, 0.8, bits), []
    for base in range(0, 40_000, 1000):
        left, right = (
            minhash.sketch(make_numbered_words(start, start + 400).encode())[3]
            for start in (base, base + 400 - shared)
        )
        estimates.append(minhash.estimate(left, right[None, :])[0])
    assert np.mean(estimates) == pytest.approx(shared / (800 - shared), abs=0.025)


def test_keeps_one_row_per_group_and_preserves_input_columns(spark):
    text = generate_prose(200, 1)
    rows = [
        (3, text),
        (3, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (9, replace_random_words(text, 2, 2)),
        (5, None),
        (6, None),
    ]
    docs = table(spark, rows).withColumns({"row_key": lit("mine"), "kept": lit(False)})
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.drop("text"), [(doc_id, "mine", False) for doc_id in (3, 5, 6)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()
