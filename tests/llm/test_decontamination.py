"""Test benchmark decontamination against a brute-force search."""

import hashlib
import pickle
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from xxhash import xxh32_intdigest

from boardflow.llm.decontamination import (
    BLOCK_BYTES,
    BenchmarkIndex,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from boardflow.llm.wu_manber import WuManber
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    generate_prose,
    stored_rows,
    table,
    with_edge_case_rows,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
LETTERS = st.sampled_from([b"a", b"b", b"c"])


@pytest.mark.parametrize(
    "hash_of",
    [xxh32_intdigest, lambda text: text.count(b"a")],
    ids=["real", "colliding"],
)
@given(size=st.integers(1, 7), noise=st.lists(LETTERS), data=st.data())
def test_wu_manber_is_exact_despite_shifts_and_hash_collisions(
    hash_of, size, noise, data
):
    items = data.draw(st.lists(st.lists(LETTERS, min_size=size).map(tuple), min_size=1))
    text = (*noise, *min(items), *noise, *max(items))
    patterns = [set(brute_force.runs(item, size)) for item in items]
    indexed_ngrams = enumerate(brute_force.runs(text, size))
    expected = [
        (start, i)
        for start, ngram in indexed_ngrams
        for i in range(len(items))
        if ngram in patterns[i]
    ]
    with mock.patch("boardflow.llm.wu_manber.xxh32_intdigest", hash_of):
        assert (
            list(WuManber([b" ".join(item) for item in items], size).search(text))
            == expected
        )


def test_pattern_does_not_match_prefix_of_its_last_word():
    with mock.patch("boardflow.llm.wu_manber.xxh32_intdigest", lambda text: 0):
        assert list(
            WuManber([b"one twofold"], 2).search([b"one", b"two", b"one", b"twofold"])
        ) == [(2, 0)]


def test_serialized_index_size_is_small_multiple_of_text_size():
    items = [(str(seed), generate_prose(200, seed).encode()) for seed in range(500)]
    assert len(pickle.dumps(BenchmarkIndex(items, 10))) < 7 * sum(
        len(text) for _, text in items
    )


def test_repetitive_item_yields_single_match_in_repetitive_text():
    index = BenchmarkIndex([("1", b"no " * 20_000)], 10)
    assert index.match(b"No, " * 50_000) == (50_000, [(0, 50_000, "1")])


def test_dataset_matches_brute_force_without_shuffle(spark, medium_data):
    rows = stored_rows(medium_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force.compute_contamination(
            rows, stored_rows(medium_data, "benchmark", "item_id", "text")
        )
    ]
    result_df = benchmark_contamination(spark, medium_data)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 150])
def test_edge_cases_match_brute_force_for_any_block_size(spark, block_bytes):
    item_words = words(30, 1)
    null_id_text = generate_prose(12, 2)
    item_text = " ".join(item_words)
    items = [
        (2, item_text),
        (2, item_text),
        (10, " ".join(item_words[5:20])),
        (2, "ONE, two"),
        (None, null_id_text),
        (4, None),
        (5, "?!"),
    ]
    items.append((6, "äö İstanbul"))
    texts = [
        "_".join(item_words[:10]).upper(),
        " ".join(item_words[:9]),
        f"{item_text} {item_text}",
        null_id_text,
    ]
    texts.append(f"{generate_prose(200_000, 3)} {item_text}")
    rows = with_edge_case_rows(texts) + [(2, texts[2])]
    result_df = find_contamination(
        table(spark, rows),
        table(spark, items, "item_id long, text string"),
        10,
        block_bytes,
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force.compute_contamination(rows, items),
    )


def test_filter_preserves_conflicting_columns_and_handles_empty_tables(spark):
    docs = table(spark, [(1, "A b c."), (2, "a c"), (3, None)]).withColumn(
        "matches", lit("mine")
    )
    benchmark_df = table(spark, [(1, "b c")], "item_id long, text string")
    assert_same_rows(
        drop_contaminated(docs, benchmark_df), [(2, "a c", "mine"), (3, None, "mine")]
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 3
    assert find_contamination(docs.limit(0), benchmark_df).isEmpty()
