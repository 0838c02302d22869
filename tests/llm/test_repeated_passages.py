"""Test repeated passage removal against a brute-force count of every byte window."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from boardflow.llm.repeated_passages import (
    find_repeats,
    remove_repeats,
    repeated_passage_removal,
    with_kept_bytes,
)
from boardflow.llm.suffixes import ByteWindows, multikey_quicksort
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    replace_random_words,
    generate_prose,
    stored_rows,
    table,
    with_edge_case_rows,
)


def assert_matches_brute_force(spark, rows, window_size, **options):
    result = with_kept_bytes(
        find_repeats(table(spark, rows), window_size, **options)
    ).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.repeats], bytes(row.kept_bytes))
        for row in result
    ]
    assert_same_rows(actual, brute_force.repeats(rows, window_size))


@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 4), min_size=1)
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    assert [rows[i] for i in multikey_quicksort(np.array(rows, np.uint64))] == sorted(
        rows
    )


def test_dataset_matches_brute_force(spark, small_data):
    rows = stored_rows(small_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, spans, kept_bytes), (_, text) in zip(
            brute_force.repeats(rows, 400), rows
        )
    ]
    assert_same_rows(repeated_passage_removal(spark, small_data), expected)


def test_boundary_length_periodic_long_and_edge_case_texts_match_brute_force(spark):
    full_window = generate_prose(100, 1)[:400]
    partial_window = generate_prose(100, 2)[:399]
    long_text = generate_prose(25_000, 3)
    texts = [
        f"<{full_window}>",
        f"[{full_window}]",
        full_window,
        f"<{partial_window}>",
        f"[{partial_window}]",
        "a" * 400,
        "b" * 401,
        "é😀" * 30_000,
    ]
    assert_matches_brute_force(
        spark,
        with_edge_case_rows(
            [*texts, long_text, long_text[65_300:66_000], f"{full_window}{full_window}"]
        ),
        400,
    )


@pytest.mark.parametrize(
    ("size", "alphabet"), [(1, "abcdefgh"), (9, "ab\0"), (14, "ab")]
)
def test_compares_windows_across_bucket_boundaries(spark, size, alphabet):
    rng = random.Random(size)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(60)]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "z"])), size, bucket_suffixes=25
    )


def test_skewed_passages_split_across_buckets_match_brute_force(spark, hot_keys):
    rng = random.Random(1)
    short_passage = generate_prose(45, 1)
    long_passage = generate_prose(120, 2)
    padded_texts = [
        f"{generate_prose(20, rng.randrange(10, 40))}{short_passage}{generate_prose(20, rng.randrange(50, 300))}"
        for _ in range(200)
    ]
    variants = [replace_random_words(long_passage, 2, seed) for seed in range(100)]
    assert_matches_brute_force(
        spark,
        list(enumerate([*padded_texts, *variants, *[generate_prose(80, 3)] * 100])),
        400,
        bucket_suffixes=40,
    )


def test_periodic_text_emits_few_suffixes():
    windows = ByteWindows(400)
    text = b"spam " * 100_000
    (suffixes,) = windows.suffixes(text, windows.leads(text)[0])
    assert len(suffixes) < 20


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_prose(100, 1)
    docs = table(
        spark,
        [
            (1, f"one ä{passage}é two"),
            (2, f"three Ĥ{passage}è four"),
            (3, None),
            (4, passage),
        ],
    )
    docs = docs.select(
        lit("mine").alias("repeats"), "*", lit(7).alias("row_key"), lit(8).alias("a.b")
    )
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.columns == docs.columns
    expected = [(1, "one  two"), (2, "three  four"), (3, None), (4, "")]
    assert_same_rows(cleaned_df, [("mine", *row, 7, 8) for row in expected])


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(table(spark, []).withColumn("row_key", lit(1))).isEmpty()
