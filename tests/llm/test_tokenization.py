"""Tests for byte-level BPE, using tiktoken as a reference and checking round trips."""

import base64
import hashlib
import os
import random
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from boardflow.llm.merges import BpeMerger
from boardflow.llm.tokenization import (
    RANK_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    decode_tokens,
    encode_texts,
    encode_with_digests,
    token_round_trip,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import generate_prose, stored_rows, table, with_edge_case_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@given(
    texts=st.lists(st.text() | st.text(" \n\x1c\x85 'stlva1é"), min_size=1, max_size=60)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, expected_ids, texts
):
    ids = tokenizer.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_assigned_code_points_match_tiktoken(tokenizer, expected_ids):
    # Whether a newer code point counts as a letter depends on each library's Unicode version.
    code_points = [
        code
        for code in range(0x34000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    texts = [f"{chr(code)}'s  {chr(code)}" for code in code_points]
    actual = tokenizer.encode(pa.array(texts, pa.binary())).to_pylist()
    assert [
        hex(code)
        for code, text, ids in zip(code_points, texts, actual)
        if ids != expected_ids(text)
    ] == []


@pytest.mark.parametrize("copies", [1, 40])
def test_merges_lowest_rank_first_and_leftmost_on_ties(copies):
    merger = BpeMerger({**BYTE_RANKS, b"bc": 256, b"aa": 257, b"ab": 258, b"abc": 259})
    merged = merger.merge(pa.array([b"aaa", b"abc", b"aaabc", b"x", b"a\0\0"] * copies))
    assert (
        merged.to_pylist() == [[257, 97], [259], [257, 259], [120], [97, 0, 0]] * copies
    )


def test_dataset_encoding_matches_tiktoken_without_shuffle(
    spark, medium_data, expected_ids
):
    expected = []
    for doc_id, text in stored_rows(medium_data, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = token_round_trip(spark, medium_data)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_tokenizes_edge_case_rows_and_long_pieces(spark, tokenizer, expected_ids):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    rows = with_edge_case_rows(
        [
            "a" * 50_000,
            long_word,
            " " * 3000,
            "<|endoftext|>",
            generate_prose(100_000, 1),
        ]
    )
    df = table(spark, rows).withColumns({"token_ids": lit("mine"), "decoded": lit(1)})
    result_df = decode_tokens(encode_texts(df, tokenizer), tokenizer).select(
        "doc_id", "token_ids", "decoded"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, expected_ids(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert (
        encode_with_digests(df, tokenizer)
        .filter("NOT decoded_sha256 <=> sha2(coalesce(text, ''), 256)")
        .isEmpty()
    )
    assert encode_texts(table(spark, []), tokenizer).isEmpty()


def test_unknown_ids_decode_to_null(spark, tokenizer):
    df = table(
        spark,
        enumerate([None, [64, 10**6], [-1], [None], [], [64]], 1),
        "n int, token_ids array<int>",
    )
    expected = [(1, None), (2, None), (3, None), (4, None), (5, b""), (6, b"a")]
    assert_same_rows(decode_tokens(df, tokenizer).select("n", "decoded"), expected)
