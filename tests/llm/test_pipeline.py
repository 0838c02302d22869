"""Test that each corpus pipeline stage catches its injected defects and leaves clean documents unchanged."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from boardflow.llm.tokenization import Tokenizer
from boardflow.session import materialize
from tests.llm.corpus import (
    replace_random_words,
    generate_prose,
    table,
    with_edge_case_rows,
    words,
)
from tests.samples import write_dataset

BENCHMARK_ITEM = generate_prose(25, 500)


def documents(spark, rows):
    extra_columns = {
        "lang": lit(None).cast("string"),
        "source": lit("s"),
        "n_chars": length("text").cast("long"),
    }
    return table(spark, rows).withColumns(
        {**extra_columns, "kept": lit("mine"), "row_key": lit(1)}
    )


def write_corpus_dataset(spark, output_dir, rows):
    benchmark_df = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    return write_dataset(
        output_dir, documents=documents(spark, rows), benchmark=benchmark_df
    )


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_prose(200, doc_id) for doc_id in range(20)}
    passage = generate_prose(51, 100)
    dirty_texts = {
        30: " | ".join(words(100, 30)),
        31: "too short",
        32: clean_texts[1],
        33: replace_random_words(clean_texts[2], 2, 33),
        34: f"{generate_prose(100, 34)}({passage}){generate_prose(100, 35)}",
        36: f"{generate_prose(100, 36)}[{passage}]",
        37: f"{generate_prose(100, 37)} {BENCHMARK_ITEM}",
    }
    result = corpus_pipeline.run(
        spark,
        write_corpus_dataset(spark, tmp_path, (clean_texts | dirty_texts).items()),
    ).collect()
    decoded_texts = (
        Tokenizer.load()
        .decode(pa.array([row.token_ids for row in result]))
        .cast(pa.string())
        .to_pylist()
    )
    deduplicated_texts = {
        34: f"{generate_prose(100, 34)}(){generate_prose(100, 35)}",
        36: f"{generate_prose(100, 36)}[]",
    }
    assert (
        dict(zip([row.doc_id for row in result], decoded_texts))
        == clean_texts | deduplicated_texts
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 5),
        ("near_duplicates", 14),
        ("repeated_passages", 10),
        ("decontamination", 16),
        ("tokenization", 16),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, rows_left):
    rows = with_edge_case_rows([generate_prose(50_000, 1)])
    docs = documents(spark, rows)
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](
            spark, docs, write_corpus_dataset(spark, tmp_path, rows)
        )
    )
    assert result_df.count() == rows_left
    if name != "tokenization":
        assert result_df.dtypes == docs.dtypes and result_df.exceptAll(docs).isEmpty()


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_dataset(spark, tmp_path, [])
    ).isEmpty()
