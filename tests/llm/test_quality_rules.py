"""Test the quality rules: exact metrics, estimated rule accuracies and agreement with labels."""

import numpy as np
from pyspark.sql.functions import lit

from boardflow.llm.quality_rules import (
    ABSTAIN,
    drop_low_quality,
    expectation_maximisation,
    evaluate_quality,
    quality_verdicts,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    generate_prose,
    stored_rows,
    table,
    with_edge_case_rows,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_brute_force_on_edge_case_and_long_texts(spark):
    half_repeated = " ".join(words(15, 1) * 2 + [f"w{i}" for i in range(30)])
    texts = [
        generate_prose(49, 2),
        generate_prose(50, 3),
        half_repeated,
        f"{half_repeated} w0 w1 w2",
        "a a a a",
        generate_prose(300_000, 4),
    ]
    rows = with_edge_case_rows(texts)
    result_df = evaluate_quality(table(spark, rows))
    assert_same_rows(
        result_df.select(*BASE_COLUMNS),
        [(doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows],
    )
    assert result_df.filter(
        "kept AND base_failed OR n_words = 0 AND quality > 0"
    ).isEmpty()


def test_predictions_agree_with_unseen_labels(spark, medium_data):
    predictions = {
        row.doc_id: row for row in quality_verdicts(spark, medium_data).collect()
    }
    for doc_id, text in stored_rows(medium_data, "documents", "doc_id", "text"):
        assert predictions[doc_id][1:7] == brute_force.compute_base_metrics(text)
    labels = stored_rows(medium_data, "labels", "doc_id", "quality")
    is_correct = [
        predictions[doc_id].kept == label
        for doc_id, label in labels
        if not predictions[doc_id].base_failed
    ]
    assert np.mean(is_correct) >= 0.99


def test_em_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.8, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.6)
    )
    model = expectation_maximisation(
        *np.unique(ABSTAIN + votes, axis=0, return_counts=True)
    )
    assert abs(1 / (1 + np.exp(-model.prior_log_odds)) - 0.8) < 0.02
    assert np.abs(model.accuracies - accuracies).max() < 0.02


def test_tolerates_one_failed_rule_but_not_several(spark):
    repeated_lines_text = "\n".join(
        [" ".join(words(80, 1)), "la la", " ".join(words(80, 2)), "la la", "la la"]
    )
    texts = [
        repeated_lines_text,
        " | ".join(words(100, 3)),
        "### ".join(words(100, 4)),
        *(generate_prose(100, seed) for seed in range(30)),
    ]
    predictions = {
        row.doc_id: row
        for row in evaluate_quality(table(spark, enumerate(texts))).collect()
    }
    assert predictions[0].junk_votes == ["repeated_lines"]
    assert {doc_id for doc_id, row in predictions.items() if not row.kept} == {1, 2}
    assert not any(row.base_failed for row in predictions.values())


def test_filter_preserves_conflicting_columns_without_shuffle(spark):
    docs = table(spark, [(1, generate_prose(100, 1)), (2, None)]).withColumns(
        {"Kept": lit("mine"), "document": lit(7)}
    )
    filtered_df = drop_low_quality(docs)
    assert [tuple(row) for row in filtered_df.collect()] == [
        (1, generate_prose(100, 1), "mine", 7)
    ]
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython (") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(table(spark, [])).isEmpty()
        and drop_low_quality(table(spark, [])).isEmpty()
    )
