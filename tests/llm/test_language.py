"""Test language identification: Viterbi decoding, mixed-language spans, scripts and held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from boardflow.llm.language import (
    document_languages,
    identify_languages,
    fit_language_model,
)
from boardflow.llm.viterbi import find_best_spans
from tests.comparison import assert_same_rows
from tests.llm.corpus import stored_rows, table
from tests.samples import write_dataset

# Synthetic sentences written for these tests.
SENTENCES = {
    "en": "the children were walking through the woods with their brother when they thought of something",
    "de": "die kinder gingen mit ihrem bruder durch den wald und dachten plötzlich über schöne bücher nach",
    "ru": "дети шли через лес со своим братом и вдруг подумали о чём то",
    "zh": "孩子们和哥哥一起穿过树林",
    "hi": "बच्चे अपने भाई के साथ जंगल में चल रहे थे",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(None, "no label"), ("xx", None), ("yy", "123")]
    return fit_language_model(
        table(spark, [*SENTENCES.items(), *unusable_rows], LABELLED_SCHEMA)
    )


def collect_language_predictions(spark, model, texts):
    docs = table(spark, enumerate(texts)).withColumn("score", lit("mine"))
    return identify_languages(docs, model).orderBy("doc_id").collect()


@pytest.mark.parametrize(
    ("states", "steps", "penalty"),
    [(1, 5, 1), (2, 1, 3), (3, 50, 1), (4, 3000, 12), (5, 2048, 40)],
)
def test_best_path_score_matches_naive_viterbi(states, steps, penalty):
    scores = np.random.default_rng(steps).integers(-9, 1, (states, steps))
    path_scores = np.zeros(states, int)
    for step_scores in scores.T:
        path_scores = np.maximum(path_scores, path_scores.max() - penalty) + step_scores
    spans = find_best_spans(scores, penalty)
    assert [start for start, _, _ in spans] + [steps] == [0] + [
        end for _, end, _ in spans
    ]
    assert (
        sum(scores[state, start:end].sum() - penalty for start, end, state in spans)
        + penalty
        == path_scores.max()
    )


def test_segments_mixed_text_but_ignores_single_foreign_word(spark, model):
    langs = ["en", "de", "zh", "hi", "ru", "en"]
    mixed_text = "İ😀 " + ". ".join(SENTENCES[lang] for lang in langs)
    mostly_english = SENTENCES["en"].replace("woods", "wald")
    mixed_pred, english_pred = collect_language_predictions(
        spark, model, [mixed_text, mostly_english]
    )
    segments = [
        (span.lang, mixed_text[span.start : span.end]) for span in mixed_pred.spans
    ]
    assert segments[1:] == [(lang, SENTENCES[lang]) for lang in langs[1:]]
    assert mixed_pred.lang_pred == "en" and 0.3 < mixed_pred.score < 0.6
    assert [tuple(span) for span in english_pred.spans] == [
        (0, len(mostly_english), "en")
    ] and english_pred.score > 0.99


def test_script_restricts_candidate_languages(spark, model):
    unseen_cyrillic, greek = collect_language_predictions(
        spark, model, ["жюэ", "λόγος"]
    )
    assert (unseen_cyrillic.lang_pred, unseen_cyrillic.score) == ("ru", 1.0)
    assert (greek.lang_pred, greek.score) == ("de", pytest.approx(1 / len(SENTENCES)))


def test_handles_non_alphabetic_and_very_long_texts(spark, model):
    long_text = " ".join([SENTENCES["en"]] * 4000 + [SENTENCES["de"]] * 12_000)
    *non_alpha_preds, long_pred = collect_language_predictions(
        spark, model, [None, "", "12 ... 😀 ²", "\u0301", long_text]
    )
    assert [(row.lang_pred, row.score, row.spans) for row in non_alpha_preds] == [
        ("und", 0.0, [])
    ] * 4
    assert long_pred.lang_pred == "de" and [span.lang for span in long_pred.spans] == [
        "en",
        "de",
    ]


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    labels = dict(stored_rows(medium_data, "documents", "doc_id", "lang"))
    rows = document_languages(spark, medium_data).collect()
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_id, train_id = (
        next(n for n in range(99) if zlib.crc32(b"%d" % n) % 4 == fold)
        for fold in (2, 1)
    )
    rows = [
        (held_out_id, "de", SENTENCES["de"]),
        (None, "ru", SENTENCES["ru"]),
        *[(train_id, "en", SENTENCES["en"])] * 2,
    ]
    docs = table(spark, rows, f"doc_id long, {LABELLED_SCHEMA}")
    result_df = document_languages(spark, write_dataset(tmp_path, documents=docs)).drop(
        "score", "n_spans"
    )
    assert_same_rows(
        result_df, [(doc_id, doc_id == held_out_id, "en") for doc_id, _, _ in rows]
    )


def test_empty_model_predicts_undetermined_language(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        collect_language_predictions(spark, model, ["text"])[0].lang_pred == "und"
        and collect_language_predictions(spark, model, []) == []
    )
