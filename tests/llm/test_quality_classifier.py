"""Test the quality classifier's held-out accuracy and its shrinkage toward host and corpus priors."""

import pytest
from pyspark.sql.functions import avg, col, lit

from boardflow.llm.quality_classifier import (
    TextClassifier,
    classify_quality,
    quality_scores,
    parse_url_site,
    with_site_priors,
)
from boardflow.llm.rows import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    generate_prose,
    stored_rows,
    table,
    with_edge_case_rows,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"
SCORES_SCHEMA = "host string, path string, text_score double"


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    docs, labels_df = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    classifier = TextClassifier.fit(
        docs, labels_df.filter("doc_id % 3 <> 0"), max_training_rows=250
    )
    scored_df = classify_quality(docs, classifier, col("source"), col("lang"))
    held_out_df = scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_every_document_gets_valid_probability(spark, small_data):
    scores_df = quality_scores(spark, small_data).filter("score BETWEEN 0 AND 1")
    assert_same_rows(
        scores_df.select("doc_id"), stored_rows(small_data, "documents", "doc_id")
    )


def test_sparse_sites_shrink_toward_parent_prior(spark, both_layouts):
    def make_site_rows(host, path, n_good, n_bad):
        return [(host, path, 1.0)] * n_good + [(host, path, 0.0)] * n_bad

    rows = (
        make_site_rows("good", "news", 95, 5)
        + make_site_rows("good", "spam", 5, 25)
        + make_site_rows("good", "rare", 0, 2)
    )
    rows += make_site_rows("bad", "news", 10, 90) + make_site_rows("rare", "news", 0, 2)
    rows += make_site_rows("single", None, 0, 1) + make_site_rows(None, "x", 1, 1)
    bad_rows = (
        with_site_priors(table(spark, rows, SCORES_SCHEMA))
        .filter("text_score = 0")
        .collect()
    )
    priors = {(row.host, row.path): row for row in bad_rows}
    corpus_prior = 111 / len(rows)
    good_host_prior = priors["good", "news"].host_prior
    assert (
        priors["bad", "news"].host_prior
        < 0.15
        < priors["rare", "news"].host_prior
        < corpus_prior
        < good_host_prior
    )
    assert (
        priors["good", "spam"].path_prior
        < 0.3
        < priors["good", "rare"].path_prior
        < good_host_prior
    )
    assert (
        priors["single", None].path_prior
        == pytest.approx(corpus_prior)
        == priors[None, "x"].path_prior
    )


def test_sites_differing_only_by_sampling_noise_share_corpus_prior(spark):
    rows = [
        (f"host{host}", "p", float(i < 7 + host % 3))
        for host in range(12)
        for i in range(10)
    ]
    assert (
        with_site_priors(table(spark, rows, SCORES_SCHEMA))
        .filter("abs(path_prior - 0.8) > 0.01")
        .isEmpty()
    )


def test_same_text_scores_higher_on_better_site_and_edge_cases_are_scored(spark):
    good_texts = [generate_prose(80, seed) for seed in range(20)]
    bad_texts = [" | ".join(words(80, seed)) for seed in range(20, 40)]
    borderline_text = f"{generate_prose(80, 50)} {' | '.join(words(12, 51))}"
    rows = [
        (doc_id, text, None)
        for doc_id, text in with_edge_case_rows([generate_prose(100_000, 60)])
    ]
    rows += [
        (100 + i, text, "good") for i, text in enumerate([borderline_text, *good_texts])
    ]
    rows += [
        (200 + i, text, "bad") for i, text in enumerate([borderline_text, *bad_texts])
    ]
    docs = table(spark, rows, "doc_id long, text string, features string").withColumn(
        "evidence", lit("mine")
    )
    labels = [
        (base_id + i, int(base_id == 100))
        for base_id in (100, 200)
        for i in range(1, 21)
    ]
    classifier = TextClassifier.fit(
        docs,
        table(
            spark, [*labels, (101, 0), (None, 1), (102, None), (1, 1)], LABELS_SCHEMA
        ),
    )
    result = classify_quality(docs, classifier, col("features"), lit("p")).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows) and scores[100] > scores[200] + 0.2
    assert scores[1] == scores[2] == scores[3] == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_keeps_documents_when_trained_without_both_classes(spark, labels):
    docs = table(spark, [(1, "some text"), (2, "more text")])
    classifier = TextClassifier.fit(docs, table(spark, labels, LABELS_SCHEMA))
    assert (
        classify_quality(docs, classifier, lit("h"), lit("p")).filter("kept").count()
        == 2
    )
    assert classify_quality(table(spark, []), classifier, lit("h"), lit("p")).isEmpty()


def test_parses_host_and_first_path_segment_from_url(spark):
    urls = ["https://WWW.Example.org/en/7?x=1", "http://example.net", "no url", None]
    sites_df = table(spark, zip(urls), "url string").select(*parse_url_site("url"))
    assert_same_rows(
        sites_df,
        [("example.org", "en"), ("example.net", None), (None, None), (None, None)],
    )
