"""Document quality classifier with site-level priors estimated by hierarchical empirical Bayes.

A logistic regression scores the text, and that evidence updates a prior computed from the other documents under
the same path. Path means are shrunk toward the host mean, and host means toward the corpus mean, with stronger
shrinkage for smaller groups. The variance between hosts and between paths is estimated from the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
)

from boardflow.llm.quality_rules import with_metrics
from boardflow.llm.rows import read_corpus_table, text_or_empty
from boardflow.models.training import load_model, save_model
from boardflow.operators.skew import salted_join
from boardflow.session import (
    materialize,
    observe_metrics,
    temporary_tables,
    new_output_path,
)

MAX_TRAINING_ROWS = 20_000

# Ratio features describing text structure, as numerator metric -> denominator metric.
_RATIO_DENOMINATORS = {
    "n_symbols": "word_chars",
    "n_letters": "word_chars",
    "n_capitals": "word_chars",
    "n_doubled_marks": "word_chars",
    "n_letterless_words": "n_words",
    "n_repeat_words": "n_words",
    "n_distinct_words": "n_words",
    "n_top_word": "n_words",
    "n_dup_lines": "n_lines",
}
_WORD_BUCKETS = 1 << 12
# Bounds on the prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 10_000.0
# Clip priors away from 0 and 1 so that a document's own text can always outweigh its site.
_MAX_PRIOR = 0.99


@dataclass(frozen=True)
class TextClassifier:
    """A model that predicts quality from text, along with the positive class rate of its training data."""

    model: PipelineModel | None
    good_share: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> TextClassifier:
        """Train on at most `max_training_rows` documents, sampled deterministically by id hash.

        `labels` has (doc_id, quality), with 1 for good and 0 for bad. Rows containing a null are ignored. Conflicting
        labels are resolved by majority vote, with ties counted as good. If either class is missing, no model is
        fitted and the text contributes no evidence.
        """
        valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        majority_labels = valid_labels.groupBy("doc_id").agg(
            (avg("quality") >= 0.5).cast("double").alias("label")
        )
        sample = majority_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_training_rows
        )
        labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        examples = _with_features(
            labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        examples, observation = observe_metrics(
            examples.filter("n_words > 0"),
            rows=F.count("*"),
            good=count_if(col("label") > 0),
        )
        with temporary_tables():
            examples = materialize(examples.select("features", "label"))
            n_rows = observation.get["rows"]
            n_positive = observation.get["good"]
            return cls(
                _fit_regression(examples) if 0 < n_positive < n_rows else None,
                (n_positive + 1) / (n_rows + 2),
            )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Score each text and return (doc_id, host, path, evidence).

        `evidence` is the log-likelihood ratio of good to bad, or null if the text has no words.
        """
        passthrough_cols = ("doc_id", "host", "path")
        df = _with_features(docs.select("text", *passthrough_cols))
        evidence = lit(0.0)
        if self.model:
            df = self.model.transform(df)
            evidence = vector_to_array("rawPrediction")[1] - math.log(
                self.good_share / (1 - self.good_share)
            )
        return df.select(
            *passthrough_cols, when(col("n_words") > 0, evidence).alias("evidence")
        )


def _fit_regression(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression model.

    The model is saved and reloaded to drop its training summary, which references the session and training data.
    """
    spark = examples.sparkSession
    path = new_output_path(spark, "quality-classifier")
    model = LogisticRegression(regParam=1e-4, standardization=False, maxIter=40).fit(
        examples
    )
    save_model(spark, PipelineModel([model]), path)
    return load_model(spark, path)


def _with_features(docs: DataFrame) -> DataFrame:
    ratios = {
        f"{metric}_share": sqrt(col(metric) / (col(total) + 1))
        for metric, total in _RATIO_DENOMINATORS.items()
    }
    df = with_metrics(docs).withColumns(
        {**ratios, "words": split(lower(text_or_empty("text")), r"\s+")}
    )
    stages = [
        HashingTF(numFeatures=_WORD_BUCKETS, inputCol="words", outputCol="word_counts"),
        Normalizer(inputCol="word_counts", outputCol="word_weights"),
        VectorAssembler(inputCols=[*ratios, "word_weights"], outputCol="features"),
    ]
    return PipelineModel(stages).transform(df)


def parse_url_site(url_col: str) -> tuple[Column, Column]:
    """Extract the host (without `www.`) and first path segment from a URL column. Missing parts are null."""
    host, path = (try_parse_url(col(url_col), lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), nullif(
        regexp_extract(path, "^/([^/]*)", 1), lit("")
    )


def classify_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return doc_id, host, path, text_score, host_prior, path_prior, score and kept for each (doc_id, text) row.

    `text_score` is the probability that a document is good given its text alone; `score` also uses the site prior.
    Null or blank text scores 0 and does not contribute to site priors. A null host falls back to the corpus prior,
    and a null path to the host prior. The threshold is inclusive. Duplicate rows and null ids are treated like any
    other row. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    evidence_df = classifier.weigh(
        docs.select("doc_id", "text", host.alias("host"), path.alias("path"))
    )
    scored = with_site_priors(
        evidence_df.withColumn("text_score", _posterior(lit(classifier.good_share)))
    )
    score = coalesce(_posterior(col("path_prior")), lit(0.0))
    return scored.select(
        "doc_id",
        "host",
        "path",
        coalesce("text_score", lit(0.0)).alias("text_score"),
        "host_prior",
        "path_prior",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def _posterior(prior: Column) -> Column:
    prior = least(greatest(prior, lit(1 - _MAX_PRIOR)), lit(_MAX_PRIOR))
    return prior / (prior + (1 - prior) * exp(-col("evidence")))


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add the posterior means `host_prior` and `path_prior` to (host, path, text_score) rows.

    Both are leave-one-out estimates, so a row's own text is not counted twice. Site totals use map-side aggregation
    and are joined back with skewed keys salted; only a few aggregates are collected to the driver.
    """
    scored = scored.withColumn("row_no", monotonically_increasing_id())
    scored, observation = observe_metrics(
        scored, rows=F.count("*"), mean=coalesce(avg("text_score"), lit(0.5))
    )
    scored = materialize(scored)
    row_count = observation.get["rows"]
    corpus_mean = lit(observation.get["mean"])

    by_path = scored.filter("host IS NOT NULL AND text_score IS NOT NULL").groupBy(
        "host", "path"
    )
    path_stats = materialize(
        by_path.agg(F.count("*").alias("path_n"), F.sum("text_score").alias("path_sum"))
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")
    )
    path_stats = path_stats.filter("path IS NOT NULL")

    def shrink_mean(
        level: str, prior: Column, strength: float, excluded_score: Column
    ) -> Column:
        total = col(f"{level}_sum") - coalesce(excluded_score, lit(0.0))
        count = col(f"{level}_n") - excluded_score.isNotNull().cast("int")
        return coalesce((total + strength * prior) / (count + strength), prior)

    host_strength = _estimate_prior_strength(host_stats, "host", corpus_mean)
    host_mean = shrink_mean("host", corpus_mean, host_strength, lit(None))
    path_strength = _estimate_prior_strength(
        salted_join(path_stats, host_stats, ["host"], row_count=row_count),
        "path",
        host_mean,
    )

    df = salted_join(scored, host_stats, ["host"], "left", row_count)
    df = salted_join(df, path_stats, ["host", "path"], "left", row_count)
    df = df.withColumn(
        "host_prior", shrink_mean("host", corpus_mean, host_strength, col("text_score"))
    )
    df = df.withColumn(
        "path_prior",
        shrink_mean("path", col("host_prior"), path_strength, col("text_score")),
    )
    return df.drop("row_no", "host_n", "host_sum", "path_n", "path_sum")


def _estimate_prior_strength(stats: DataFrame, level: str, prior_mean: Column) -> float:
    """Estimate the strength (document pseudo-count) of the groups' beta prior by the method of moments.

    The sum over a group of n documents with mean m has variance m (1 - m) n (1 + (n - 1) / (strength + 1)).
    """
    count = col(f"{level}_n")
    variance = prior_mean * (1 - prior_mean)
    excess_var = (col(f"{level}_sum") - count * prior_mean) ** 2 / count - variance
    correlation = (
        stats.filter(count > 1)
        .agg(try_divide(F.sum(excess_var), F.sum((count - 1) * variance)))
        .first()[0]
    )
    if not correlation or correlation < 0:
        return _MAX_STRENGTH
    return min(max(1 / correlation - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def quality_scores(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Predict the probability that each document is good, using its source as the host and its language as the path."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = TextClassifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels"), max_training_rows
    )
    return classify_quality(docs, classifier, col("source"), col("lang"))
