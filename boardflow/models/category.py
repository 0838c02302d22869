"""Predict a posting's minor category from its text with a bag-of-words naive Bayes classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, transform

from boardflow.models.training import (
    data_split,
    load_model,
    resolve_model_path,
    save_model,
    words,
)
from boardflow.session import materialize_and_count
from boardflow.sources.dataset import read_table

# Feature hashing keeps every word regardless of vocabulary size.
NUM_HASH_FEATURES = 1 << 15
SMOOTHING = 0.01


def _tokens() -> Column:
    """Tokenize a posting, keeping title and body tokens distinct. A constant token lets empty text be scored."""
    title_tokens = transform(words("title"), lambda word: concat(lit("title:"), word))
    return concat(
        array(lit("posting:")), title_tokens, words("description", "requirements")
    ).alias("tokens")


def train_category_model(labelled_postings: DataFrame, model_path: str) -> None:
    """Train and save a model on postings labelled with a minor_category. Nothing is saved for empty input."""
    train_df, row_count = materialize_and_count(
        labelled_postings.select("minor_category", _tokens())
    )
    if not row_count:
        return
    stages = [
        StringIndexer(inputCol="minor_category", outputCol="label"),
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    indexer, *scoring_stages = Pipeline(stages=stages).fit(train_df).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    save_model(
        labelled_postings.sparkSession,
        PipelineModel([*scoring_stages, label_converter]),
        model_path,
    )


def predict_categories(postings: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_category` using the saved model, or null if no model exists."""
    model = load_model(postings.sparkSession, model_path)
    if model is None:
        return postings.withColumn("predicted_category", lit(None).cast("string"))
    return model.transform(postings.select("*", _tokens())).select(
        *postings.columns, "predicted_category"
    )


def posting_category_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, train: bool = True
) -> DataFrame:
    """Train on 80% of the labelled postings and predict a category for every posting."""
    postings = read_table(spark, data_dir, "search_by_jobid")
    postings = postings.withColumn("data_split", data_split(col("minor_category")))
    model_path = resolve_model_path(spark, "category_model", model_dir, train)
    if train:
        train_category_model(postings.filter("data_split = 'train'"), model_path)
    predictions = predict_categories(postings, model_path)
    return predictions.select(
        "job_id", "data_split", "minor_category", "predicted_category"
    )
