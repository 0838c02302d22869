"""Predict click-to-application conversion with logistic regression on features available at click time."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from boardflow.functions.events import is_event_type, timed
from boardflow.functions.times import DAY_MS, to_epoch_ms
from boardflow.models.training import load_model, resolve_model_path, save_model
from boardflow.operators.as_of import join_max_as_of
from boardflow.reports.postings import with_posting
from boardflow.session import materialize_and_count
from boardflow.sources.dataset import read_tables

CLICK_FEATURES = ("publisher_id", "md", "utm_medium")
POSTING_FEATURES = ("major_category",)
FEATURES = (*CLICK_FEATURES, *POSTING_FEATURES)
CONVERSION_WINDOW_MS = DAY_MS
UNTRAINED_PROBABILITY = 0.5


def label_clicks(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Return clicks with their features and a `converted` label: the visitor applied to that job within a day."""
    join_keys = ["uid", "job_id"]
    # Negate the timestamps so that the backward as-of join finds the earliest conversion at or after each click.
    reversed_df = timed(events, *join_keys).withColumn("countdown", -col("event_ms"))
    clicks = reversed_df.filter(is_event_type("click")).select(
        "uuid", *join_keys, "event_ms", "countdown", *CLICK_FEATURES
    )
    conversions = reversed_df.filter(is_event_type("conversion")).withColumn(
        "next_conversion", col("countdown")
    )
    joined = join_max_as_of(
        clicks, conversions, join_keys, "countdown", "next_conversion"
    )
    converted = expr(
        f"coalesce(countdown - next_conversion <= {CONVERSION_WINDOW_MS}, false) AS converted"
    )
    labelled, row_count = materialize_and_count(
        joined.select("uuid", "job_id", "event_ms", converted, *CLICK_FEATURES)
    )
    return with_posting(labelled, postings, *POSTING_FEATURES, row_count=row_count)


def train_conversion_model(clicks: DataFrame, model_path: str) -> None:
    """Train and save a model on labelled clicks. Nothing is saved for empty input.

    Identical examples are aggregated into one weighted row, so the cost per iteration does not grow with click volume.
    """
    train_df, row_count = materialize_and_count(
        clicks.groupBy(
            *FEATURES, col("converted").cast("double").alias("label")
        ).count()
    )
    if not row_count:
        return
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 12
        ),
        LogisticRegression(
            weightCol="count", regParam=1e-3, tol=1e-4, family="binomial"
        ),
    ]
    save_model(clicks.sparkSession, Pipeline(stages=stages).fit(train_df), model_path)


def score_clicks(clicks: DataFrame, model_path: str) -> DataFrame:
    """Add the conversion `probability` predicted by the saved model."""
    model = load_model(clicks.sparkSession, model_path)
    if model is None:
        return clicks.withColumn("probability", lit(UNTRAINED_PROBABILITY))
    return model.transform(clicks).select(
        *clicks.columns, vector_to_array("probability")[1].alias("probability")
    )


def click_conversion_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 24),
    last_day: date = date(2025, 3, 29),
    model_dir: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Score clicks in the date range with a model trained on clicks whose conversion window closed before it."""
    clicks = label_clicks(
        *read_tables(spark, data_dir, "tracking_events", "search_by_jobid")
    )
    event_ms = col("event_ms")
    start_ms = to_epoch_ms(first_day)
    model_path = resolve_model_path(spark, "conversion_model", model_dir, train)
    if train:
        train_conversion_model(
            clicks.filter(event_ms < start_ms - CONVERSION_WINDOW_MS), model_path
        )
    clicks_to_score = clicks.filter(
        (event_ms >= start_ms) & (event_ms < to_epoch_ms(last_day) + DAY_MS)
    )
    return score_clicks(clicks_to_score, model_path).select(
        "uuid", "converted", "probability"
    )
