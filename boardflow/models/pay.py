"""Estimate a posting's starting pay.

The baseline for each currency and pay period is its median pay, regardless of sample size. Category, location and
seniority scale that baseline, so a linear model is fitted to the log ratio of pay to baseline. Stated pay contains
extreme outliers, such as 0.5 or 1000 in any currency, which the Huber loss downweights.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    min_by,
    nanvl,
    percentile_approx,
    posexplode,
    struct,
    to_json,
    when,
)

from boardflow.functions.numbers import parse_amount
from boardflow.models.training import (
    data_split,
    load_model,
    load_model_table,
    resolve_model_path,
    save_model,
    words,
)
from boardflow.operators.skew import salted_join
from boardflow.session import materialize, materialize_and_count
from boardflow.sources.dataset import read_table

PAY_UNIT_COLUMNS = ("pay_currentcy", "pay_type")
CATEGORICAL_FEATURES = (
    *PAY_UNIT_COLUMNS,
    "pay_option",
    "major_category",
    "minor_category",
    "state",
    "work_schedule",
)
# Categorical features and title words are hashed into separate feature spaces, so no value is dropped.
NUM_HASH_FEATURES = 1 << 14
# Estimates are clamped to the range of valid positive amounts.
LEAST_PAY, MOST_PAY = 1e-4, 1e12


def stated_pay() -> Column:
    pay = parse_amount("pay_from")
    return when(pay > 0, pay.cast("double"))


def _with_features(postings: DataFrame) -> DataFrame:
    categoricals = array(
        to_json(struct(*PAY_UNIT_COLUMNS)),
        *(concat_ws("=", lit(name), name) for name in CATEGORICAL_FEATURES),
    )
    tokens = {"factors": categoricals, "title_words": words("title")}
    hashers = [
        HashingTF(
            inputCol=name, outputCol=f"hashed_{name}", numFeatures=NUM_HASH_FEATURES
        )
        for name in tokens
    ]
    assembler = VectorAssembler(
        inputCols=[hasher.getOutputCol() for hasher in hashers], outputCol="features"
    )
    return PipelineModel([*hashers, assembler]).transform(postings.withColumns(tokens))


def _baseline_groups() -> Column:
    """Return a posting's baseline group keys in fallback order: currency and period, currency, period, global."""
    keep_nulls = {"ignoreNullFields": "false"}
    return array(
        *(
            to_json(struct(*columns), keep_nulls)
            for columns in (
                PAY_UNIT_COLUMNS,
                PAY_UNIT_COLUMNS[:1],
                PAY_UNIT_COLUMNS[1:],
            )
        ),
        lit("all"),
    )


def _with_baseline_pay(
    postings: DataFrame, baselines: DataFrame, row_count: int | None = None
) -> DataFrame:
    postings = postings.withColumn("groups", _baseline_groups())
    candidates = (
        postings.select("groups")
        .distinct()
        .select("groups", posexplode("groups").alias("choice", "group"))
    )
    best_matches = (
        candidates.join(baselines, "group")
        .groupBy("groups")
        .agg(min_by("level", "choice").alias("level"))
    )
    return salted_join(
        postings, materialize(best_matches), ["groups"], row_count=row_count
    )


def train_pay_model(postings: DataFrame, model_path: str) -> None:
    """Train and save a model on postings with a stated pay. Nothing is saved if there are none."""
    labelled = postings.select(
        "job_id", "title", *CATEGORICAL_FEATURES, log(stated_pay()).alias("log_pay")
    )
    labelled, row_count = materialize_and_count(labelled.filter("log_pay IS NOT NULL"))
    if not row_count:
        return
    by_group = labelled.select(
        explode(_baseline_groups()).alias("group"), "log_pay"
    ).groupBy("group")
    baselines = materialize(
        by_group.agg(percentile_approx("log_pay", 0.5).alias("level"))
    )
    train_df = _with_features(
        _with_baseline_pay(labelled, baselines, row_count)
    ).selectExpr("features", "log_pay - level AS label")
    model = LinearRegression(loss="huber", regParam=0.1, maxIter=30).fit(
        materialize(train_df)
    )
    save_model(
        postings.sparkSession, PipelineModel([model]), model_path, levels=baselines
    )


def estimate_pay(postings: DataFrame, model_path: str) -> DataFrame:
    """Add `estimated_pay` in each posting's currency and pay period, or null if no saved model exists."""
    model = load_model(postings.sparkSession, model_path)
    if model is None:
        return postings.withColumn("estimated_pay", lit(None).cast("double"))
    baselines = load_model_table(postings.sparkSession, model_path, "levels")
    log_pay = col("level") + nanvl("prediction", lit(0.0))
    clamped_log_pay = least(
        greatest(log_pay, lit(math.log(LEAST_PAY))), lit(math.log(MOST_PAY))
    )
    predictions = model.transform(
        _with_features(_with_baseline_pay(postings, baselines))
    )
    return predictions.select(
        *postings.columns, exp(clamped_log_pay).alias("estimated_pay")
    )


def pay_estimate_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, train: bool = True
) -> DataFrame:
    """Train on 80% of the postings with a stated pay and estimate pay for every posting."""
    postings = read_table(spark, data_dir, "search_by_jobid").withColumn(
        "stated_pay", stated_pay()
    )
    postings = postings.withColumn("data_split", data_split(col("stated_pay")))
    model_path = resolve_model_path(spark, "pay_model", model_dir, train)
    if train:
        train_pay_model(postings.filter("data_split = 'train'"), model_path)
    return estimate_pay(postings, model_path).select(
        "job_id", "data_split", "stated_pay", "estimated_pay"
    )
