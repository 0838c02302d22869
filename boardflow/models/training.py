"""Shared ML utilities: train/test splitting, tokenization and model persistence."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from boardflow.files import Folder
from boardflow.session import new_output_path

_MODEL_SUBDIR = "model"


def data_split(label: Column) -> Column:
    """Return 'unlabelled' if the label is null, 'test' if job_id ends in 0 or 5, and 'train' otherwise."""
    return (
        when(label.isNull(), "unlabelled")
        .when(col("job_id").rlike(r"[05]\z"), "test")
        .otherwise("train")
    )


def words(*columns: str) -> Column:
    """Tokenize the full text of the columns into distinct lowercase words."""
    text = lower(concat_ws(" ", *columns))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0))


def resolve_model_path(
    spark: SparkSession, model_name: str, model_dir: str | None, train: bool
) -> str:
    """Return `model_dir` or a new output path. If `train` is false, `model_dir` must contain a saved model."""
    if not train and not (model_dir and Folder(spark, model_dir).newest(_MODEL_SUBDIR)):
        raise FileNotFoundError(f"no saved {model_name} in model_dir={model_dir}")
    return model_dir or new_output_path(spark, model_name)


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, **tables: DataFrame
) -> None:
    """Publish the model and its tables as a new version under `path`. Readers never see a partial write."""

    def write_version(version_path: str) -> None:
        model.save(version_path)
        for name, df in tables.items():
            df.write.parquet(f"{version_path}/{name}")

    Folder(spark, path).publish_next(_MODEL_SUBDIR, write_version)


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the latest model under `path`, or return None if none was saved (e.g. the training set was empty)."""
    latest_path = Folder(spark, path).newest(_MODEL_SUBDIR)
    return PipelineModel.load(latest_path) if latest_path else None


def load_model_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a table saved with the latest model version."""
    return spark.read.parquet(f"{Folder(spark, path).newest(_MODEL_SUBDIR)}/{name}")
