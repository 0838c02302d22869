"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the schema. The first stage drops
null and blank texts, and the second drops duplicate rows. Null ids and extra columns pass through, and empty
input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from boardflow.llm.decontamination import drop_contaminated
from boardflow.llm.near_duplicates import drop_near_duplicates
from boardflow.llm.quality_rules import drop_low_quality
from boardflow.llm.repeated_passages import remove_repeats
from boardflow.llm.rows import bytes_or_empty, read_corpus_table
from boardflow.llm.tokenization import Tokenizer, encode_with_digests
from boardflow.session import materialize_steps

# Roughly 50 tokens, and shorter than any passage of 50 typical words.
REPEATED_PASSAGE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or voted low quality by the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, and drop documents that end up blank."""
    cleaned_df = remove_repeats(docs, REPEATED_PASSAGE_BYTES).filter(
        col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    texts_df = docs.select(
        "doc_id", "text", sha2(bytes_or_empty("text"), 256).alias("text_sha256")
    )
    encoded_df = encode_with_digests(texts_df, Tokenizer.load())
    return encoded_df.selectExpr(
        "doc_id", "n_tokens", "token_ids", "decoded_sha256 = text_sha256 AS round_trips"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs
