"""Exact substring deduplication (Lee et al., 2022) with a distributed, sparse suffix array.

A suffix whose fixed-length prefix (`lead`) is unique in the corpus cannot be part of a repeat and is pruned. The
rest are sample sorted: they are range-partitioned into buckets by their leading bytes using sampled splitters,
and each bucket is sorted locally with multikey quicksort. Splitters may fall between equal suffixes, which avoids
skew: a passage shared by a third of all documents is spread over a third of the buckets.

Windows on a bucket boundary are compared across buckets in a second sample sort, keyed on the preceding bytes.
Any window still on a boundary matches a splitter in both directions, so the remaining volume depends on the
number of buckets, not on the number of duplicates. A final pass resolves these by co-locating equal prefixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    length,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from boardflow.llm.rows import (
    bytes_or_empty,
    document_key,
    read_corpus_table,
    join_document_results,
    with_row_results,
)
from boardflow.llm.suffixes import SUFFIX_COLUMNS, ByteWindows
from boardflow.operators.skew import find_duplicate_key_rows
from boardflow.session import materialize, materialize_steps, observe_metrics

MIN_BYTES = 400
BUCKET_SUFFIXES = 40_000


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Add a `repeats` column to (doc_id, text) rows with the maximal [start, end) spans of repeated bytes.

    A byte of the UTF-8 text is repeated if it lies in a substring of length `min_bytes` that also occurs at another
    position, in the same document or another. All occurrences count, including overlapping ones. Text that is null
    or shorter than `min_bytes` has no repeats. Each row is a separate document regardless of its id, so duplicate
    rows match each other. An existing `repeats` column is replaced, and empty input returns an empty result.
    `bucket_suffixes` bounds memory per task and does not affect the result.
    """
    windows = ByteWindows(min_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    texts = docs.select(document_key(), bytes_or_empty("text").alias("text")).filter(
        length("text") >= min_bytes
    )

    def compute_repeat_spans() -> DataFrame:
        suffixes, pending_count = _materialize_pending(
            _find_shared_suffixes(texts, windows)
        )
        results = [suffixes]
        for range_key in ("ahead", "behind", None):
            if pending_count:
                n_buckets = max(math.ceil(pending_count / bucket_suffixes), parallelism)
                suffixes, pending_count = _materialize_pending(
                    _sort_and_compare(suffixes, windows, n_buckets, range_key)
                )
                results.append(suffixes)
        return _merge_spans(reduce(DataFrame.union, results))

    repeats_df = join_document_results(
        docs, materialize_steps(docs.sparkSession, compute_repeat_spans)
    )
    return repeats_df.withColumn("repeats", coalesce("repeats", array()))


def _find_shared_suffixes(texts: DataFrame, windows: ByteWindows) -> DataFrame:
    """Return the suffixes whose prefix occurs more than once. The duplicate check shuffles only hashes."""
    prefixes = with_row_results(texts, windows.leads, "leads array<long>", col("text"))
    prefixes = materialize(
        prefixes.select(
            "row_key", monotonically_increasing_id().alias("row_no"), "leads"
        )
    )
    duplicates = find_duplicate_key_rows(
        prefixes.select("row_key", "row_no", explode("leads").alias("lead")), "lead"
    )
    candidates = materialize(
        duplicates.groupBy("row_key").agg(collect_set("lead").alias("leads"))
    )
    schema = f"suffixes array<struct<{SUFFIX_COLUMNS}>>"
    suffixes = with_row_results(
        texts.join(candidates, "row_key"),
        windows.suffixes,
        schema,
        col("text"),
        col("leads"),
    )
    return suffixes.select("row_key", inline("suffixes"))


def _materialize_pending(suffixes: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the suffixes and count the rows that still have windows to compare.

    Each row gets a unique `number` as a tiebreaker, so range partitioning can split equal suffixes.
    """
    suffixes, observation = observe_metrics(
        suffixes.withColumn("number", monotonically_increasing_id()),
        open=count("ahead"),
    )
    return materialize(suffixes), observation.get["open"]


def _sort_and_compare(
    suffixes: DataFrame, windows: ByteWindows, n_buckets: int, range_key: str | None
) -> DataFrame:
    """Run one sample sort pass. Without `range_key`, equal prefixes share a bucket, so no windows remain pending."""

    def compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket := list(batches):
            yield from windows.compare(
                pa.Table.from_batches(bucket), range_key
            ).to_batches()

    sort_keys = (
        [range_key, "number"] if range_key else [substring("ahead", 1, windows.lead)]
    )
    partitioned_df = (
        suffixes.filter("ahead IS NOT NULL")
        .drop("start", "end")
        .repartitionByRange(n_buckets, *sort_keys)
    )
    return partitioned_df.mapInArrow(
        compare_bucket, f"row_key binary, {SUFFIX_COLUMNS}"
    )


def _merge_spans(suffixes: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per document."""
    spans = (
        suffixes.filter("start IS NOT NULL")
        .groupBy("row_key", "start")
        .agg(F.max("end").alias("end"))
    )
    window_spec = Window.partitionBy("row_key").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("after_gap", col("start") > previous_max_end)
    spans = spans.withColumn("run", count_if("after_gap").over(window_spec))
    merged = spans.groupBy("row_key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("row_key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("repeats")
    )


def _split_around_repeats(text: bytes, repeats: list[dict]) -> list[bytes]:
    starts = [0, *(span["end"] for span in repeats)]
    ends = [*(span["start"] for span in repeats), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]


def with_kept_bytes(repeats_df: DataFrame) -> DataFrame:
    """Add `kept_bytes`, the text with its `repeats` removed. A span boundary may split a multi-byte character."""

    def strip_repeats(text: bytes, repeats: list[dict]) -> tuple[bytes]:
        return (b"".join(_split_around_repeats(text, repeats)),)

    return with_row_results(
        repeats_df,
        strip_repeats,
        "kept_bytes binary",
        bytes_or_empty("text"),
        col("repeats"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, along with any character split by a span boundary.

    No row is dropped, even if its text becomes empty. Text without repeats, including null text, is unchanged.
    """

    def strip_repeats(text: bytes, repeats: list[dict]) -> tuple[str | None]:
        return (
            (
                "".join(
                    part.decode(errors="ignore")
                    for part in _split_around_repeats(text, repeats)
                )
                if repeats
                else None
            ),
        )

    repeats_df = find_repeats(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others")),
        min_bytes,
    )
    affected_text = when(size("repeats") > 0, bytes_or_empty("text"))
    stripped_df = with_row_results(
        repeats_df, strip_repeats, "kept_text string", affected_text, col("repeats")
    )
    deduplicated_df = stripped_df.select(
        "others.*", coalesce("kept_text", "text").alias("text")
    )
    return deduplicated_df.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document lies in repeated 400-byte substrings, with a digest of the remaining bytes."""
    repeats_df = find_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = length(bytes_or_empty("text")).cast("long")
    return with_kept_bytes(repeats_df.withColumn("n_bytes", n_bytes)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
