"""Find benchmark passages in documents using word-level multi-pattern search (Wu and Manber, 1994).

The benchmark is sent to the executors in size-bounded blocks to avoid shuffling document text during the search.
Each block after the first requires another scan of the documents, and a single join merges the extra matches.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    expr,
    sha2,
    size,
    sort_array,
)

from boardflow.llm.rows import (
    bytes_or_empty,
    document_key,
    filter_documents,
    read_corpus_table,
    join_document_results,
    with_row_results,
)
from boardflow.llm.wu_manber import WuManber
from boardflow.session import materialize

WINDOW_WORDS = 10
# For prose, a block's index uses about six times this much memory.
BLOCK_BYTES = 16 << 20

# Per-item overhead on top of the id and text, so that blocks of very small items are also bounded.
_ITEM_BYTES = 32
_MATCH_COLUMNS = (
    "n_words long, matches array<struct<start: long, end: long, item_id: string>>"
)
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

Item = tuple[str | None, bytes]


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class BenchmarkIndex:
    """N-gram index of benchmark items, with one matcher per length so short items don't limit other items' shifts."""

    def __init__(self, items: Iterable[Item], window_words: int):
        item_ids = defaultdict(list)
        texts = defaultdict(list)
        for item_id, text in items:
            if words := split_words(text):
                length = min(len(words), window_words)
                item_ids[length].append(item_id)
                texts[length].append(b" ".join(words))
        self.searches = [
            (WuManber(texts[length], length), item_ids[length]) for length in texts
        ]

    def match(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matched (start, end, item_id) spans, merging overlapping windows per item."""
        words, spans = split_words(text), []
        for matcher, item_ids in self.searches:
            last_span_by_item = {}
            for start, item_index in matcher.search(words):
                if (
                    item_index in last_span_by_item
                    and last_span_by_item[item_index][1] > start
                ):
                    last_span_by_item[item_index][1] = start + matcher.length
                else:
                    last_span_by_item[item_index] = [
                        start,
                        start + matcher.length,
                        item_ids[item_index],
                    ]
                    spans.append(last_span_by_item[item_index])
        return len(words), [tuple(span) for span in spans]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents (doc_id, text) with their matches against benchmark items (item_id, text).

    A match window is `window_words` consecutive words of an item, or the whole item if it is shorter. Adds or
    overwrites `n_words`, `matches` (start and exclusive end as word offsets, plus item_id), `n_hit` (number of words
    covered by any match), `item_ids` (distinct, sorted as strings) and `contaminated`.

    Null text on either side is treated as empty and never matches. Items with a null id count toward `n_hit` but
    are omitted from `item_ids`, and duplicate ids are listed once. Each document row produces one output row. An
    empty benchmark flags no documents. Benchmark text held in memory is limited to `block_bytes` plus one item.
    """

    def search_block(df: DataFrame, items: list[Item]) -> DataFrame:
        return with_row_results(
            df,
            BenchmarkIndex(items, window_words).match,
            _MATCH_COLUMNS,
            bytes_or_empty("text"),
        )

    blocks = _iter_benchmark_blocks(benchmark_df, block_bytes)
    result_df = search_block(docs_df, next(blocks, []))
    keyed_df = docs_df.select(document_key(), "text")
    if extra_dfs := [
        materialize(search_block(keyed_df, items).select("row_key", explode("matches")))
        for items in blocks
    ]:
        extra_matches_df = (
            reduce(DataFrame.union, extra_dfs)
            .groupBy("row_key")
            .agg(collect_set("col").alias("more_matches"))
        )
        all_matches = expr("concat(matches, coalesce(more_matches, array()))")
        result_df = (
            join_document_results(result_df, extra_matches_df)
            .withColumn("matches", all_matches)
            .drop("more_matches")
        )

    n_hit_sql = """aggregate(
        matches,
        named_struct('words', 0L, 'end', 0L),
        (seen, run) -> named_struct(
            'words', seen.words + greatest(run.end - greatest(run.start, seen.end), 0),
            'end', greatest(run.end, seen.end)),
        seen -> seen.words)"""
    return result_df.withColumn("matches", sort_array("matches")).withColumns(
        {
            "n_hit": expr(n_hit_sql),
            "item_ids": sort_array(
                array_distinct(array_compact(col("matches.item_id")))
            ),
            "contaminated": size("matches") > 0,
        }
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[Item]]:
    """Yield blocks of deduplicated items, fetching one roughly block-sized partition to the driver at a time."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), bytes_or_empty("text").alias("text")
    ).filter("length(text) > 0")
    items_df = items_df.withColumn(
        "weight", F.length("text") + F.length(bytes_or_empty("item_id")) + _ITEM_BYTES
    )
    num_partitions = (items_df.agg(F.sum("weight")).first()[0] or 0) // block_bytes + 1
    block, buffered_bytes = [], 0
    for item_id, text, item_bytes in (
        items_df.repartition(num_partitions, *items_df.columns)
        .distinct()
        .toLocalIterator()
    ):
        block.append((item_id, bytes(text)))
        buffered_bytes += item_bytes
        if buffered_bytes >= block_bytes:
            yield block
            block, buffered_bytes = [], 0
    if block:
        yield block


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark_df, window_words).filter(
            "NOT contaminated"
        )

    return filter_documents(docs_df, filter_uncontaminated)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match the benchmark, with a count and hash of the matched item ids."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df.select("doc_id", "text"), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
