"""Detect license text in documents by n-gram diagonal voting, using only built-in DataFrame functions.

Each word trigram in a document is joined to the template trigrams on its hash. A match votes for its diagonal:
the document position minus the template position. A verbatim copy puts all votes on one diagonal, and each
inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are merged into a span, which is
then verified against the template. Only matches are shuffled, never the document text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collate,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from boardflow.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from boardflow.llm.rows import document_key, read_corpus_table, text_or_empty

# List characters individually: Java regex uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"
GRAM_WORDS = 3
# Limit the total template size because the templates are broadcast.
MAX_TEMPLATE_CHARS = 4_000_000

# Diagonals with fewer votes are treated as noise, unless the template itself has fewer n-grams than this.
_MIN_VOTES = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    max_drift: int = 8,
) -> DataFrame:
    """Return doc_id, n_words and the matched `licenses`, ordered by position, for each (doc_id, text) row.

    Words are runs of ASCII letters, digits and non-ASCII characters. They are zero-indexed and compared with A-Z
    lowercased. Each match has first_word, last_word, the template index, a label and a score: the number of matched
    template words divided by the length of the span or the template, whichever is longer. `max_drift` is the maximum
    number of words a single edit may insert or delete. Overlapping matches are all returned.

    Null text yields no words and no matches. Duplicate rows and rows with null ids each get their own result.
    Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    template_ngrams, template_metadata = _build_template_tables(
        docs.sparkSession, templates
    )
    texts = docs.select("doc_id", document_key(), text_or_empty("text").alias("text"))
    # Prefilter on the hash, which drops most n-grams. Spark adds the words to the exact join's key, which is expensive.
    ngrams = _extract_ngrams(texts, templates, "row_key").join(
        broadcast(template_ngrams), "hash", "left_semi"
    )
    votes = ngrams.join(broadcast(template_ngrams), "hash").filter(
        "gram = template_gram"
    )
    diagonals = votes.groupBy(
        "row_key", "template", expr("at - template_at AS diagonal")
    ).agg(collect_set("template_at").alias("votes"))
    diagonals = diagonals.join(broadcast(template_metadata), "template")
    spans = _merge_diagonals(
        diagonals.filter(size("votes") >= least("grams", lit(_MIN_VOTES))), max_drift
    )
    match_struct = struct("first_word", "last_word", "template", "label", "score")
    matches = _verify_spans(
        spans.join(broadcast(template_metadata), "template"), min_score
    ).groupBy("row_key")
    matches = matches.agg(sort_array(collect_list(match_struct)).alias("licenses"))

    word_counts = texts.select(
        "doc_id",
        "row_key",
        regexp_count("text", lit(WORD)).cast("long").alias("n_words"),
    )
    licenses = coalesce("licenses", array()).alias("licenses")
    return word_counts.join(matches, "row_key", "left").select(
        "doc_id", "n_words", licenses
    )


def _lowercase_ascii(text: Column, templates: Sequence[Template]) -> Column:
    """Lowercase A-Z in a text column for comparison with the templates.

    `lower` is several times faster than `translate`, but also changes non-ASCII letters. That is safe for ASCII-only
    templates once the Kelvin sign, the only such character that lowercases to plain ASCII, has been replaced.
    The collation makes the result independent of the JVM locale.
    """
    if not all(template.text.isascii() for template in templates):
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)
    text = replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def _extract_ngrams(
    texts: DataFrame, templates: Sequence[Template], key_col: str
) -> DataFrame:
    """Return (`key_col`, at, gram, hash) for each n-gram of `GRAM_WORDS` words."""
    lowercased = _lowercase_ascii(col("text"), templates)
    words = texts.select(
        key_col, regexp_extract_all(lowercased, lit(WORD), 0).alias("words")
    )
    ngram_count = greatest(size("words") - GRAM_WORDS + 1, lit(0))
    shifted = (
        F.slice("words", offset + 1, ngram_count).alias(f"word_{offset}")
        for offset in range(GRAM_WORDS)
    )
    ngrams = words.select(key_col, posexplode(arrays_zip(*shifted)).alias("at", "gram"))
    return ngrams.withColumn("hash", xxhash64("gram"))


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, DataFrame]:
    """Build the template n-gram table and a metadata table with one row per template."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"expected templates of up to {MAX_TEMPLATE_CHARS} characters in all"
        )
    rows = (
        _build_template_row(template_id, template)
        for template_id, template in enumerate(templates)
    )
    table = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    ngrams = _extract_ngrams(table, templates, "template").toDF(
        "template", "template_at", "template_gram", "hash"
    )
    return ngrams, table.drop("text")


def _build_template_row(template_id: int, template: Template) -> Column:
    """Build the struct for one template. `required` lists the positions of the n-grams a match must contain."""
    required, total_words = [], 0
    for index, part in enumerate(
        [template.text] if template.exact else re.split(r"[\[\]]", template.text)
    ):
        word_count = len(re.findall(WORD, part))
        if template.exact or index % 2:
            required += range(total_words, total_words + word_count - GRAM_WORDS + 1)
        total_words += word_count
    if total_words < GRAM_WORDS:
        raise ValueError(
            f"a template needs at least {GRAM_WORDS} words: {template.text!r}"
        )
    return struct(
        lit(template_id).alias("template"),
        lit(template.label).alias("label"),
        lit(template.text).alias("text"),
        lit(template.exact).alias("exact"),
        lit(total_words - GRAM_WORDS + 1).alias("grams"),
        lit(required).cast("array<int>").alias("required"),
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge consecutive diagonals at most `max_drift` apart into spans. Exact templates allow no drift."""
    window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    diagonals = diagonals.withColumn("apart", col("exact") | (gap > max_drift))
    diagonals = diagonals.withColumn("span", count_if("apart").over(window))
    return diagonals.groupBy("row_key", "template", "span").agg(
        F.min(col("diagonal") + array_min("votes")).cast("long").alias("first_word"),
        F.max(col("diagonal") + array_max("votes") + GRAM_WORDS - 1)
        .cast("long")
        .alias("last_word"),
        array_distinct(flatten(collect_set("votes"))).alias("votes"),
    )


def _verify_spans(spans: DataFrame, min_score: float) -> DataFrame:
    """Add a `score` column and keep the spans that contain all required n-grams and reach `min_score`."""
    covered = array_distinct(
        flatten(transform("votes", lambda pos: sequence(pos, pos + GRAM_WORDS - 1)))
    )
    max_length = greatest(
        col("grams") + GRAM_WORDS - 1, col("last_word") - col("first_word") + 1
    )
    has_required = size(array_except("required", "votes")) == 0
    return spans.withColumn("score", size(covered) / max_length).filter(
        has_required & (col("score") >= min_score)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the license matches for each document: base phrase positions, matched labels and the best score."""

    def concat_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    return scanned.withColumn(
        "base", F.filter("licenses", lambda match: match.template.isin(base_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )
