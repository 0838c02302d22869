"""Synthetic text and DataFrame helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from boardflow.sources.dataset import table_path
from tests.samples import create_df

SYLLABLES = (
    "ba den fi gor ha jun ke lim mo nar pe quo ri sal tu ven wo xi yel zu".split()
)

# Edge cases for word splitting, line splitting and letter detection.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One TWO",
    "one two",
    "a\x00b \x1c c\x85d e f g",
    "ÄÖ äö İstanbul Kelvin 😀 漢字",
    "x\nx\n\n \nx\r\nx",
    "#*$%&|<> 123 ...",
]


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count: int, seed: int) -> str:
    separators = {7: ", ", 13: ". ", 29: ".\n"}
    return "".join(
        word + separators.get(i % 30, " ") for i, word in enumerate(words(count, seed))
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with new, distinct words."""
    parts = text.split(" ")
    for i in random.Random(seed).sample(range(len(parts)), n_edits):
        parts[i] = f"new{seed}at{i}"
    return " ".join(parts)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids to the texts and append edge-case texts, null ids, a duplicate id and a duplicate row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate = (-5, generate_prose(90, 9001))
    return [
        *rows,
        (None, generate_prose(80, 9002)),
        (None, None),
        (0, generate_prose(70, 9003)),
        duplicate,
        duplicate,
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_df(spark, schema, rows)


def stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, name), columns=list(columns)
        ).to_pylist()
    ]
