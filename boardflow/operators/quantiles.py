"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from boardflow.operators.timeline import build_timeline, total


def compute_value_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, **aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with `occurrences`, `values_below` and `group_size`.

    Spark's exact `percentile` holds a group's distinct values in one task's memory. This sorts them
    across tasks instead; aggregate the result with `value_at_rank`.
    """
    occurrences = col("occurrences")
    counts = rows.groupBy(*keys, value).agg(
        count("*").alias("occurrences"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    counts, timeline = build_timeline(counts, keys, [value])
    ranked = timeline.after(
        timeline.before(counts, values_below=total(occurrences)),
        _above=total(occurrences),
    )
    return ranked.withColumn(
        "group_size", expr("values_below + occurrences + _above")
    ).drop("_above")


def value_at_rank(value: str, rank: Column) -> Column:
    """Return an aggregate over `compute_value_ranks` output that selects the value at a 0-based ascending rank."""
    values_below = col("values_below")
    return F.max(
        when(
            (values_below <= rank) & (rank < values_below + col("occurrences")),
            col(value),
        )
    )
