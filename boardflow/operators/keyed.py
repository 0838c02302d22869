"""Deduplicate, rank and join rows by key. Rows are selected map-side first, which reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by, struct


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row in the given order, with optional aggregates over all of the key's rows."""
    return _select_one_per_key(rows, keys, order_by, min_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row in the given order, with optional aggregates over all of the key's rows."""
    return _select_one_per_key(rows, keys, order_by, max_by, aggregates)


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    selector: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    selected_row = selector(values, struct(*order_by)).alias("_chosen")
    grouped = rows.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return grouped.select(*keys, "_chosen.*", *aggregates)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with a 1-based row number in `place`.

    Spark plans the filter as a group limit ahead of the shuffle, so a task sends at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*(f"{key} AS _wanted_{key}" for key in keys))
    return rows.join(
        other_keys, expr(" AND ".join(f"{key} <=> _wanted_{key}" for key in keys)), how
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `other`, treating nulls as equal."""
    return _null_safe_join(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in `other`, treating nulls as equal."""
    return _null_safe_join(rows, other, keys, "left_anti")


def outer_join_as_structs(key: str, **tables: DataFrame) -> DataFrame:
    """Full outer join two tables on a unique key, returning each side as a struct that is null if unmatched."""
    left, right = (
        rows.select(key, struct(*rows.columns).alias(name))
        for name, rows in tables.items()
    )
    return left.join(right, key, "full")


def build_range_filter(other: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a predicate that a numeric column lies within its min/max range in `other`, widened by `margin`.

    The bounds are pushed down to the Parquet scan, so a lookup of recent rows skips files that hold older ones.
    """
    lower_bound = other.select(F.min(column) - margin).scalar()
    upper_bound = other.select(F.max(column) + margin).scalar()
    return (col(column) >= lower_bound) & (col(column) <= upper_bound)
