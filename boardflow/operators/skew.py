"""Detect hot keys and mitigate join skew with salting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from boardflow.session import materialize, observe_metrics

# Session config: keys with at most this many rows are never split.
HOT_KEY_ROWS_CONF = "spark.boardflow.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_MIN_TASKS = 8
_SPLITS_PER_TASK = 4
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than an average shuffle partition, and the number of buckets to split them into.

    They affect only partitioning, never the result. A null key can be hot like any other.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    row_count: int = 0
    pieces: int = 1

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        counted_in: str | None = None,
    ) -> HotKeys:
        """Detect hot keys in one scan of the key columns. The scan is skipped if `row_count` is small enough.

        To reuse precomputed per-key counts, pass them as `df` and name the count column in `counted_in`.
        """
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
        )
        if row_count is not None and row_count <= threshold:
            return cls(tuple(keys))

        num_tasks = _task_count(df)
        count_expr = F.sum(counted_in) if counted_in else count("*")
        key_counts = df.groupBy(xxhash64(*keys).alias("key_hash")).agg(
            count_expr.alias("size")
        )
        key_counts, metrics = observe_metrics(key_counts, rows=F.sum("size"))
        # Fewer than `num_tasks` keys can each hold over 1/num_tasks of the rows, so the top `num_tasks` cover them all.
        top_keys = (
            key_counts.filter(col("size") > threshold)
            .orderBy(desc("size"))
            .take(num_tasks)
        )
        if not top_keys:
            return cls(tuple(keys))

        rows_per_task = metrics.get["rows"] / num_tasks
        hot_keys = [key for key in top_keys if key.size > rows_per_task]
        hot_row_count = sum(key.size for key in hot_keys)
        num_buckets = math.ceil(_SPLITS_PER_TASK * hot_row_count / rows_per_task)
        return cls(
            tuple(keys),
            tuple(key.key_hash for key in hot_keys),
            hot_row_count,
            max(num_buckets, 1),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def key_hash(self) -> Column:
        return xxhash64(*self.keys)

    def is_hot(self) -> Column:
        return self.key_hash().isin(*self.hashes)

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join on the keys, salting the hot keys of `left`.

        Only `right` rows with hot keys are replicated. The salt is a hash of the row, so it is deterministic
        across task retries; `left` therefore needs a column that distinguishes rows with the same key.
        """
        if not self:
            return left.join(right, list(self.keys), how)
        return (
            self.salted(left)
            .join(self.copied(right), self.salted_keys, how)
            .drop(_SALT)
        )

    @property
    def salted_keys(self) -> list[str]:
        return [*self.keys, _SALT]

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key across all buckets."""
        salt = when(
            self.is_hot(), pmod(F.hash(*df.columns), lit(self.pieces))
        ).otherwise(0)
        return df.withColumn(_SALT, salt)

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per possible salt value of its key."""
        salts = sequence(lit(0), when(self.is_hot(), self.pieces - 1).otherwise(0))
        return df.withColumn(_SALT, explode(salts))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Detect the hot keys of `left` and join with salting. Spark still broadcasts `right` if it is small enough."""
    return HotKeys.find(left, keys, row_count).join(left, right, how)


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with duplicate keys, adding each key's row count as `key_rows`. Reads `df` twice."""
    duplicate_keys = (
        df.groupBy(key).agg(count("*").alias("key_rows")).filter("key_rows > 1")
    )
    duplicate_keys, metrics = observe_metrics(
        duplicate_keys, largest=coalesce(F.max("key_rows"), lit(0))
    )
    duplicate_keys = materialize(duplicate_keys)
    return HotKeys.find(
        duplicate_keys, [key], metrics.get["largest"], counted_in="key_rows"
    ).join(df, duplicate_keys)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner join that detects hot keys by output row count and salts the larger side of each."""
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    counts = tagged_keys.groupBy(*keys).agg(
        expr("CAST(count_if(is_left) AS double) * count_if(NOT is_left) AS pairs"),
        expr("count_if(is_left) >= count_if(NOT is_left) AS left_is_larger"),
    )
    counts, metrics = observe_metrics(
        counts.filter("pairs > 0"), most=coalesce(F.max("pairs"), lit(0))
    )
    counts = materialize(counts)
    hot_left, hot_right = (
        HotKeys.find(
            counts.filter(side_filter), keys, metrics.get["most"], counted_in="pairs"
        )
        for side_filter in ("left_is_larger", "NOT left_is_larger")
    )
    if not (hot_left or hot_right):
        return left.join(right, list(keys))
    left = hot_right.copied(
        hot_left.salted(left).withColumnRenamed(_SALT, "_left_salt")
    )
    right = hot_right.salted(
        hot_left.copied(right).withColumnRenamed(_SALT, "_left_salt")
    )
    # A small input can fan out to many rows, so fix the partition count instead of letting AQE coalesce by size.
    join_keys = [*keys, _SALT, "_left_salt"]
    num_tasks = _task_count(left)
    return (
        left.repartition(num_tasks, *join_keys)
        .join(right.repartition(num_tasks, *join_keys), join_keys)
        .drop(_SALT, "_left_salt")
    )


def _task_count(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS
    )
