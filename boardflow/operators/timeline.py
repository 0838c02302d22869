"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by key sorts all rows of a crawler, a frequently updated posting or a topic partition
in a single task. A `Timeline` range-partitions such keys by sort order, runs the window within each range,
and propagates one partial aggregate row per range to later ranges. Without hot keys it is a plain window.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from boardflow.operators.skew import HotKeys
from boardflow.session import materialize, materialize_and_count

_SAMPLES_PER_RANGE = 20
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class ScanAggregate:
    """Defines how to aggregate a value within a range and combine it with the result of previously scanned ranges."""

    value: Column
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: Column) -> ScanAggregate:
    """Return a running sum that excludes the current row; 0 for an empty frame."""
    return ScanAggregate(
        value,
        F.sum,
        lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def running_max(value: Column) -> ScanAggregate:
    """Return a running maximum that excludes the current row; null for an empty frame."""
    return ScanAggregate(value, F.max, greatest)


def nearest_non_null(value: Column) -> ScanAggregate:
    """Return the nearest non-null value. Wrap `value` in a struct to get the adjacent row's value even if null."""
    return ScanAggregate(
        value, partial(last, ignorenulls=True), coalesce, depends_on_order=True
    )


@dataclass(frozen=True)
class Timeline:
    """A sort order within each key, and the range boundaries at which hot keys are split.

    The order columns must uniquely identify a row within its key. When keys are split, the output keeps
    `range_column`, so subsequent scans need no additional shuffle.
    """

    hot: HotKeys
    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()
    range_column: str = field(default_factory=lambda: f"_range_{uuid.uuid4().hex[:8]}")

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> Timeline:
        """Build a timeline for `df` and any DataFrame derived from it. `df` should be cheap to read again.

        As in `repartitionByRange`, boundaries come from a small random sample. They do not affect the result.
        """
        timeline = cls(HotKeys.find(df, keys, row_count), tuple(order_by))
        hot_keys = timeline.hot
        if not hot_keys:
            return timeline
        fraction = min(_SAMPLES_PER_RANGE * hot_keys.pieces / hot_keys.row_count, 1.0)
        samples = (
            df.filter(hot_keys.is_hot())
            .select(timeline._place().alias("place"))
            .sample(fraction, seed=0)
        )
        sorted_samples = sort_array(collect_list("place"))
        sort_keys = samples.agg(
            transform(sorted_samples, lambda x: to_json(x, _LOSSLESS_JSON_OPTIONS))
        ).first()[0]
        stride = max(len(sort_keys) // hot_keys.pieces, 1)
        return replace(timeline, cuts=tuple(sort_keys[stride::stride]))

    def before(self, df: DataFrame, **aggregates: ScanAggregate) -> DataFrame:
        """Add one column per aggregate, computed over the preceding rows with the same key."""
        return self._scan(df, aggregates, backwards=False)

    def after(self, df: DataFrame, **aggregates: ScanAggregate) -> DataFrame:
        """Add one column per aggregate, computed over the following rows with the same key."""
        return self._scan(df, aggregates, backwards=True)

    def _scan(
        self, df: DataFrame, aggregates: dict[str, ScanAggregate], backwards: bool
    ) -> DataFrame:
        partition_by, carry = self.hot.keys, dict.fromkeys(aggregates, lit(None))
        if self.cuts:
            if self.range_column not in df.columns:
                df = self._with_range(df)
            partition_by, carry = (*partition_by, self.range_column), {
                name: col(f"_carried.{name}") for name in aggregates
            }
            df = df.join(
                self._carried(df, aggregates, backwards),
                struct(*partition_by) == col("_group"),
                "left",
            )

        window = _exclusive_window(partition_by, self.order, backwards)
        results = {
            name: agg.combine(agg.accumulate(agg.value).over(window), carry[name])
            for name, agg in aggregates.items()
        }
        return df.withColumns(results).drop("_group", "_carried")

    def _place(self) -> Column:
        return struct(self.hot.key_hash().alias("_key_hash"), *self.order)

    def _with_range(self, df: DataFrame) -> DataFrame:
        """Assign each hot-key row a range ID: the number of boundaries at or before it, found by binary search."""
        sort_key = self._place()
        sort_key_type = df.select(sort_key).schema[0].dataType
        boundaries = sort_array(
            from_json(
                lit(f"[{','.join(self.cuts)}]"),
                ArrayType(sort_key_type),
                _LOSSLESS_JSON_OPTIONS,
            )
        )
        steps = lit([1 << bit for bit in reversed(range(len(self.cuts).bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        range_id = when(self.hot.is_hot(), aggregate(steps, lit(0), advance)).otherwise(
            0
        )
        return df.withColumn(self.range_column, range_id)

    def _carried(
        self, df: DataFrame, aggregates: dict[str, ScanAggregate], backwards: bool
    ) -> DataFrame:
        """For each range of a hot key, compute the aggregates over all ranges that precede it in scan order."""

        def aggregate_range(agg: ScanAggregate) -> Column:
            if not agg.depends_on_order:
                return agg.accumulate(agg.value)
            sort_key = when(agg.value.isNotNull(), struct(*self.order))
            return (min_by if backwards else max_by)(agg.value, sort_key)

        group_keys = (*self.hot.keys, self.range_column)
        partials = (
            df.filter(self.hot.is_hot())
            .groupBy(*group_keys)
            .agg(
                *(aggregate_range(agg).alias(name) for name, agg in aggregates.items())
            )
        )
        window = _exclusive_window(self.hot.keys, [self.range_column], backwards)
        carry = (
            agg.accumulate(col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        return materialize(
            partials.select(
                struct(*group_keys).alias("_group"), struct(*carry).alias("_carried")
            )
        )


def build_timeline(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Timeline]:
    """Materialize `df`, which skew detection and scans read several times, and return it with its timeline."""
    df, row_count = materialize_and_count(df)
    return df, Timeline.of(df, keys, order_by, row_count)


def _exclusive_window(
    partition_by: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = desc if backwards else asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
