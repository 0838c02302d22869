"""As-of join: look up the maximum value for a key at or before a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from boardflow.operators.timeline import running_max, build_timeline


def join_max_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each left row the maximum `value_col` of right rows with the same keys at or before its `time_col`.

    Both sides are unioned into one timeline, which keeps the work linear and avoids a per-key cross join.
    Null keys never match.
    """

    def add_sort_keys(df: DataFrame, is_left: bool) -> DataFrame:
        # Right rows sort first on equal timestamps. The hash tiebreaker lets a burst of rows span partitions.
        return df.withColumns({"_asks": lit(is_left), "_tie": F.hash(*df.columns)})

    lookup = right.select(*keys, time_col, value_col).dropna(subset=list(keys))
    merged = add_sort_keys(left, is_left=True).unionByName(
        add_sort_keys(lookup, is_left=False), allowMissingColumns=True
    )
    merged, timeline = build_timeline(merged, keys, [time_col, "_asks", "_tie"])
    with_running_max = timeline.before(merged, _answer=running_max(col(value_col)))
    return with_running_max.filter("_asks").select(
        *left.columns, col("_answer").alias(value_col)
    )
