"""Row-level expressions for sink projections, column length validation and row comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from boardflow.functions.numbers import parse_float
from boardflow.schemas import CapturedTable


def sink_projection(table: CapturedTable, prefix: str = "") -> list[Column | str]:
    """Project the sink columns from a source row, or from a row image if `prefix` is 'image.'."""
    return [
        (
            parse_float(prefix + name).alias(name)
            if name in table.float_columns
            else prefix + name
        )
        for name in table.sink_columns
    ]


def _matching_condition_names(conditions: dict[str, str]) -> Column:
    """Return the comma-separated names of the SQL conditions that are true, or null if none are."""
    name_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return expr(f"nullif(concat_ws(',', {name_exprs}), '')")


def too_long_columns(table: CapturedTable) -> Column:
    return _matching_condition_names(
        {name: f"length({name}) > {limit}" for name, limit in table.sink_limits.items()}
    )


def fits(table: CapturedTable) -> Column:
    """Check that every string in a sink row is within its column's length limit."""
    checks = (
        f"({name} IS NULL OR length({name}) <= {limit})"
        for name, limit in table.sink_limits.items()
    )
    return expr(" AND ".join(checks))


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two structs, or null if all match.

    The comparison is null-safe, and NaN equals NaN.
    """
    return _matching_condition_names(
        {name: f"NOT ({left}.{name} <=> {right}.{name})" for name in columns}
    )
