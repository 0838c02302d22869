"""Realign pipe-delimited rows whose fields were split at embedded commas, when the raw export is unavailable.

Each column's distribution of value shapes is estimated from correctly aligned rows. For a row with extra
fields, the Viterbi algorithm then finds the most likely assignment of one or more adjacent fields to each column.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    element_at,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from boardflow.functions.delimited import bar_fields, name_array, positions_in
from boardflow.functions.text import starts_within
from boardflow.ingest.layout import bind_columns, data_rows, file_blocks
from boardflow.ingest.tracking_load import tracking_header_names, tracking_value
from boardflow.operators.parsing import with_column_no_pushdown
from boardflow.schemas import EVENT_COLUMNS
from boardflow.session import materialize
from boardflow.sources.dataset import read_table

# A value's shape encodes its first character's class, its length bucket, and which of the MARKS it contains.
# The first fragment of a split value retains most of these features.
FIRST_CHARACTER_RANGES = (
    ("0", "9"),
    ("A", "Z"),
    ("a", "z"),
    (" ", " "),
    ("{", "{"),
    ('"', '"'),
)
LENGTH_CLASSES = 5
MARKS = " :/-."
NUM_SHAPES = (len(FIRST_CHARACTER_RANGES) + 1) * LENGTH_CLASSES * 2 ** len(MARKS)

# Columns that commonly contain commas: free text, and bids with a decimal comma.
FREE_TEXT_COLUMNS = (
    "bid",
    "custom_track",
    "dl",
    "dt",
    "ed",
    "rl",
    "ua",
    "utm_campaign",
    "utm_content",
    "utm_term",
)

# Log-odds that a field continues the previous field, or is a trailing field after the last column.
FREE_TEXT_CONTINUATION_SCORE = -2.0
OTHER_CONTINUATION_SCORE = -9.0
TRAILING_FIELD_SCORE = -4.0
# Log-likelihood of any shape in a column that is not in the source table's schema.
UNKNOWN_COLUMN_SCORE = -3.0


def realign_rows(lines: DataFrame) -> DataFrame:
    """Return each data row that has more fields than its header, with the event columns realigned.

    `rejoined_columns` lists the columns merged from multiple fields, `trailing_text` holds unassigned fields,
    and `fit` is the mean log-likelihood per field. Lower scores indicate a greater need for manual review.
    Values are cleaned with the loader's rules, so embedded quotes are preserved.
    """
    header_names = tracking_header_names(col("header"))
    header_metadata = {
        "names": header_names,
        "positions": positions_in(header_names, EVENT_COLUMNS),
        "column_nos": transform(
            header_names,
            lambda name: array_position(name_array(EVENT_COLUMNS), name).cast("int"),
        ),
    }
    continuation_scores = transform(
        "names", lambda _, position: _continuation_log_odds(position)
    )
    blocks = materialize(
        file_blocks(lines)
        .withColumns(header_metadata)
        .withColumn("continues", continuation_scores)
    )
    rows = with_column_no_pushdown(
        data_rows(lines, blocks), "fields", bar_fields(col("line_text"))
    )
    rows = rows.withColumn("surplus", size("fields") - size("names"))
    shapes = transform("fields", _encode_field_shape)
    log_likelihoods = _fit_shape_likelihoods(
        rows.filter("surplus = 0").withColumn("shapes", shapes)
    )

    shifted_rows = with_column_no_pushdown(rows.filter("surplus > 0"), "shapes", shapes)
    return _merge_split_fields(
        with_column_no_pushdown(shifted_rows, "best", _best_alignment(log_likelihoods))
    )


def _merge_split_fields(aligned_rows: DataFrame) -> DataFrame:
    """Merge the fields assigned to each column by the row's `best` alignment."""

    def count_fields(start: Column, position: Column) -> Column:
        end = when(_precedes_trailing_fields(position), start + 1).otherwise(
            size("fields")
        )
        return coalesce(get("best.starts", position + 1), end) - start

    def merge_fields(start: Column, field_count: Column) -> Column:
        # A pipe with a space on both sides is a literal pipe; any other was originally a comma.
        text = regexp_replace(
            array_join(F.slice("fields", start + 1, field_count), "|"),
            r"(?<! )\||\|(?! )",
            ",",
        )
        return when(field_count == 1, get("fields", start)).otherwise(text)

    aligned_rows = aligned_rows.withColumn(
        "widths", transform("best.starts", count_fields)
    )
    values = transform(zip_with("best.starts", "widths", merge_fields), tracking_value)
    merged_column_names = F.filter(
        "names", lambda _, position: get("widths", position) > 1
    )
    trailing_fields = F.slice(
        "fields",
        expr("element_at(best.starts, -1) + element_at(widths, -1) + 1"),
        col("surplus"),
    )
    return bind_columns(aligned_rows, values, EVENT_COLUMNS).select(
        "file_id",
        "line_no",
        col("surplus").alias("surplus_fields"),
        array_join(merged_column_names, ",").alias("rejoined_columns"),
        when(size(trailing_fields) > 0, array_join(trailing_fields, "|")).alias(
            "trailing_text"
        ),
        (col("best.score") / size("fields")).alias("fit"),
        *EVENT_COLUMNS,
    )


def _encode_field_shape(field: Column) -> Column:
    class_matches = (
        when(starts_within(field, *bounds), class_id)
        for class_id, bounds in enumerate(FIRST_CHARACTER_RANGES, 1)
    )
    first_char_class = coalesce(*class_matches, lit(0))
    length_bucket = least(
        log2(octet_length(field) + 1).cast("int"), lit(LENGTH_CLASSES - 1)
    )
    mark_bitmask = sum(
        field.contains(mark).cast("int") * 2**bit for bit, mark in enumerate(MARKS)
    )
    return (first_char_class * LENGTH_CLASSES + length_bucket) * 2 ** len(
        MARKS
    ) + mark_bitmask


def _is_free_text(position: Column) -> Column:
    return get("column_nos", position).isin(
        [EVENT_COLUMNS.index(name) + 1 for name in FREE_TEXT_COLUMNS]
    )


def _precedes_trailing_fields(position: Column) -> Column:
    """Check whether fields after this header position are trailing fields that belong to no column."""
    return (position == size("names") - 1) & ~_is_free_text(position)


def _continuation_log_odds(position: Column) -> Column:
    log_odds = when(_is_free_text(position), FREE_TEXT_CONTINUATION_SCORE).when(
        _precedes_trailing_fields(position), TRAILING_FIELD_SCORE
    )
    return log_odds.otherwise(OTHER_CONTINUATION_SCORE)


def _fit_shape_likelihoods(aligned_rows: DataFrame) -> Column:
    """Estimate log-likelihoods by column number and shape, returned as a fixed-size literal lookup table."""
    shape_counts = (
        aligned_rows.select(inline(arrays_zip("column_nos", "shapes")))
        .groupBy("column_nos", "shapes")
        .count()
    )
    counts = np.zeros((len(EVENT_COLUMNS) + 1, NUM_SHAPES))
    for column_no, shape, count in shape_counts.collect():
        counts[column_no, shape] = count
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_likelihoods = np.log(probabilities + 1e-4)
    log_likelihoods[0] = UNKNOWN_COLUMN_SCORE
    return from_json(
        lit(json.dumps(log_likelihoods.round(2).tolist())), "array<array<double>>"
    )


def _best_alignment(log_likelihoods: Column) -> Column:
    """Return (score, starts) for the most likely alignment; `starts` holds each header position's first field index.

    After each field, there is one Viterbi state per candidate header position, holding the best alignment
    that ends there. The cost is therefore linear in the row length, regardless of the number of embedded commas.
    """

    def get_min_position(field_no: Column) -> Column:
        return greatest(field_no - col("surplus"), lit(-1))

    def extend_path(state: Column, score_delta: Column, starts: Column) -> Column:
        return when(
            state.isNotNull(),
            struct(
                (state["score"] + score_delta).alias("score"), starts.alias("starts")
            ),
        )

    def advance_states(states: Column, field_no: Column) -> Column:
        def select_best_state(position: Column) -> Column:
            previous_state, same_state = (
                get(states, pos - get_min_position(field_no - 1))
                for pos in (position - 1, position)
            )
            log_likelihood = get(
                get(log_likelihoods, get("column_nos", position)),
                get("shapes", field_no),
            )
            new_column_path = extend_path(
                previous_state,
                log_likelihood,
                array_append(previous_state["starts"], field_no),
            )
            continuation_path = extend_path(
                same_state, get("continues", position), same_state["starts"]
            )
            return when(position >= 0, greatest(new_column_path, continuation_path))

        return transform(
            sequence(get_min_position(field_no), least(field_no, size("names") - 1)),
            select_best_state,
        )

    initial_states = expr(
        "CAST(array((0, array())) AS array<struct<score: double, starts: array<int>>>)"
    )
    return element_at(
        aggregate(sequence(lit(0), size("fields") - 1), initial_states, advance_states),
        -1,
    )


def tracking_shifted_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover incoming tracking rows whose fields were split at embedded commas."""
    return realign_rows(read_table(spark, data_dir, "tracking_pipe_lines"))
