"""Shared helpers for the corpus operators: reading tables, building row keys, and applying Python UDFs to text.

All operators handle edge cases the same way. Null text is treated as empty. Ids may be null or duplicated, and
each input row gets its own result. An output column replaces any input column of the same name, while operators
that only filter or edit documents pass the other columns through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    inline,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from boardflow.sources.dataset import table_path

_BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a dataset's `documents`, `pages`, `benchmark` or `labels` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def bytes_or_empty(column: str) -> Column:
    return text_or_empty(column).cast("binary")


def fingerprint(*columns: str) -> Column:
    """Hash the columns with SHA-256, truncated to 16 bytes. Null hashes differently from any non-null value."""
    digests = (
        coalesce(sha2(col(name).cast("string"), 256), lit("-")) for name in columns
    )
    return unhex(substring(sha2(concat(*digests), 256), 1, 32))


def document_key() -> Column:
    """Build a join key that is uniformly distributed and never null, regardless of the document ids."""
    return fingerprint("doc_id", "text").alias("row_key")


def join_document_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join the documents to `results_df`, which must have at most one row per `row_key`."""
    join_key = "row_key"
    while join_key in map(str.lower, docs.columns):
        join_key = f"_{join_key}"
    result_columns = results_df.drop("row_key").columns
    keyed_df = docs.withColumn(join_key, document_key()).drop(*result_columns)
    return keyed_df.join(
        results_df.withColumnRenamed("row_key", join_key), join_key, "left"
    ).drop(join_key)


def filter_documents(
    docs: DataFrame, filter_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents selected by `filter_func` with their original columns, dropping any that it adds."""
    return filter_func(
        docs.select("doc_id", "text", struct("*").alias("document"))
    ).select("document.*")


def with_row_results(
    df: DataFrame, func: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Apply `func` to each row's inputs and add the result columns in `schema`. The first input must be binary."""
    result_type = to_arrow_type(StructType.fromDDL(schema))

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), result_type
        )

    return with_batch_results(df, compute_batch, schema, *inputs)


def with_batch_results(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    *inputs: Column,
    batch_size: int = _BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to Arrow arrays of the inputs and add the result columns in `schema`.

    Other columns stay in the JVM. Each call receives about `batch_size` bytes or list elements of the first input,
    and at least one full row.
    """

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first = batch.field(0)
            sizes = (
                pc.list_value_length(first)
                if pa.types.is_list(first.type)
                else pc.binary_length(first)
            )
            chunk_ids = (
                np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // batch_size
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            ):
                yield func(*batch[start:end].flatten())

    _limit_arrow_batch_size(df.sparkSession)
    arguments = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    # Wrap the UDF in a generator so the optimizer does not copy it into downstream filters and evaluate it twice.
    return df.drop(*StructType.fromDDL(schema).names).select(
        "*", inline(F.array(compute_columns(arguments)))
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    At Spark's default of 64 MB, the JVM and Python copies use hundreds of MB of off-heap memory per executor. The
    setting is read at execution time, so it must stay set on the session. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)
