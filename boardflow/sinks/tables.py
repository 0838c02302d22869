"""Table definitions and hash bucketing built on Spark's partitioned writes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from boardflow.files import Folder
from boardflow.session import create_empty_df, write_and_count

# Session config for the target average bucket size, which determines how much a single-key lookup or update reads.
BUCKET_BYTES_CONF = "spark.boardflow.bucketBytes"
_DEFAULT_BUCKET_BYTES = 128 << 20
# Cap the bucket count to keep a table's folder list short. At the cap, buckets grow beyond the target size.
_MAX_BUCKETS = 4096
BUCKET_COLUMN = "_bucket"


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_CONF, str(_DEFAULT_BUCKET_BYTES)))
    return min(max(math.ceil(size_bytes / bucket_bytes), 1), _MAX_BUCKETS)


@dataclass(frozen=True)
class Table:
    """A table whose rows are looked up and upserted by `key`, which need not be unique.

    Rows are hash-bucketed on `bucket_by`, which defaults to all key columns for unpartitioned tables. A table with
    no bucket columns acts as a log: rows are appended to the last bucket, which colocates recent rows and avoids a
    shuffle.
    """

    name: str
    columns: StructType | str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.bucket_by is None:
            object.__setattr__(self, "bucket_by", () if self.partition_by else self.key)

    @cached_property
    def schema(self) -> StructType:
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )

    def definition(self) -> dict:
        layout_cols = {
            attr: list(getattr(self, attr))
            for attr in ("key", "partition_by", "bucket_by")
        }
        return {"columns": self.schema.jsonValue(), **layout_cols}

    @classmethod
    def defined_by(cls, name: str, definition: dict) -> Table:
        return cls(
            name,
            **{**definition, "columns": StructType.fromJson(definition["columns"])},
        )

    def buckets_of(self, df: DataFrame | None, num_buckets: int) -> list[int]:
        """Return the bucket IDs that the rows of `df` hash to, or all IDs if the bucket columns are unavailable."""
        if (
            df is None
            or num_buckets == 1
            or not self.bucket_by
            or not set(self.bucket_by) <= set(df.columns)
        ):
            return list(range(num_buckets))
        return sorted(
            bucket_id
            for (bucket_id,) in df.select(self._bucket(num_buckets))
            .distinct()
            .collect()
        )

    def scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(*paths)
        return reduce(DataFrame.union, map(reader.parquet, paths)).select(
            *self.schema.names
        )

    def write(
        self, df: DataFrame, path: str, num_buckets: int
    ) -> tuple[int, dict[int, str]]:
        """Write `df` into buckets. Return the row count and a mapping from bucket ID to folder suffix under `path`."""
        df = df.to(self.schema)
        if num_buckets == 1 or not self.bucket_by:
            return write_and_count(df, path, self.partition_by), {num_buckets - 1: ""}
        bucketed_df = df.withColumn(BUCKET_COLUMN, self._bucket(num_buckets)).hint(
            "rebalance", BUCKET_COLUMN
        )
        row_count = write_and_count(
            bucketed_df.sortWithinPartitions(BUCKET_COLUMN, *self.key),
            path,
            (BUCKET_COLUMN,),
        )
        bucket_dirs = Folder(df.sparkSession, path).names(f"{BUCKET_COLUMN}=*")
        return row_count, {
            int(name.partition("=")[2]): f"/{name}" for name in bucket_dirs
        }

    def _bucket(self, num_buckets: int) -> Column:
        bucket_cols = (
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        )
        return pmod(xxhash64(*bucket_cols), lit(num_buckets))
