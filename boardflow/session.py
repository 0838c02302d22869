"""Spark session setup and helpers for materializing intermediate tables in shared storage."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from boardflow.files import StagingPath, Folder

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def build_session(
    app_name: str, master: str | None = None, **overrides: str
) -> SparkSession:
    """Get or create a session with this library's defaults. Set cluster size and packages through spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A load or micro-batch overflows Spark's default 100-class codegen cache, and each stream gets its own class
        # loader. These two settings let each batch reuse the code compiled by the previous batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **overrides}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors reach, named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="boardflow-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_output_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder for a job with no explicit output path."""
    path = get_shared_folder(spark).child(f"{label}-{uuid.uuid4().hex}")
    log.info("%s goes to %s", label, path)
    return path


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .filter("false")
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action on the returned DataFrame computes without an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def write_and_count(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> int:
    """Write rows to a new Parquet folder and return the row count."""
    rows, observation = observe_metrics(rows, rows=count("*"))
    rows.write.partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete tables materialized within the block on exit, so they do not accumulate in a long-running stream."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a Parquet table in the shared folder and read it back to avoid recomputation.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size statistics for join
    planning. It is deleted when the enclosing `temporary_tables` block exits, or otherwise at application exit.
    """
    with _new_table_path(rows.sparkSession) as path:
        return _read_back(rows, path)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and return the resulting DataFrame and its row count."""
    rows, observation = observe_metrics(rows, rows=count("*"))
    return materialize(rows), observation.get["rows"]


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and clean up its intermediate files.

    Each step's shuffle files are deleted once its table is written. The intermediate tables are deleted once the
    final result is written.
    """
    with _new_table_path(spark) as path, temporary_tables(), setting(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        return _read_back(build_df(), path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def _new_table_path(spark: SparkSession) -> Iterator[str]:
    staging = StagingPath(get_shared_folder(spark), "stage")
    cleanup_stack = _cleanup.get()
    if cleanup_stack:
        cleanup_stack.enter_context(staging)
    yield staging.path
    if not cleanup_stack:
        staging.discard_on_exit()


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
