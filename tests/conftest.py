"""Shared fixtures: a session-scoped local SparkSession and the datasets under TEST_DATA_DIR."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from boardflow.operators.skew import HOT_KEY_ROWS_CONF
from boardflow.session import build_session
from tests.unruly import write_edge_case_dataset

# Tests run many short jobs, for which the optimizing JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {JVM_OPTIONS}",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("boardflow-tests", "local[4]", **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return dataset_path("sf0.1")


@pytest.fixture(scope="session")
def unruly_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(spark, tmp_path_factory.mktemp("unruly"))


@pytest.fixture(params=["medium", "unruly"])
def any_data(request: pytest.FixtureRequest) -> str:
    """Run a test on the medium dataset, and on the edge-case dataset with hot-key splitting."""
    if request.param == "unruly":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Set Spark config values for one test and unset them on teardown."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def hot_keys(configure: Callable[[str, object], None]) -> None:
    """Lower the hot-key threshold so that even tiny inputs trigger splitting."""
    configure(HOT_KEY_ROWS_CONF, 1)


@pytest.fixture(params=["whole_keys", "split_keys"])
def both_layouts(request: pytest.FixtureRequest) -> None:
    """Run a test with and without hot-key splitting."""
    if request.param == "split_keys":
        request.getfixturevalue("hot_keys")
