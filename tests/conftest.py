"""Shared fixtures: a single Spark session and the snapshots used as job inputs."""

import os
from pathlib import Path

import pytest

from stridelake.session import SHARED_FOLDER_SETTING, build_session
from stridelake.sources.lake import Lake
from stridelake.sources.warehouse import Warehouse
from tests import odd_tables
from tests.samples import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.default.parallelism": "3",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_snapshot(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_snapshot", "medium_snapshot"])
def larger_snapshot(request):
    """Provide the edge-case snapshot, then one large enough for meaningful estimates and models."""
    return request.getfixturevalue(request.param)
