from __future__ import annotations

import os
import sys

import pytest

from gaugeline import schemas
from gaugeline.runtime import build_session
from gaugeline.sources.store import create_working_copy
from tests.awkward import write_edge_case_dataset
from tests.support import time_at, write_dataset

# The tests run thousands of tiny jobs, so tune the JVM for startup time over peak throughput.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    _JVM_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Yield a SparkSession with task retries and a DST time zone; neither should affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_dataset(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dataset("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dataset("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def equipment_dir(spark, tmp_path_factory) -> str:
    """Write one plant, one asset, temperature (ID 1) and humidity (ID 2) sensors, and a reading."""
    tables = {
        schemas.PLANTS: [(1, "North")],
        schemas.ASSETS: [(1, 1, "Press", "PRESS")],
        schemas.SENSORS: [(1, 1, "TEMPERATURA", "C"), (2, 1, "UMIDADE", "PCT")],
        schemas.READINGS: [(10, 1, time_at(0), 80.0)],
    }
    return write_dataset(tmp_path_factory.mktemp("equipment"), tables)


@pytest.fixture
def store(spark, equipment_dir):
    return create_working_copy(spark, equipment_dir, *schemas.CORE_TABLES)
