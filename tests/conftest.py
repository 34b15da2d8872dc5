"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastegrid.plans import sizing
from tastegrid.session import scoped_settings
from tastegrid.sources.store import VersionedStore
from tests import made_up_tables

# Task sizes small enough for a few thousand rows to exercise every code path for heavy ids and large tables.
TINY_TASK_SETTINGS = {
    sizing.BLOCK_RATINGS.setting: "1500",
    sizing.HEAVY_RATINGS.setting: "100",
    sizing.WINDOW_ROWS.setting: "7",
    sizing.TILE_VECTORS.setting: "50",
    sizing.FINISH_LINKS.setting: "15",
    sizing.UNSPLIT_BYTES.setting: "1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large UTC offset and daylight saving time expose results that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*, 2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> VersionedStore:
    return VersionedStore(spark, str(tmp_path / "output"))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    with scoped_settings(spark, TINY_TASK_SETTINGS):
        yield


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_tables.write(
        tmp_path_factory.mktemp("awkward"), **made_up_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over sample data, skewed and dirty data (with tiny task sizes), and empty tables."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_dir")
