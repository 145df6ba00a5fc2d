"""Shared Spark session and the datasets that every job is tested against."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward,empty",
        help="sets of tables to run the jobs on: awkward, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with a large UTC offset to expose time zone dependencies in jobs."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture
def data_dir(request):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
