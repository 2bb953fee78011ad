"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from latentrec.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.made_up_tables import make_edge_case_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def cramped(configure):
    """Lower the size limits so that small tables exercise the large-scale code paths."""
    no_broadcast_conf = {
        MAX_BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    configure({MAX_GROUP_ROWS: 24, **no_broadcast_conf})


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request):
    if request.param == "cramped":
        request.getfixturevalue("cramped")


@pytest.fixture(params=["given", "odd-cramped", "empty"])
def any_dir(request) -> str:
    """Parametrize over the standard tables, edge-case tables with low limits, and empty tables."""
    if request.param == "odd-cramped":
        request.getfixturevalue("cramped")
    fixture_names = {
        "given": "data_dir",
        "odd-cramped": "odd_dir",
        "empty": "empty_dir",
    }
    return request.getfixturevalue(fixture_names[request.param])
