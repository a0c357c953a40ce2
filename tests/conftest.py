import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_tables
from tests.support.brute_force import InMemoryTables
from tests.support.running import LOW_LIMIT_CONF


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to check the jobs on",
    )
    parser.addoption(
        "--seed", type=int, default=0, help="varies the made-up awkward tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        # A time zone with a fractional-hour offset exposes jobs that confuse local time with UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session config for a single test."""
    overridden_keys = set()

    def set_conf(settings: dict) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tight_limits(configure):
    configure(LOW_LIMIT_CONF)


@pytest.fixture(params=["default_limits", "tight_limits"])
def either_limits(request, configure):
    configure(LOW_LIMIT_CONF if request.param == "tight_limits" else {})


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, request) -> InMemoryTables:
    return InMemoryTables(
        write_edge_case_tables(
            tmp_path_factory.mktemp("awkward"), request.config.getoption("--seed")
        )
    )
