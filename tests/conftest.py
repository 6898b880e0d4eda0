"""Shared fixtures for the Spark session and sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallybook.session import build_session, session_settings
from tallybook.sinks.tables import TableSet
from tests.books import LedgerBuilder
from tests.support import NO_BROADCAST_SETTINGS, Landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    # The tests run many short jobs, for which the optimising JIT compiler costs more than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_dir}",
        # Use a large UTC offset so that any reliance on the session time zone yields a wrong date.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> Landing:
    """Return an empty landing zone for test input."""
    return Landing(spark, tmp_path / "source")


@pytest.fixture
def books(landing: Landing) -> LedgerBuilder:
    """Return a ledger in ``landing`` with accounts for three teams and no entries."""
    return LedgerBuilder(landing)


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> TableSet:
    """Return an empty target schema for output tables."""
    return TableSet(spark, str(tmp_path / "warehouse"), "stats")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large for a broadcast join."""
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
