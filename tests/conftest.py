"""Shared fixtures for the Spark session and the fleet test datasets."""

import os
from pathlib import Path

import pytest

from meterspark.session import create_session, settings
from tests.support.odd_fleet import SKEW_CONF, write_edge_case_fleet


@pytest.fixture(scope="session")
def spark():
    """Yield a session with an unusual time zone, which must not affect results. Each task gets up to two attempts."""
    session = create_session(
        "local[4, 2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
            "spark.buffer.pageSize": "512k",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    """Return the path to a dataset of 100 households with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory) -> str:
    """Write a small fleet in which nearly every row is an edge case, and return its path."""
    return write_edge_case_fleet(tmp_path_factory.mktemp("odd fleet"))


@pytest.fixture
def crowded(spark):
    """Configure the session to treat the edge-case fleet's larger sites as skewed."""
    with settings(spark, SKEW_CONF):
        yield


@pytest.fixture(params=["sample_fleet", "odd_fleet"])
def any_fleet(request) -> str:
    """Parametrize a test over both fleets, applying the skew settings to the edge-case fleet."""
    if request.param == "odd_fleet":
        request.getfixturevalue("crowded")
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path) -> str:
    """Return a temporary output path for published tables."""
    return str(tmp_path / "my target")
