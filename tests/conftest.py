"""Session-scoped fixtures for the Spark session and the shared test tables."""

import pytest
from pyspark.sql import SparkSession
from reelrank.session import build_session
from reelrank.sources import state
from tests.support import get_shared_tables_dir


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR to compare whole jobs on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a daylight saving time zone far from UTC, to catch results that depend on the time zone."""
    session = build_session(
        "reelrank tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def tables(request) -> str:
    """Return the directory of the shared test tables."""
    return get_shared_tables_dir(request.config.getoption("--scale"))
