import os
from pathlib import Path

import pytest

from dealtape.session import build_session
from tests.support.expected import LandedTables
from tests.support.made_up import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes any timestamp that is not handled as timezone-naive.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("dealtape-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    return LandedTables(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small synthetic edge-case tables with ties, boundary values, nulls and malformed payloads."""
    return LandedTables(write_edge_case_tables(tmp_path_factory.mktemp("odd-tables")))
