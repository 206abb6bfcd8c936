"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from tests.support.rough_logs import generate_dirty_logs
from tests.support.sessions import key_splitting_session
from tests.support.tables import write_tables
from touchline.session import build_session

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def split_spark(spark):
    """Return a session that treats even low-volume keys as hot, to exercise every skew-handling path."""
    return key_splitting_session(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("rough"), generate_dirty_logs(seed=1))
