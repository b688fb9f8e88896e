"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from matinee.session import build_session
from matinee.sources.workspace import CHECKPOINT_OPTION, scope
from tests.awkward import write_edge_case_tables, write_empty_tables

TEST_OPTIONS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "8",
    # Far from UTC, to expose any result that depends on the session time zone.
    "spark.sql.session.timeZone": "Asia/Tokyo",
}


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = build_session(
        "matinee tests",
        {**TEST_OPTIONS, CHECKPOINT_OPTION: str(tmp_path_factory.mktemp("shared"))},
    )
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    """Yield the shared Spark session and remove the test's intermediate tables on teardown."""
    with scope(session):
        yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(session, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(session, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)
