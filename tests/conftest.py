"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    """Sample dataset with about 600 users."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample dataset with about 6,000 users, enough to evaluate a model."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Synthetic dataset with nulls, duplicates, boundary dates, extreme values and one skewed user key."""
    return made_up_shop.write(
        tmp_path_factory.mktemp("awkward"), **made_up_shop.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def quiet_dir(tmp_path_factory):
    """The edge-case dataset's users, submissions and scores, with no fact rows or export lines."""
    tables = made_up_shop.generate_edge_case_tables()
    selected_tables = {
        name: tables[name]
        for name in ("user_profiles", "submissions", "outside_scores")
    }
    return made_up_shop.write(tmp_path_factory.mktemp("quiet"), **selected_tables)


@pytest.fixture
def out(tmp_path):
    """Path to an output directory that does not exist yet."""
    return str(tmp_path / "out")
