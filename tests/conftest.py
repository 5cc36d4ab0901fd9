"""Shared Spark session and raw zone fixtures."""

import os
from pathlib import Path

import pytest

from coursemill.operators.skew import PART_ROWS_SETTING
from coursemill.session import build_session, temporary_settings
from tests.support.awkward import generate_edge_case_tables
from tests.support.zones import write_zone


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The inputs are tiny, so the JVM's optimising compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_zone():
    """Return the path to generated tables large enough to evaluate estimates and models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_zone(tmp_path_factory):
    return write_zone(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_zone(tmp_path_factory):
    return write_zone(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_at_scale(spark):
    """Force large-scale code paths on small inputs: shuffle joins, key salting and splitting."""
    settings = {PART_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def foreign_time_zone(spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield
