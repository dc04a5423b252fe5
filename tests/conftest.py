"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from shelfwise.session import SPARK_CONFIG
from tests import awkward_tables

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions", "-XX:+UseParallelGC -XX:MetaspaceSize=512m"
        )
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A fractional UTC offset (+05:30) exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir():
    """Return the directory of the synthetic web shop dataset at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the directory of the synthetic web shop dataset at scale factor 0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the small, handcrafted edge-case tables and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
