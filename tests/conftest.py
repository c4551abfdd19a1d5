"""Shared fixtures for the Spark session, config overrides and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_options(spark):
    """Set Spark config options for one test. Teardown unsets them, so they must not already be set."""
    overrides = {}

    def apply_options(options):
        overrides.update(options)
        for key, value in options.items():
            spark.conf.set(key, value)

    yield apply_options
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def set_limits(set_options):
    """Lower the library's size limits for one test, so that small inputs exercise the large-input code paths."""
    return lambda **limits: set_options(
        {f"spark.basketcast.{name}": value for name, value in limits.items()}
    )


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
