"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from riskframe.session import build_session
from tests import made_up
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_option(spark):
    """Set Spark SQL options for one test and restore them afterwards."""
    original_values = {}

    def set_option(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(session_option):
    """Disable AQE partition coalescing so that small inputs still exercise cross-partition logic."""
    session_option("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory, data_dir) -> str:
    return made_up.create_noisy_copy(data_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def narrow_dir(tmp_path_factory, tiny_dir) -> str:
    return made_up.write_narrow_tables(tiny_dir, tmp_path_factory.mktemp("narrow"))
