"""Shared fixtures for the local Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import LARGE_SCALE_CONF, write_datasets
from tests.odd_data import generate_edge_case_datasets
from tripgrid import build_session
from tripgrid.scaling.settings import overriding


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session with a large UTC offset to expose time zone dependencies."""
    session = build_session(
        "tripgrid-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Force small inputs through the code paths used for large datasets."""
    with overriding(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request) -> None:
    """Run a test with both the default and the ``at_scale`` configuration."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of sample datasets with 2,000 stored trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of sample datasets with 20,000 stored trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small datasets with nulls, ties, duplicates and boundary values."""
    return write_datasets(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty datasets."""
    return write_datasets(tmp_path_factory.mktemp("empty"))
