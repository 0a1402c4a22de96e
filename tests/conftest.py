"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import write_extracts, create_spark_session
from tests.odd_rows import EDGE_CASE_EXTRACTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with create_spark_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Six months of sales and feed data, with about 1,000 transactions."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A dataset ten times the size of `small_dir`, large enough to measure model accuracy."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("odd"), **EDGE_CASE_EXTRACTS)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset with one registered retailer and all other extracts empty."""
    extracts = {name: [] for name in EDGE_CASE_EXTRACTS} | {
        "retailers": [(1, "north", "V1")]
    }
    return write_extracts(tmp_path_factory.mktemp("empty"), **extracts)


@pytest.fixture
def inbox(spark: SparkSession, tmp_path) -> str:
    """Per-test directory for input extracts."""
    return str(tmp_path / "inbox")


@pytest.fixture
def target(tmp_path) -> str:
    """Per-test directory for job output."""
    return str(tmp_path / "target")


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
