"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallymill.session import start_session
from tests.messy_tables import SCHEMAS, write_messy_tables
from tests.support import plans_of_large_tables, write_table


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    """Directory of small tables with many nulls, duplicates, conflicts and malformed values."""
    return write_messy_tables(spark, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        write_table(spark, data_dir, name, schema, [])
    return str(data_dir)


@pytest.fixture
def as_on_a_cluster(spark):
    with plans_of_large_tables(spark):
        yield


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
