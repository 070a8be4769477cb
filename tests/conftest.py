"""Shared fixtures for the Spark session and source table directories."""

import os

import pytest

from relaylens import start_session
from tests import messy_network
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        4,
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # A large, fractional-hour UTC offset exposes any accidental use of local time.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.variant.allowDuplicateKeys": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **messy_network.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
