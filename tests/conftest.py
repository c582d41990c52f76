"""Shared fixtures for the local Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from playtally.session import get_or_create_session
from tests.builders import write_folder
from tests.messy import messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = get_or_create_session("playtally tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy():
    return messy_tables()


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))
