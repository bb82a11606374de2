"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from retrolens.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.getbasetemp()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("retrolens tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_folder):
    """Path to a dataset of about 150 people and 500 labelled cases."""
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_folder):
    """Path to a dataset of about 1,500 people and 5,000 labelled cases."""
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to synthetic edge-case tables with nulls, ties, duplicates and special characters in names."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to mimic a cluster, where every table exceeds the broadcast threshold."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
