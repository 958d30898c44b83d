"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from docforge.session import build_session
from docforge.sources.schemas import SCHEMAS
from tests import awkward_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "docforge tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Update shuffle metrics as soon as each task finishes.
            "spark.ui.liveUpdate.period": "0",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def generated_tables(scale):
    """Return the path to the generated dataset for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small():
    """Path to the smallest generated dataset."""
    return generated_tables("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Path to a generated dataset large enough to evaluate estimates and models."""
    return generated_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a dataset with a few edge-case rows per table."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def output(tmp_path):
    """Temporary path for job output."""
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield
