"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("sandflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sandflow-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root()}/odd"


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="sandflow-test-")
