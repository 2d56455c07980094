"""Shared fixtures: one local Spark session and the snapshot folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` snapshots comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from snapshot_rows import data_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetgrowth-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fleetgrowth-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")
