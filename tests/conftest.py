"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pulsekit.session import CHECKPOINT_DIR_KEY, configure


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pulsekit-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pulsekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.files.maxPartitionBytes", str(1 << 20))
        .config("spark.sql.files.openCostInBytes", str(64 << 10))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config(CHECKPOINT_DIR_KEY, os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="pulsekit-run-")
