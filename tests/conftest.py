"""Shared fixtures: one local Spark session and the sample catalogs.

The folder holding the sample catalogs (``sf0.001``, ``sf0.01``, ...) comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from reelhouse.session import DEFAULT_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sample catalogs")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelhouse-test-")
    builder = (SparkSession.builder.master("local[*]").appName("reelhouse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.default.parallelism", "8")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "8g"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """The smallest sample catalog."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    """The 0.01 sample catalog."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """A small catalog full of NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reelhouse-run-")
