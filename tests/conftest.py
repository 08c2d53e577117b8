"""Shared fixtures: one local Spark session and the test tables folder.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("castdesk-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="castdesk-tests-")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("castdesk.model.backend", "extractive")
    yield session
    session.stop()
