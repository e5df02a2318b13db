"""Shared fixtures: one local Spark session and a scratch folder.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Python workers import the library too, wherever the tests are started
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="mailpulse-tests-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("mailpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch_dir, "checkpoints"))
        .config("spark.local.dir", os.path.join(scratch_dir, "spark-local"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
