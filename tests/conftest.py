"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets and the small
``odd`` set comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test table sets")
    return root.rstrip("/")


def table_folder(name: str) -> str:
    return f"{data_root()}/{name}"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("roadstats-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Reports go under the shared checkpoint folder; a local run without
    # one gets a fresh folder of its own.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="roadstats-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir():
    """A fresh output folder for one test."""
    return tempfile.mkdtemp(prefix="roadstats-out-")
