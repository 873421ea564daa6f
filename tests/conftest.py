"""Shared fixtures: one local Spark session in UTC, and the test tables folder.

The tables folder comes from the environment variable TEST_DATA_DIR, which names the folder
holding ``sf0.001``, ``sf0.01`` and ``sf0.1``. There is no default.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_tables_dir(request) -> str:
    """The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    return path


@pytest.fixture(scope="session")
def small_tables_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tessera-case-")


SHUFFLE_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture()
def shuffle_joins(spark):
    """Joins of non-hinted sides go through a shuffle, as they do when both sides are large."""
    old = {k: spark.conf.get(k, None) for k in SHUFFLE_ONLY}
    for k, v in SHUFFLE_ONLY.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
