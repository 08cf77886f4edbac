"""Shared fixtures: one local Spark session, the test table folders, small record builders."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import SparkSession

from wordtide.sources.topic import RECORD_SCHEMA

# Spark hands timestamps to Python as naive local times; pin the process to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

UTC = dt.timezone.utc
# Base instant of hand-built fixtures: 2024-01-01 00:00:00 UTC (naive, UTC).
BASE = dt.datetime(2024, 1, 1)


def at(ms: int) -> dt.datetime:
    """The fixture time ``ms`` milliseconds after the base instant."""
    return BASE + dt.timedelta(milliseconds=ms)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def record(value, ms=0, *, partition=0, offset=0, key=b"src-1", topic="text-lines-in", when=None):
    """One topic record; ``value`` may be str (encoded as UTF-8), bytes or None."""
    if isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, str):
        key = key.encode("utf-8")
    ts = when if when is not None else at(ms)
    return (key, value, topic, partition, offset, ts, 0, None)


@pytest.fixture(scope="session")
def make_records(spark):
    def build(rows):
        return spark.createDataFrame(rows, RECORD_SCHEMA)
    return build
