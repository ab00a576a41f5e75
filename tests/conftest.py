"""Shared fixtures: one local Spark session, the test-data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from coverlens.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[8]",
        "coverlens-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalise_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(got, want, context: str = "") -> None:
    g = normalise_rows(got)
    w = normalise_rows(want)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"{context}: {len(g)} rows vs {len(w)} expected\n only in result: {only_g}\n only in expected: {only_w}"
        )
