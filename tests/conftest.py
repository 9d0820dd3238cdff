"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from churnscope.session import build_session
from churnscope.sources.schemas import RAW_TABLES


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="churnscope-test-ckpt-")
    session = build_session(
        "local[4]",
        app_name="churnscope-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """A folder of raw tables: a generated scale and a small copy with dirty rows."""
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(data_dir: str) -> duckdb.DuckDBPyConnection:
        if data_dir not in cache:
            cache[data_dir] = duck_over(data_dir)
        return cache[data_dir]

    return get
