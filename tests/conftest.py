"""Shared fixtures: one local Spark session, table folders and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from hirestack.session import build_session
from hirestack.sources.schema import SCHEMAS


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hirestack-test-")
    session = build_session(
        "local[8]", 8, "hirestack-tests",
        extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
               "spark.hirestack.workDir": os.path.join(scratch, "work"),
               "spark.driver.memory": "8g"},
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "ckpt"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
