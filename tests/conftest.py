"""Shared fixtures: one local Spark session and DuckDB over the same tables.  The folder holding sf0.001, sf0.01 and sf0.1 comes from
the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from table_rows import TABLES, data_root


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


@pytest.fixture(scope="session")
def spark():
    from weft.session import build_session
    scratch = tempfile.mkdtemp(prefix="weft-tests-")
    session = build_session("local[4]", "weft-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck(sf_dir):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    yield con
    con.close()
