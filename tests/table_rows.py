"""Helpers of the tests: the sample tables and a comparer of result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

TABLES = ["profiles", "friendships", "access_log", "customers", "transactions", "points",
          "rectangles", "centroids", "people", "tree_nodes", "record_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, (int, decimal.Decimal)):
        return (1, decimal.Decimal(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (1, decimal.Decimal(repr(round(value, 6))))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, value.isoformat())
    if hasattr(value, "asDict"):
        return (5, tuple(sorted((k, _norm(v)) for k, v in value.asDict().items())))
    if isinstance(value, (list, tuple)):
        return (4, tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return (5, tuple(sorted((k, _norm(v)) for k, v in value.items())))
    return (6, str(value))


def normalise_rows(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_rows, ordered: bool = False):
    """Compare a Spark result with rows from DuckDB as multisets (or in order)."""
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
            [tuple(_norm(v) for v in r) for r in want]
    else:
        assert normalise_rows(got) == normalise_rows(want)
