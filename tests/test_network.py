"""Graph and region jobs against brute force, on small rows made up for the tests."""

from __future__ import annotations

import pytest
from weft.operators.density import hotspot_regions
from weft.operators.documents import documents_from_tables, relational_tables
from weft.schemas import RAW_PEOPLE

FRIENDS = [(i, i + 1) for i in range(10, 40)] + [(50, 51), (52, 51), (51, 50), (7, 7), (50, 51), (99, 10)]
PEOPLE = [7, 8, 10, 50]


def _tables(spark):
    return (spark.createDataFrame([(i,) for i in PEOPLE], "id bigint"),
            spark.createDataFrame(FRIENDS, "person_id bigint, friend_id bigint"))


def test_touching_crowded_cells_form_one_region(spark):
    spots = [(5, 5), (25, 25), (45, 5), (10000, 10000)]  # three cells that touch, one far corner
    points = spark.createDataFrame([p for p in spots for _ in range(10)] + [(5000, 5000), (-1, 3)],
                                   "x bigint, y bigint")
    got = sorted(tuple(r) for r in hotspot_regions(points, factor=20000).collect())
    assert got == [(500, 1, 10, 10000, 10000, 10000, 10000), (249002, 3, 30, 5, 5, 45, 25)]
    assert hotspot_regions(points.limit(0)).collect() == []


def test_flat_tables_rebuild_the_documents(spark):
    name = ("Ada", "B", None)
    rows = [("1", name, "Dr", None, None, ["x", None, "x"], [("a", " 1999 ", "b"), None, (None, None, None)]),
            ("2", None, None, None, None, [], []), ("3", (None, None, None), None, None, None, None, None)]
    docs = spark.createDataFrame(rows, RAW_PEOPLE)
    again = documents_from_tables(*relational_tables(docs))
    assert sorted(again.collect()) == sorted(docs.collect())
