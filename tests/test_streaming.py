"""Streaming jobs stopped and restarted over files that arrive in access_id order.

The access-log rows are made up for the test: ids 1..40 with re-delivered
copies, and visits whose time lies far below that of earlier ids.
"""

from __future__ import annotations

import os

import pytest

from weft import schemas
from weft.streaming import access

GAP = 100
WIDTH = 1000


def _rows():
    rows = []
    for i in range(1, 41):
        t = 5000 + 37 * i if i % 7 else 10 * i          # every 7th visit is very late
        kind = [" View", "like", None, "LIKE ", "view"][i % 5]
        rows.append((i, i % 4, 100 + i % 6, kind, t))
    return rows


def _land(spark, landing, rows, name):
    df = spark.createDataFrame(rows, schemas.ACCESS_LOG).coalesce(1)
    df.write.parquet(os.path.join(landing, name))


@pytest.fixture()
def run_folder(tmp_path):
    return str(tmp_path)


def _drive(spark, root, start):
    rows = _rows()
    landing = os.path.join(root, "landing")
    checkpoint = os.path.join(root, "checkpoint")
    _land(spark, landing, rows[:10] + rows[5:8], "chunk=0")         # copies inside a batch
    _land(spark, landing, rows[10:20], "chunk=1")
    start(landing, checkpoint)
    _land(spark, landing, rows[:4], "chunk=2")                       # re-delivered after restart
    _land(spark, landing, rows[20:], "chunk=3")
    start(landing, checkpoint)
    return rows


def test_dedup_access_survives_restart(spark, run_folder):
    table = os.path.join(run_folder, "visits")
    rows = _drive(spark, run_folder, lambda src, ck: access.dedup_access(
        spark, src, table, ck, files_per_batch=1))
    got = sorted(tuple(r) for r in access.read_dedup_access(spark, table).collect())
    assert got == sorted(rows)


def test_window_and_type_counts(spark, run_folder):
    counts = os.path.join(run_folder, "counts")
    types = os.path.join(run_folder, "types")
    rows = _drive(spark, os.path.join(run_folder, "a"), lambda src, ck: access.page_window_counts(
        spark, src, counts, ck, WIDTH, files_per_batch=1))
    _drive(spark, os.path.join(run_folder, "b"), lambda src, ck: access.access_type_counts(
        spark, src, types, ck, files_per_batch=1))
    want = {}
    for _, _, page, _, t in rows:
        key = (t - t % WIDTH, page)
        want[key] = want.get(key, 0) + 1
    got = {(r[0], r[1]): r[2] for r in access.read_page_window_counts(spark, counts).collect()}
    assert got == want
    kinds = {}
    for _, _, _, kind, _ in rows:
        key = kind.strip().lower() if kind is not None else None
        kinds[key] = kinds.get(key, 0) + 1
    got_kinds = {r[0]: r[1] for r in access.read_access_type_counts(spark, types).collect()}
    assert got_kinds == kinds


def test_sessions_and_top_pages(spark, run_folder):
    from test_sessions import brute_sessions
    cells = os.path.join(run_folder, "cells")
    top = os.path.join(run_folder, "top")
    profiles = spark.createDataFrame([(i, f"p{i}") for i in range(99, 105)], "id bigint, name string")
    rows = _drive(spark, os.path.join(run_folder, "a"), lambda src, ck: access.session_cells(
        spark, src, cells, ck, GAP, files_per_batch=1))
    _drive(spark, os.path.join(run_folder, "b"), lambda src, ck: access.top_pages(
        spark, src, profiles, top, ck, k=3, files_per_batch=1))
    got = sorted(tuple(r) for r in access.read_user_sessions(spark, cells, GAP).collect())
    assert got == brute_sessions([(r[1], r[4]) for r in rows], GAP)
    visits = {}
    for r in rows:
        visits[r[2]] = visits.get(r[2], 0) + 1
    ranked = sorted(((i, f"p{i}", visits.get(i, 0)) for i in range(99, 105)),
                    key=lambda r: (-r[2], r[0]))[:3]
    got_top = access.read_top_pages(spark, top, profiles, 3).collect()
    assert sorted(tuple(r) for r in got_top) == sorted(ranked)


def test_compacted_changelog_reads_the_same(spark, run_folder):
    counts = os.path.join(run_folder, "counts")
    runs = []

    def start(src, ck):
        access.page_window_counts(spark, src, counts, ck, WIDTH, files_per_batch=1)
        if not runs:                                   # compact after the first run only
            assert access.compact_changelog(spark, counts, "page_window_counts") is not None
        runs.append(1)

    rows = _drive(spark, run_folder, start)
    want = {}
    for _, _, page, _, t in rows:
        key = (t - t % WIDTH, page)
        want[key] = want.get(key, 0) + 1
    got = {(r[0], r[1]): r[2] for r in access.read_page_window_counts(spark, counts).collect()}
    assert got == want
    access.compact_changelog(spark, counts, "page_window_counts")
    again = {(r[0], r[1]): r[2] for r in access.read_page_window_counts(spark, counts).collect()}
    assert again == want


def test_continuous_query_processes_everything(spark, run_folder):
    counts = os.path.join(run_folder, "types")
    landing = os.path.join(run_folder, "landing")
    rows = _rows()
    _land(spark, landing, rows[:25], "chunk=0")
    query = access.access_type_counts(spark, landing, counts, os.path.join(run_folder, "ck"),
                                      once=False)
    try:
        query.processAllAvailable()
        _land(spark, landing, rows[25:] + rows[:3], "chunk=1")
        query.processAllAvailable()
    finally:
        query.stop()
    kinds = {}
    for _, _, _, kind, _ in rows:
        key = kind.strip().lower() if kind is not None else None
        kinds[key] = kinds.get(key, 0) + 1
    assert {r[0]: r[1] for r in access.read_access_type_counts(spark, counts).collect()} == kinds


def test_state_partitions_set_for_the_query_only(spark, run_folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    counts = os.path.join(run_folder, "types")
    checkpoint = os.path.join(run_folder, "ck")
    _land(spark, os.path.join(run_folder, "landing"), _rows(), "chunk=0")
    access.access_type_counts(spark, os.path.join(run_folder, "landing"), counts, checkpoint,
                              state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with open(os.path.join(checkpoint, "offsets", "0")) as f:
        assert '"spark.sql.shuffle.partitions":"3"' in f.read()
    assert access.read_access_type_counts(spark, counts).count() > 0


@pytest.mark.parametrize("job", ["session_cells", "page_window_counts", "top_pages", "dedup_access", "access_type_counts"])
def test_what_a_stream_remembers_lies_in_files_not_in_memory(spark, run_folder, job):
    landing, checkpoint = os.path.join(run_folder, "landing"), os.path.join(run_folder, "ck")
    _land(spark, landing, _rows(), "chunk=0")
    people = [spark.createDataFrame([(100, "p")], "id bigint, name string")] if job == "top_pages" else []
    getattr(access, job)(spark, landing, *people, os.path.join(run_folder, "out"), checkpoint)
    assert not os.path.exists(os.path.join(checkpoint, "state"))
