"""Properties that must hold between operators, on the small tables and on
rows the tests build (points on edges, repeated points, empty rectangles)."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from weft.operators import clustering, density, social
from weft.sources.tables import read_table


def _brute_join(points, rects):
    out = []
    for rid, x1, y1, x2, y2 in rects:
        for x, y in points:
            if x1 <= x <= x2 and y1 <= y <= y2:
                out.append((rid, x, y))
    return sorted(out)


def test_cell_counts_add_up(spark, odd_dir):
    points = read_table(spark, odd_dir, "points")
    counts = density.cell_counts(points)
    # The grid covers [0, 10000] on both axes, edges included.
    inside = points.where(F.col("x").between(0, 10000) & F.col("y").between(0, 10000)).count()
    assert counts.agg(F.sum("n")).first()[0] == inside


def test_kmeans_cost_never_rises(spark, sf_dir):
    points = read_table(spark, sf_dir, "points")
    cents = clustering.collect_centroids(read_table(spark, sf_dir, "centroids"))
    costs = []
    for _ in range(4):
        frame = clustering.centroid_frame(spark, cents)
        costs.append(clustering.kmeans_cost(points, frame).first()["cost"])
        cents = clustering.step(points, cents)
    assert all(b <= a + 1e-6 * max(1.0, a) for a, b in zip(costs, costs[1:]))


def test_visited_plus_unvisited_is_all_friends(spark, sf_dir):
    profiles = read_table(spark, sf_dir, "profiles")
    friendships = read_table(spark, sf_dir, "friendships")
    log = read_table(spark, sf_dir, "access_log")
    visited = (social.visited_friends(friendships, log).groupBy(F.col("person_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("v")))
    unvisited = social.unvisited_friends(profiles, friendships, log)
    distinct = (friendships.select("person_id", "friend_id").distinct()
                .groupBy(F.col("person_id").alias("id")).agg(F.count(F.lit(1)).alias("d")))
    joined = (profiles.select("id").join(visited, "id", "left").join(unvisited, "id")
              .join(distinct, "id", "left")
              .where(F.coalesce("v", F.lit(0)) + F.col("n_unvisited") != F.coalesce("d", F.lit(0))))
    assert joined.count() == 0


def test_top_pages_order_and_ties(spark, sf_dir):
    profiles = read_table(spark, sf_dir, "profiles")
    log = read_table(spark, sf_dir, "access_log")
    rows = social.top_pages(profiles, log).collect()
    keys = [(-r["n_accesses"], r["id"]) for r in rows]
    assert len(rows) == 10 and keys == sorted(keys)


def test_data_folder_from_environment():
    assert os.environ.get("TEST_DATA_DIR")


def test_find_path_equal_and_find_in_table(spark):
    from weft.operators import documents as docs_ops
    # Made-up person documents with a nested name.
    rows = [("1", ("Ann", None, "Lee"), "Dr"), ("2", ("Ann", "A", "Lee"), "Prof"),
            ("3", None, "Dr"), ("10", ("Bo", None, "Ng"), None)]
    docs = spark.createDataFrame(rows, "id string, name struct<first:string,aka:string,last:string>, "
                                       "title string")
    whole = docs_ops.find_path_equal(docs, "name", {"first": "Ann", "last": "Lee"})
    assert [r["id"] for r in whole.collect()] == ["1"]
    assert docs_ops.find_path_equal(docs, "name", {"first": "Ann", "x": 1}).count() == 0
    assert sorted(r["id"] for r in docs_ops.find_path_equal(docs, "name.first", "Ann").collect()) \
        == ["1", "2"]
    assert [r["id"] for r in docs_ops.find_path_equal(docs, "title", "Dr", first=True).collect()] \
        == ["1"]
    titles = spark.createDataFrame([("Dr",), (None,)], "t string")
    assert sorted(r["id"] for r in docs_ops.find_in(docs, "title", titles).collect()) == ["1", "3"]


def test_updates_on_first_match_only(spark):
    from weft.operators import documents as docs_ops
    # Made-up documents; ids sort numerically before other ids.
    rows = [("10", "Dr", ["a"]), ("9", "Dr", None), ("x", "Dr", ["b"]), ("2", "Prof", [])]
    docs = spark.createDataFrame(rows, "id string, title string, contribs array<string>")
    is_dr = F.col("title") == "Dr"
    kept = sorted(r["id"] for r in docs_ops.delete_documents(docs, is_dr, first=True).collect())
    assert kept == ["10", "2", "x"]
    pushed = {r["id"]: r["contribs"] for r in
              docs_ops.push_element(docs, is_dr, "contribs", "z", first=True).collect()}
    assert pushed == {"10": ["a"], "9": ["z"], "x": ["b"], "2": []}
    marked = {r["id"]: r["note"] for r in
              docs_ops.set_field(docs, is_dr, "note", F.lit("y"), first=True).collect()}
    assert marked == {"10": None, "9": "y", "x": None, "2": None}
    assert docs_ops.delete_documents(docs, is_dr).count() == 1


def test_regex_find_is_unanchored(spark, sf_dir):
    import re

    from weft.operators import documents as docs_ops
    docs = docs_ops.load_people(read_table(spark, sf_dir, "people"))
    rows = docs.select("id", "name").collect()
    for pattern in ("Jo*", "^Jo"):
        want = {r["id"] for r in rows
                if r["name"] is not None and r["name"]["first"] is not None
                and re.search(pattern, r["name"]["first"])}
        got = sorted(docs_ops.find_regex_sorted(docs, pattern).collect(), key=lambda r: r["pos"])
        assert {r["id"] for r in got} == want
        assert [r["pos"] for r in got] == list(range(1, len(got) + 1))
        lasts = [(r["name"]["last"] is not None, r["name"]["last"] or "") for r in got]
        assert lasts == sorted(lasts)


def test_kmeans_job_resumes_to_the_same_answer(spark, sf_dir, tmp_path):
    from weft.plans import clustering as jobs
    from weft.sources.snapshots import read_current
    points = read_table(spark, sf_dir, "points")
    init = read_table(spark, sf_dir, "centroids")
    whole = jobs.kmeans_job(points, init, str(tmp_path / "whole")).collect()
    stopped = str(tmp_path / "stopped")
    jobs.kmeans_job(points, init, stopped, stop_after=2)
    assert not os.path.exists(os.path.join(stopped, "labelled"))
    # What saves that were cut short leave behind.
    os.makedirs(os.path.join(stopped, "centroids", "iteration-0003"))
    os.makedirs(os.path.join(stopped, "labelled", "v-000001"))
    resumed = jobs.kmeans_job(points, init, stopped).collect()
    a = sorted((r["cluster_id"], r["center"][0], r["center"][1], r["iteration"]) for r in whole)
    b = sorted((r["cluster_id"], r["center"][0], r["center"][1], r["iteration"]) for r in resumed)
    assert [(c, i) for c, _, _, i in a] == [(c, i) for c, _, _, i in b]
    assert all(abs(p[1] - q[1]) < 1e-9 and abs(p[2] - q[2]) < 1e-9 for p, q in zip(a, b))
    labels = read_current(spark, os.path.join(stopped, "labelled"))
    assert labels.count() == points.count()


def test_visit_merge_is_idempotent(spark, tmp_path):
    from weft.plans.social import merge_visits_into
    from weft import schemas
    # Made-up visits: the second batch overlaps the first and repeats a copy.
    first = [(i, i % 3, 10 + i % 4, "view", 100 * i) for i in range(1, 21)]
    second = first[15:] + [first[17]] + [(i, 1, 11, "like", 50 * i) for i in range(21, 31)]
    table = str(tmp_path / "visits")
    spark.createDataFrame(first, schemas.ACCESS_LOG).write.parquet(table)
    batch = spark.createDataFrame(second, schemas.ACCESS_LOG)
    merge_visits_into(table, batch)
    merged = merge_visits_into(table, batch)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == sorted(set(first) | set(second))
    empty = spark.createDataFrame([], schemas.ACCESS_LOG)
    assert merge_visits_into(table, empty).count() == 30


def test_birth_year_ignores_session_time_zone(spark, sf_dir):
    from weft.operators import documents as docs_ops
    docs = docs_ops.load_people(read_table(spark, sf_dir, "people"))
    # Instants near New Year in UTC, made up for the test.
    edge = spark.createDataFrame([("e1", "1950-12-31 23:30:00"), ("e2", "1951-01-01 00:30:00"),
                                  ("e3", "1969-12-31 23:59:59")], "id string, t string") \
        .select("id", F.to_utc_timestamp(F.to_timestamp("t"), spark.conf.get("spark.sql.session.timeZone")).alias("birth"))
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            years = {r["id"]: r["birth_year"] for r in docs_ops.derive_year(edge).collect()}
            counts = sorted(map(tuple, docs_ops.count_by_year(docs).collect()), key=repr)
            results.append((years, counts))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0][0] == {"e1": 1950, "e2": 1951, "e3": 1969}
    assert all(r == results[0] for r in results)


@pytest.mark.parametrize("k", [1, 8, 700])
def test_nearest_centroids_and_steps_against_all_distances(spark, sf_dir, k):
    points = read_table(spark, sf_dir, "points")
    cents = [*clustering.random_centroids(k, 5), (k + 1, 7300.0, 1250.0), (k + 2, 7300.0, 1250.0)]
    rows = np.array(points.collect(), np.float64)
    places = np.array([c[1:] for c in cents])
    distance = ((rows[:, None, :] - places[None, :, :])**2).sum(axis=2)
    first = distance.argmin(axis=1)  # of equal ones, the smaller id
    want = sorted((x, y, cents[i][0]) for (x, y), i in zip(rows.tolist(), first))
    assert sorted(map(tuple, clustering.assign(points, cents).select("x", "y", "cluster_id").collect())) == want
    means = [(cents[i][0], *rows[first == i].mean(axis=0)) for i in np.unique(first)]
    for got in (clustering.step(points, cents), clustering.GriddedPoints(points).step(cents)):
        assert np.allclose(got, means, rtol=1e-12)
    cost = clustering.kmeans_cost(points, clustering.centroid_frame(spark, cents)).first()["cost"]
    assert np.isclose(cost, distance.min(axis=1).sum(), rtol=1e-12)


def test_kmeans_of_few_and_no_points(spark):
    points = spark.createDataFrame([(5, 5), (5, 5), (5, 5)], "x bigint, y bigint")
    cents = [(1, 0.0, 0.0), (2, 9.0, 9.0)]
    assert clustering.run(points, cents, 5, 0.0).centroids == [(2, 5.0, 5.0)]
    assert clustering.run(points.where("false"), cents, 5, 0.0).centroids == []
    assert clustering.assign(points.where("false"), cents).count() == 0


def _plain_walk(parent: dict) -> list[tuple]:
    """(node, ancestor, level) by following the parent links one by one."""
    out = []
    for node in parent:
        above, level = parent[node], 1
        while above is not None:
            out.append((node, above, level))
            above, level = parent.get(above), level + 1
    return sorted(out)
