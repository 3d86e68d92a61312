"""Queries whose answer is an estimate or a file job, checked against
brute-force answers on the small tables or on rows the tests build."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weft import schemas
from weft.operators import clustering as km
from weft.operators import social
from weft.plans import clustering
from weft.sources.tables import read_table


def test_approx_distinct_close_to_exact(spark, sf_dir):
    log = read_table(spark, sf_dir, "access_log")
    est = {r[0]: r[1] for r in social.approx_distinct_pages_per_user(log).collect()}
    exact = {r[0]: r[1] for r in log.groupBy("by_who")
             .agg(F.count_distinct("what_page")).collect()}
    assert est.keys() == exact.keys()
    # Within three standard errors (rsd 0.02) on large sets; small sets are
    # estimated by linear counting, where a few register collisions are normal.
    assert all(abs(est[k] - exact[k]) <= max(3.0, 0.06 * exact[k]) for k in exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert sum(errors) / len(errors) <= 0.02


def test_approx_quantiles_have_the_right_rank(spark, sf_dir):
    log = read_table(spark, sf_dir, "access_log")
    got = {r["q"]: r["value"] for r in social.approx_visit_count_quantiles(log).collect()}
    counts = sorted(r[0] for r in social.unique_visits(log).groupBy("by_who").count()
                    .select("count").collect())
    n = len(counts)
    for q, v in got.items():
        at_most = sum(1 for c in counts if c <= v) / n
        below = sum(1 for c in counts if c < v) / n
        assert below - 0.01 <= q <= at_most + 0.01


def test_random_init_is_seeded_and_lowers_cost(spark, sf_dir):
    first = sorted(tuple(r["center"]) for r in clustering.run_kmeans_random_init(spark, sf_dir).collect())
    again = sorted(tuple(r["center"]) for r in clustering.run_kmeans_random_init(spark, sf_dir).collect())
    assert first == again
    seeds = km.random_centroids(8, 42)
    assert all(0 <= x <= 9999 and 0 <= y <= 9999 for _, x, y in seeds)
    points = read_table(spark, sf_dir, "points")
    start = km.kmeans_cost(points, km.centroid_frame(spark, seeds)).first()["cost"]
    final = km.kmeans_cost(points, clustering.run_kmeans_random_init(spark, sf_dir)).first()["cost"]
    assert final <= start


def _record_lines(spark, folder, rows):
    df = spark.createDataFrame(rows, schemas.RECORD_LINES)
    df.write.parquet(os.path.join(folder, "record_lines.parquet"))


def test_each_number_of_clusters_is_a_run_of_its_own(spark, sf_dir):
    points, seeds = (read_table(spark, sf_dir, name) for name in ("points", "centroids"))
    got = {r["k"]: r for r in km.compare_k(points, seeds, [1, 3, 8]).collect()}
    for k in (3, 8):
        out = km.run(points, sorted(km.collect_centroids(seeds))[:k], 20, 1.0)
        cost = km.kmeans_cost(points, km.centroid_frame(spark, out.centroids)).first()["cost"]
        assert (got[k]["iteration"], got[k]["n_clusters"]) == (out.iterations, len(out.centroids))
        assert abs(got[k]["cost"] - cost) <= 1e-9 * cost
    spread = points.agg(F.var_pop("x") + F.var_pop("y"), F.count("*")).first()
    assert abs(got[1]["cost"] - spread[0] * spread[1]) <= 1e-6 * got[1]["cost"]
