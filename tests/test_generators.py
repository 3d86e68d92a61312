"""Generated tables: same rows under any partitioning, values inside their ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from weft.sources.generate import distinct_values, generate_retail, generate_social, generate_spatial


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_social_is_partition_independent(spark):
    a = generate_social(spark, 40, 90, 300, seed=11, key_range=60, copy_rate=0.1, partitions=1)
    b = generate_social(spark, 40, 90, 300, seed=11, key_range=60, copy_rate=0.1, partitions=9)
    for x, y in zip(a, b):
        assert _rows(x) == _rows(y)
    profiles, friendships, log = a
    assert profiles.select("id").distinct().count() == 40
    assert friendships.count() == 90
    assert log.select("access_id").distinct().count() == 300
    assert log.count() > 300                                   # some visits delivered twice
    copies = log.groupBy(*log.columns).count().where("count > 1").count()
    assert copies == log.count() - 300                         # copies are whole-row equal
    bounds = log.agg(F.min("by_who"), F.max("what_page")).first()
    assert bounds[0] >= 1 and bounds[1] <= 60


def test_other_seed_differs(spark):
    a = generate_social(spark, 20, 20, 20, seed=1)[2]
    b = generate_social(spark, 20, 20, 20, seed=2)[2]
    assert _rows(a) != _rows(b)


def test_spatial_ranges(spark):
    points, rects = generate_spatial(spark, 500, 200, seed=3, extent=1000, max_side=50)
    p = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    assert p[0] >= 0 and p[1] <= 1000 and p[2] >= 0 and p[3] <= 1000
    bad = rects.where("x1 > x2 or y1 > y2 or x2 - x1 > 50 or y2 - y1 > 50 or x2 > 1000")
    assert bad.count() == 0
    assert rects.select("rect_id").distinct().count() == 200
    assert _rows(generate_spatial(spark, 50, 20, 3, partitions=1)[1]) == \
        _rows(generate_spatial(spark, 50, 20, 3, partitions=5)[1])


def test_retail_keys_exist(spark):
    customers, tx = generate_retail(spark, 30, 400, seed=5, total=(10.0, 20.0))
    assert tx.join(customers, tx.cust_id == customers.id, "left_anti").count() == 0
    t = tx.agg(F.min("total"), F.max("total")).first()
    assert float(t[0]) >= 10.0 and float(t[1]) <= 20.0
    assert dict(tx.dtypes)["total"] == "decimal(12,2)"


def test_jobs_scale_from_a_folder(spark, sf_dir, tmp_path):
    from weft.plans import generate as jobs
    from weft.plans.common import RunFolder
    from weft.sources.tables import read_table
    out = RunFolder(spark, "gen-test", str(tmp_path / "retail"))
    summary = {r["table_name"]: r for r in
               jobs.run_generate_retail(spark, sf_dir, scale=0.5, seed=9, out=out).collect()}
    for name in ("customers", "transactions"):
        source = read_table(spark, sf_dir, name).count()
        assert summary[name]["n_rows"] == max(1, round(source * 0.5))
        assert summary[name]["n_keys"] == summary[name]["n_rows"]
    tx = spark.read.parquet(out.path("transactions"))
    customers = spark.read.parquet(out.path("customers"))
    assert tx.join(customers, tx.cust_id == customers.id, "left_anti").count() == 0


def test_every_value_of_a_long_list_can_occur(spark):
    hobbies = spark.range(10_000).select(F.concat(F.lit("hobby "), F.col("id")).alias("hobby"))
    values = distinct_values(hobbies.union(hobbies).repartition(7), F.col("hobby"))
    numbered = values.chunks.orderBy("chunk").select(F.explode("values")).toPandas()["col"].tolist()
    assert values.count == 10_000 and numbered == sorted(r["hobby"] for r in hobbies.collect())
    profiles, friendships, _ = generate_social(spark, 250_000, 20_000, 1, hobbies=values, words=values)
    assert profiles.select("hobby").distinct().count() == 10_000
    drawn = profiles.groupBy("hobby").count().agg(F.min("count"), F.max("count")).first()
    assert drawn[0] >= 3 and drawn[1] <= 70
    words = friendships.select(F.explode(F.regexp_extract_all("description", F.lit(r"obby (\d+)"), 1)).alias("n"))
    assert words.distinct().count() > 9_900
