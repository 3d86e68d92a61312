"""Results worked out by hand for rows that are easy to lose or change."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weft import schemas
from weft.operators import social
from weft.sources import generate
from weft.streaming import access


def test_visits_in_any_id_order_count_once(spark, tmp_path):
    table, landing, checkpoint = (os.path.join(tmp_path, x) for x in ("visits", "landing", "checkpoint"))
    for turn, ids in enumerate(([5_000_000], [10, 5_000_001, 5_000_000])):
        rows = spark.createDataFrame([(i, 1, 1, "view", 5) for i in ids], schemas.ACCESS_LOG)
        rows.write.parquet(os.path.join(landing, f"chunk={turn}"))
        access.dedup_access(spark, landing, table, checkpoint, state_partitions=2)
    got = sorted(r["access_id"] for r in access.read_dedup_access(spark, table).collect())
    assert got == [10, 5_000_000, 5_000_001]


def test_values_to_draw_from_leave_out_nulls(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "v string")
    found = generate.distinct_values(df, df["v"])
    assert found.count == 2 and [r["values"] for r in found.chunks.collect()] == [["a", "b"]]
    assert generate.distinct_values(df.where("false"), df["v"]).count == 0


def test_generated_rectangles_have_an_area(spark):
    _, rects = generate.generate_spatial(spark, 1, 5000, extent=30)
    assert rects.where("x1 < 1 OR x1 >= x2 OR x2 > 30 OR y1 < 1 OR y1 >= y2 OR y2 > 30").count() == 0


def test_nationality_ignores_case_of_special_letters(spark):
    rows = [("Al", "Belſan", "chess"), ("Bo", "BELSAN", "golf"), ("Cy", " belsan", "tennis")]
    profiles = spark.createDataFrame(rows, "name string, nationality string, hobby string")
    assert sorted(r["name"] for r in social.profiles_by_nationality(profiles, "belsan").collect()) == ["Al", "Bo"]


def test_interrupted_ingest_restarts(spark, sf_dir, tmp_path):
    from weft.plans.common import RunFolder
    from weft.plans.social import run_access_log_ingest
    (tmp_path / "visits" / "v-000001").mkdir(parents=True)  # left by a write that was cut short
    out = RunFolder(spark, "ingest", str(tmp_path))
    first = run_access_log_ingest(spark, sf_dir, out).count()
    assert first > 0 and run_access_log_ingest(spark, sf_dir, out).count() == first


def test_long_award_year_of_digits_is_no_problem(spark):
    from weft.operators.documents import bad_award_years
    rows = spark.createDataFrame([("1", [("a", "99999999999", "b"), ("a", "19x", "b"), ("a", None, "b")])],
                                 "id string, awards array<struct<award:string,year:string,by:string>>")
    assert [r["year"] for r in bad_award_years(rows).collect()] == ["19x"]


def test_nested_field_of_a_missing_document(spark):
    from weft.operators.documents import set_field
    rows = spark.createDataFrame([("1", None), ("2", ("a", "b")), ("3", None)],
                                 "id string, name struct<first:string,aka:string>")
    got = set_field(rows, F.col("id") < "3", "name.aka", F.lit("z")).collect()
    assert [r["name"] and tuple(r["name"]) for r in sorted(got)] == [(None, "z"), ("a", "z"), None]
