"""Generator jobs: new tables shaped like the ones in a data folder, ``scale`` times as large.

Row counts and id and time ranges are measured on the folder's tables with Spark
aggregations, and every distinct nationality, hobby, access type and word of these
tables can occur in the new ones.  The generated tables are written to a fresh output
folder, and the job returns one summary row per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.plans.common import RunFolder, load
from weft.sources.generate import (Values, distinct_values, generate_retail, generate_social,
                                   generate_spatial)
from weft.sources.writers import write_table


def _scaled(n: int, scale: float) -> int:
    return max(1, int(round(n * scale)))


def _summary(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct(key).alias("n_keys"),
                    F.min(key).cast("string").alias("min_key"),
                    F.max(key).cast("string").alias("max_key"))
             for name, (df, key) in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _values(df: DataFrame, column: Column) -> Values | None:
    """All distinct values of ``column``; None if there are none."""
    found = distinct_values(df, column)
    return found if found.count else None


def _words(df: DataFrame, column: str) -> Values | None:
    token = F.explode(F.split(F.lower(F.col(column)), r"\s+"))
    return _values(df.select(token.alias("w")).where(F.col("w") != ""), F.col("w"))


def run_generate_social(spark: SparkSession, folder: str, scale: float = 1.0,
                        seed: int = 1, out: RunFolder | None = None) -> DataFrame:
    """Profiles, friendships and access log like the folder's, ``scale`` times the rows."""
    profiles, friendships, log = load(spark, folder, "profiles", "friendships", "access_log")
    p = profiles.agg(F.count(F.lit(1)).alias("n")).first()
    f = friendships.agg(F.count(F.lit(1)).alias("n")).first()
    a = log.agg(F.count_distinct("access_id").alias("n"), F.count(F.lit(1)).alias("rows"),
                F.greatest(F.max("by_who"), F.max("what_page")).alias("keys"),
                F.max("access_time").alias("t")).first()
    nations = profiles.where(F.col("nationality").isNotNull() & F.col("country_code").isNotNull())
    tables = generate_social(
        spark, _scaled(p["n"], scale), _scaled(f["n"], scale), _scaled(a["n"], scale), seed,
        key_range=_scaled(a["keys"] or p["n"], scale), max_time=int(a["t"] or 1_000_000),
        nationalities=_values(nations, F.struct("nationality", "country_code")),
        hobbies=_values(profiles, F.col("hobby")), access_types=_values(log, F.col("access_type")),
        words=_words(friendships, "description"),
        copy_rate=(a["rows"] - a["n"]) / a["n"] if a["n"] else 0.0)
    out = out or RunFolder(spark, "generate_social")
    written = {name: write_table(df, out.path(name))
               for name, df in zip(("profiles", "friendships", "access_log"), tables)}
    return _summary({"profiles": (written["profiles"], "id"),
                     "friendships": (written["friendships"], "rel_id"),
                     "access_log": (written["access_log"], "access_id")})


def run_generate_spatial(spark: SparkSession, folder: str, scale: float = 1.0,
                         seed: int = 1, out: RunFolder | None = None) -> DataFrame:
    """Points and rectangles like the folder's, ``scale`` times as many."""
    points, rects = load(spark, folder, "points", "rectangles")
    p = points.agg(F.count(F.lit(1)).alias("n"),
                   F.greatest(F.max("x"), F.max("y")).alias("extent")).first()
    r = rects.agg(F.count(F.lit(1)).alias("n"),
                  F.greatest(F.max(F.col("x2") - F.col("x1")),
                             F.max(F.col("y2") - F.col("y1"))).alias("side")).first()
    extent = int(p["extent"] or 10000)
    tables = generate_spatial(spark, _scaled(p["n"], scale), _scaled(r["n"], scale), seed,
                              extent=extent, max_side=max(1, int(r["side"] or extent // 20)))
    out = out or RunFolder(spark, "generate_spatial")
    pts = write_table(tables[0], out.path("points"))
    rcs = write_table(tables[1], out.path("rectangles"))
    return _summary({"points": (pts.select(F.struct("x", "y").alias("xy")), "xy"),
                     "rectangles": (rcs, "rect_id")})


def run_generate_retail(spark: SparkSession, folder: str, scale: float = 1.0,
                        seed: int = 1, out: RunFolder | None = None) -> DataFrame:
    """Customers and transactions like the folder's, ``scale`` times the rows."""
    customers, transactions = load(spark, folder, "customers", "transactions")
    c = customers.agg(F.count(F.lit(1)).alias("n"), F.min("age").alias("a0"),
                      F.max("age").alias("a1"), F.min("country_code").alias("c0"),
                      F.max("country_code").alias("c1"), F.min("salary").alias("s0"),
                      F.max("salary").alias("s1")).first()
    t = transactions.agg(F.count(F.lit(1)).alias("n"), F.min("total").alias("t0"),
                         F.max("total").alias("t1"), F.min("num_items").alias("i0"),
                         F.max("num_items").alias("i1")).first()
    tables = generate_retail(
        spark, _scaled(c["n"], scale), _scaled(t["n"], scale), seed,
        ages=(c["a0"] or 10, c["a1"] or 70), countries=(c["c0"] or 1, c["c1"] or 10),
        salary=(float(c["s0"] or 100), float(c["s1"] or 10000)),
        total=(float(t["t0"] or 10), float(t["t1"] or 1000)),
        items=(t["i0"] or 1, t["i1"] or 10), words=_words(transactions, "description"))
    out = out or RunFolder(spark, "generate_retail")
    cus = write_table(tables[0], out.path("customers"))
    trs = write_table(tables[1], out.path("transactions"))
    return _summary({"customers": (cus, "id"), "transactions": (trs, "trans_id")})
