"""Jobs on the friendship network as a whole, and reports that run over all social tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import network, social
from weft.plans import social as social_jobs
from weft.plans.common import RunFolder, load
from weft.sources.writers import write_table


def run_friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of people connected through any chain of friendships."""
    return network.friend_communities(*load(spark, folder, "profiles", "friendships"))


FRIEND_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT person_id AS p, friend_id AS f FROM friendships
           WHERE person_id <> friend_id),
c AS (SELECT a.p AS id, b.f AS suggested_id, count(*) AS n_common
      FROM f a JOIN f b ON b.p = a.f
      WHERE a.p <> b.f AND a.p IN (SELECT id FROM profiles) AND b.f IN (SELECT id FROM profiles)
        AND NOT EXISTS (SELECT 1 FROM f WHERE f.p = a.p AND f.f = b.f)
      GROUP BY a.p, b.f)
SELECT *, row_number() OVER (PARTITION BY id ORDER BY n_common DESC, suggested_id) AS rank
FROM c QUALIFY rank <= 10
"""


def run_friend_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every profile, the people it does not list whom most of its friends list."""
    return network.friend_suggestions(*load(spark, folder, "profiles", "friendships"), k)


def run_influence_scores(spark: SparkSession, folder: str, damping: float = 0.85,
                         n_iter: int = 20) -> DataFrame:
    """Everyone's influence: being listed by influential people counts for more."""
    return network.influence_scores(*load(spark, folder, "profiles", "friendships"), damping, n_iter)


PAGE_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM access_log),
s AS (SELECT by_who, what_page AS from_page, lead(what_page) OVER (
        PARTITION BY by_who ORDER BY access_time, access_id) AS to_page FROM v)
SELECT from_page, to_page, count(*) AS n_steps, count(DISTINCT by_who) AS n_visitors
FROM s WHERE to_page IS NOT NULL GROUP BY from_page, to_page
"""


def run_page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often visitors went from one page directly to another."""
    return network.page_transitions(*load(spark, folder, "access_log"))


def _reference_sql(table: str, column: str, target: str) -> str:
    missing = f"{column} NOT IN (SELECT id FROM {target})"
    return (f"SELECT '{table}.{column}' AS reference, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {missing}) AS n_dangling, "
            f"count(DISTINCT {column}) FILTER (WHERE {missing}) AS n_missing_ids "
            f"FROM (SELECT DISTINCT * FROM {table}) t")


REFERENCES = [("friendships", "person_id", "profiles"), ("friendships", "friend_id", "profiles"),
              ("access_log", "by_who", "profiles"), ("access_log", "what_page", "profiles"),
              ("transactions", "cust_id", "customers")]
DANGLING_REFERENCES_SQL = " UNION ALL ".join(_reference_sql(*r) for r in REFERENCES)


def run_dangling_references(spark: SparkSession, folder: str,
                            out: RunFolder | None = None) -> DataFrame:
    """Rows that point to a missing profile or customer, per reference; writes the missing ids."""
    names = ["profiles", "friendships", "access_log", "customers", "transactions"]
    tables = dict(zip(names, load(spark, folder, *names)))
    tables["access_log"] = social.unique_visits(tables["access_log"])
    out = out or RunFolder(spark, "dangling_references")
    counts = write_table(reduce(DataFrame.union, [
        network.reference_counts(tables[table], column, tables[target], f"{table}.{column}")
        for table, column, target in REFERENCES]), out.path("ids"))
    write_table(counts.where("missing").select("reference", "id", "n"), out.path("missing_ids"))
    every = spark.createDataFrame([(f"{table}.{column}", 0, False) for table, column, _ in REFERENCES],
                                  "reference string, n bigint, missing boolean")
    return counts.select("reference", "n", "missing").union(every).groupBy("reference").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("n_dangling"),
        F.count_if("missing").alias("n_missing_ids"))


# Each query of the report with the column whose total it shows.
REPORT = [("profiles_by_nationality", None), ("nationality_counts", "n"),
          ("top_pages", "n_accesses"), ("friend_counts", "n_listed"), ("access_stats", "n_accesses"),
          ("unvisited_friends", "n_unvisited"), ("short_lived_users", "span"),
          ("popular_users", "degree")]
SOCIAL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT {i} AS query, '{name}' AS output, count(*) AS n_rows, "
    f"{f'coalesce(sum({total}), 0)' if total else 'NULL'} AS total "
    f"FROM ({getattr(social_jobs, name.upper() + '_SQL')}) q{i}"
    for i, (name, total) in enumerate(REPORT, 1))


def run_social_report(spark: SparkSession, folder: str, out: RunFolder | None = None) -> DataFrame:
    """Eight social queries, each result written under its own name, and a control sheet."""
    profiles, friendships, log = load(spark, folder, "profiles", "friendships", "access_log")
    out = out or RunFolder(spark, "social_report")
    results = {
        "profiles_by_nationality": social.profiles_by_nationality(profiles),
        "nationality_counts": social.nationality_counts(profiles),
        "top_pages": social.top_pages(profiles, log),
        "friend_counts": social.friend_counts(profiles, friendships),
        "access_stats": social.access_stats(profiles, log),
        "unvisited_friends": social.unvisited_friends(profiles, friendships, log),
        "short_lived_users": social.short_lived_users(profiles, log),
        "popular_users": social.popular_users(friendships),
    }
    sheet = []
    for i, (name, column) in enumerate(REPORT, 1):
        total = F.coalesce(F.sum(column), F.lit(0)) if column else F.lit(None)
        sheet.append(write_table(results[name], out.path(name)).agg(
            F.lit(i).alias("query"), F.lit(name).alias("output"), F.count(F.lit(1)).alias("n_rows"),
            total.cast("bigint").alias("total")))
    return reduce(DataFrame.union, sheet)


FRIEND_CLOSENESS_SQL = """
WITH e AS (SELECT person_id AS a, friend_id AS b FROM friendships WHERE person_id <> friend_id
           UNION SELECT friend_id, person_id FROM friendships WHERE person_id <> friend_id),
d AS (SELECT a AS id, count(*) AS n FROM e GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS n FROM e x JOIN e y ON x.a = y.a AND x.b < y.b
      JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a),
p AS (SELECT id FROM profiles UNION SELECT person_id FROM friendships UNION SELECT friend_id FROM friendships)
SELECT p.id, coalesce(d.n, 0) AS n_connected, coalesce(t.n, 0) AS n_links,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS closeness
FROM p LEFT JOIN d ON d.id = p.id LEFT JOIN t ON t.id = p.id
"""


def run_friend_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """For everyone, the share of pairs of their friends who are friends themselves."""
    return network.friend_closeness(*load(spark, folder, "profiles", "friendships"))


PAGE_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT person_id AS id, friend_id AS via FROM friendships WHERE person_id <> friend_id),
v AS (SELECT DISTINCT by_who, what_page FROM access_log),
c AS (SELECT f.id, v.what_page AS page_id, count(*) AS n_friends FROM f JOIN v ON v.by_who = f.via
      WHERE f.id <> v.what_page AND f.id IN (SELECT id FROM profiles)
        AND v.what_page IN (SELECT id FROM profiles)
        AND NOT EXISTS (SELECT 1 FROM v o WHERE o.by_who = f.id AND o.what_page = v.what_page)
      GROUP BY f.id, v.what_page)
SELECT *, row_number() OVER (PARTITION BY id ORDER BY n_friends DESC, page_id) AS rank FROM c QUALIFY rank <= 10
"""


def run_page_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every profile, the pages it never visited that most of its friends did."""
    return network.page_suggestions(*load(spark, folder, "profiles", "friendships", "access_log"), k)


def run_degrees_of_separation(spark: SparkSession, folder: str, max_hops: int = 6) -> DataFrame:
    """Estimated pairs of people within one, two, and up to ``max_hops`` friendships."""
    return network.degrees_of_separation(*load(spark, folder, "profiles", "friendships"), max_hops)
