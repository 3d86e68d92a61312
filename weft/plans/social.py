"""Social-network jobs: read profiles, friendships and the access log of a
folder, run one operator, write its outputs and return the result.

Each ``*_SQL`` constant states the same result in plain SQL over tables of the
same names; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import social
from weft.operators.sessions import user_sessions, visitor_retention
from weft.plans.common import RunFolder, load
from weft.sources.writers import write_delimited, write_once, write_report, write_table

# Copies of a visit share access_id and every other column, so DISTINCT * is
# the one-row-per-visit view of the log.
_VISITS = "(SELECT DISTINCT * FROM access_log)"

TOP_PAGES_SQL = f"""
WITH c AS (SELECT what_page AS id, count(*) AS n FROM {_VISITS} v GROUP BY what_page)
SELECT p.id, p.name, coalesce(c.n, 0) AS n_accesses
FROM profiles p LEFT JOIN c ON c.id = p.id
ORDER BY n_accesses DESC, p.id LIMIT 10
"""


def run_top_pages(spark: SparkSession, folder: str, k: int = 10, keep_zero: bool = True,
                  out: RunFolder | None = None) -> DataFrame:
    """The ten most visited pages with owner names; writes the ranking as text."""
    profiles, log = load(spark, folder, "profiles", "access_log")
    out = out or RunFolder(spark, "top_pages")
    ranked = write_table(social.top_pages(profiles, log, k, keep_zero), out.path("table"))
    ordered = ranked.orderBy(F.desc("n_accesses"), F.asc("id")).coalesce(1)
    write_report(ordered, out.path("text"), "%d\t%s\t%d", ["id", "name", "n_accesses"])
    return ranked


PROFILES_BY_NATIONALITY_SQL = """
SELECT name, hobby FROM profiles WHERE lower(nationality) = lower('Belvan')
"""


def run_profiles_by_nationality(spark: SparkSession, folder: str, value: str = "Belvan",
                                case_sensitive: bool = False,
                                out: RunFolder | None = None) -> DataFrame:
    """Name and hobby of every profile of one nationality; written as CSV text."""
    (profiles,) = load(spark, folder, "profiles")
    out = out or RunFolder(spark, "profiles_by_nationality")
    result = write_table(social.profiles_by_nationality(profiles, value, case_sensitive),
                         out.path("table"))
    write_delimited(result, out.path("csv"))
    return result


NATIONALITY_COUNTS_SQL = """
SELECT nationality, count(*) AS n FROM profiles GROUP BY nationality
"""


def run_nationality_counts(spark: SparkSession, folder: str,
                           out: RunFolder | None = None) -> DataFrame:
    """Profiles per exact nationality; written as tab-separated text."""
    (profiles,) = load(spark, folder, "profiles")
    out = out or RunFolder(spark, "nationality_counts")
    result = write_table(social.nationality_counts(profiles), out.path("table"))
    write_delimited(result, out.path("tsv"), sep="\t")
    return result


FRIEND_COUNTS_SQL = """
SELECT p.id, p.name, count(f.friend_id) AS n_listed
FROM profiles p LEFT JOIN friendships f ON f.friend_id = p.id
GROUP BY p.id, p.name
"""


def run_friend_counts(spark: SparkSession, folder: str, keep_zero: bool = True,
                      out: RunFolder | None = None) -> DataFrame:
    """Times each profile is listed as friend; name and count written as text."""
    profiles, friendships = load(spark, folder, "profiles", "friendships")
    out = out or RunFolder(spark, "friend_counts")
    result = write_table(social.friend_counts(profiles, friendships, keep_zero), out.path("table"))
    write_delimited(result.select("name", "n_listed"), out.path("text"), sep="\t")
    return result


ACCESS_STATS_SQL = f"""
SELECT p.id, p.name, count(v.access_id) AS n_accesses, count(DISTINCT v.what_page) AS n_pages
FROM profiles p LEFT JOIN {_VISITS} v ON v.by_who = p.id
GROUP BY p.id, p.name
"""


def run_access_stats(spark: SparkSession, folder: str, keep_zero: bool = True) -> DataFrame:
    """Visits and distinct pages per profile."""
    profiles, log = load(spark, folder, "profiles", "access_log")
    return social.access_stats(profiles, log, keep_zero)


UNVISITED_FRIENDS_SQL = """
WITH f AS (SELECT DISTINCT person_id, friend_id FROM friendships),
u AS (
  SELECT person_id, count(*) AS n FROM f
  WHERE NOT EXISTS (SELECT 1 FROM access_log a
                    WHERE a.by_who = f.person_id AND a.what_page = f.friend_id)
  GROUP BY person_id)
SELECT p.id, p.name, coalesce(u.n, 0) AS n_unvisited
FROM profiles p LEFT JOIN u ON u.person_id = p.id
"""


def run_unvisited_friends(spark: SparkSession, folder: str, keep_zero: bool = True) -> DataFrame:
    """Distinct listed friends whose page the person never opened."""
    profiles, friendships, log = load(spark, folder, "profiles", "friendships", "access_log")
    return social.unvisited_friends(profiles, friendships, log, keep_zero)


SHORT_LIVED_USERS_SQL = """
WITH s AS (SELECT by_who, max(access_time) - min(access_time) AS span
           FROM access_log GROUP BY by_who)
SELECT p.id, p.name, coalesce(s.span, 0) AS span
FROM profiles p LEFT JOIN s ON s.by_who = p.id
WHERE coalesce(s.span, 0) < 20000
"""


def run_short_lived_users(spark: SparkSession, folder: str, threshold: int = 20000) -> DataFrame:
    """Profiles active for less than ``threshold`` time units, non-visitors included."""
    profiles, log = load(spark, folder, "profiles", "access_log")
    return social.short_lived_users(profiles, log, threshold)


def _degree_sql(key: str) -> str:
    return f"""
WITH d AS (SELECT {key} AS id, count(*) AS degree FROM friendships GROUP BY {key}),
m AS (SELECT CAST(sum(degree) AS DOUBLE) / count(*) AS avg_degree FROM d)
SELECT d.id, d.degree, m.avg_degree FROM d, m WHERE d.degree > m.avg_degree
"""


POPULAR_USERS_SQL = _degree_sql("friend_id")
SOCIABLE_USERS_SQL = _degree_sql("person_id")


def run_popular_users(spark: SparkSession, folder: str,
                      out: RunFolder | None = None) -> DataFrame:
    """Ids listed more often than average; id and degree written as text."""
    (friendships,) = load(spark, folder, "friendships")
    out = out or RunFolder(spark, "popular_users")
    result = write_table(social.popular_users(friendships), out.path("table"))
    write_delimited(result.select("id", "degree"), out.path("text"), sep="\t")
    return result


def run_sociable_users(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that list more friends than average."""
    (friendships,) = load(spark, folder, "friendships")
    return social.sociable_users(friendships)


DISTINCT_VISITS_SQL = """
SELECT DISTINCT a.by_who AS id, p.name, a.what_page
FROM access_log a JOIN profiles p ON p.id = a.by_who
"""


def run_distinct_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (visitor, page) pairs of known visitors, with the visitor's name."""
    profiles, log = load(spark, folder, "profiles", "access_log")
    return social.distinct_visits(profiles, log)


VISITED_FRIENDS_SQL = """
SELECT person_id, friend_id FROM friendships
INTERSECT
SELECT by_who, what_page FROM access_log
"""


def run_visited_friends(spark: SparkSession, folder: str,
                        out: RunFolder | None = None) -> DataFrame:
    """Friend pairs whose page the person visited; stored as their own output."""
    friendships, log = load(spark, folder, "friendships", "access_log")
    out = out or RunFolder(spark, "visited_friends")
    return write_table(social.visited_friends(friendships, log), out.path("pairs"))


MUTUAL_FRIENDSHIPS_SQL = """
SELECT DISTINCT f.person_id AS id_low, f.friend_id AS id_high
FROM friendships f
WHERE f.person_id < f.friend_id
  AND EXISTS (SELECT 1 FROM friendships g
              WHERE g.person_id = f.friend_id AND g.friend_id = f.person_id)
"""


def run_mutual_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs of ids that list each other."""
    (friendships,) = load(spark, folder, "friendships")
    return social.mutual_friendships(friendships)


IN_DEGREE_DISTRIBUTION_SQL = """
WITH d AS (SELECT p.id, count(f.friend_id) AS degree
           FROM profiles p LEFT JOIN friendships f ON f.friend_id = p.id GROUP BY p.id)
SELECT degree, count(*) AS n_profiles FROM d GROUP BY degree
"""


def run_in_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of profiles per in-degree."""
    profiles, friendships = load(spark, folder, "profiles", "friendships")
    return social.in_degree_distribution(profiles, friendships)


USER_ENGAGEMENT_SUMMARY_SQL = f"""
WITH l AS (SELECT person_id AS id, count(*) AS n FROM friendships GROUP BY person_id),
d AS (SELECT friend_id AS id, count(*) AS n FROM friendships GROUP BY friend_id),
a AS (SELECT by_who AS id, count(*) AS n, count(DISTINCT what_page) AS np,
             max(access_time) - min(access_time) AS span
      FROM {_VISITS} v GROUP BY by_who)
SELECT p.id, p.name, coalesce(l.n, 0) AS n_lists, coalesce(d.n, 0) AS n_listed,
       coalesce(a.n, 0) AS n_accesses, coalesce(a.np, 0) AS n_pages,
       coalesce(a.span, 0) AS span
FROM profiles p LEFT JOIN l ON l.id = p.id LEFT JOIN d ON d.id = p.id
LEFT JOIN a ON a.id = p.id
"""


def run_user_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lists, times listed, visits, distinct pages and span for every profile."""
    profiles, friendships, log = load(spark, folder, "profiles", "friendships", "access_log")
    return social.user_engagement_summary(profiles, friendships, log)


ACCESS_TYPE_COUNTS_SQL = f"""
SELECT lower(trim(access_type)) AS access_type, count(*) AS n
FROM {_VISITS} v GROUP BY lower(trim(access_type))
"""


def run_access_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per normalised access type."""
    (log,) = load(spark, folder, "access_log")
    return social.access_type_counts(log)


def run_approx_distinct_pages_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct pages per visitor (HyperLogLog)."""
    (log,) = load(spark, folder, "access_log")
    return social.approx_distinct_pages_per_user(log)


def run_approx_distinct_visitors_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors per page (HyperLogLog)."""
    (log,) = load(spark, folder, "access_log")
    return social.approx_distinct_visitors_per_page(log)


def run_approx_visit_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visits per visitor."""
    (log,) = load(spark, folder, "access_log")
    return social.approx_visit_count_quantiles(log)


ACCESS_LOG_INGEST_SQL = f"""
SELECT access_id, by_who, what_page, lower(trim(access_type)) AS access_type, access_time
FROM {_VISITS} v
WHERE by_who IN (SELECT id FROM profiles) AND what_page IN (SELECT id FROM profiles)
"""


def run_access_log_ingest(spark: SparkSession, folder: str,
                          out: RunFolder | None = None) -> DataFrame:
    """Load the raw log into clean visits plus a quarantine of dangling ones.

    Both outputs are written once into ``out``; running again with the same
    ``out`` finds them complete and leaves them unchanged.
    """
    profiles, log = load(spark, folder, "profiles", "access_log")
    out = out or RunFolder(spark, "access_log_ingest")
    # Both outputs come from one pass over the log: the flagged visits are
    # kept (memory, spilling to disk) while the two tables are written.
    flagged = social.flag_visits(log, profiles).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, quarantine = social.split_flagged(flagged)
        write_once(quarantine, out.path("quarantine"))
        return write_once(clean, out.path("visits"))
    finally:
        flagged.unpersist()



def merge_visits_into(table: str, batch: DataFrame) -> DataFrame:
    """Insert-only merge of a raw visit batch into the visit table at ``table``.

    Only visits whose ``access_id`` is not yet in the table are appended
    (Spark's commit protocol makes the appended files visible at once or not
    at all), so a merge stopped midway and run again, or the same batch
    merged twice, leaves exactly one row per ``access_id``.
    """
    from weft.sources.writers import append_table
    spark = batch.sparkSession
    bounds = batch.agg(F.min("access_id").alias("lo"), F.max("access_id").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.read.parquet(table)
    # Only stored visits inside the batch's id range can clash; as literal
    # bounds this filter reaches the Parquet scan, whose row-group statistics
    # skip the rest of a table appended in id order.
    existing = spark.read.parquet(table).where(
        F.col("access_id").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    append_table(social.merge_new_visits(existing, batch), table)
    return spark.read.parquet(table)


USER_SESSIONS_SQL = f"""
WITH v AS (SELECT by_who, access_time FROM {_VISITS} v),
s AS (
  SELECT by_who, access_time,
         CASE WHEN access_time - lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time)
                   <= 1000 THEN 0 ELSE 1 END AS is_start
  FROM v),
n AS (
  SELECT by_who, access_time,
         sum(is_start) OVER (PARTITION BY by_who ORDER BY access_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s)
SELECT by_who, min(access_time) AS session_start, max(access_time) AS session_end,
       count(*) AS n_visits
FROM n GROUP BY by_who, sid
"""


def run_user_sessions(spark: SparkSession, folder: str, gap: int = 1000) -> DataFrame:
    """Each visitor's visits split into sessions wherever the pause exceeds ``gap``.

    Copies of a visit count once; visitors without a profile are included.
    """
    (log,) = load(spark, folder, "access_log")
    return user_sessions(social.unique_visits(log), gap)


FRIEND_RECIPROCITY_SQL = """
WITH e AS (SELECT DISTINCT person_id, friend_id FROM friendships WHERE person_id <> friend_id),
l AS (SELECT person_id AS id, count(*) AS n FROM e GROUP BY person_id),
m AS (SELECT a.person_id AS id, count(*) AS n
      FROM e a JOIN e b ON a.person_id = b.friend_id AND a.friend_id = b.person_id
      GROUP BY a.person_id)
SELECT p.id, p.name, coalesce(l.n, 0) AS n_friends, coalesce(m.n, 0) AS n_mutual,
       CASE WHEN coalesce(l.n, 0) > 0 THEN coalesce(m.n, 0) / l.n END AS reciprocity
FROM profiles p LEFT JOIN l ON l.id = p.id LEFT JOIN m ON m.id = p.id
"""


def run_friend_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each profile's listed friends who list the profile back."""
    profiles, friendships = load(spark, folder, "profiles", "friendships")
    return social.friend_reciprocity(profiles, friendships)


VISITOR_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT by_who, CAST(floor(access_time / 100000) AS BIGINT) AS period FROM access_log
           WHERE by_who IS NOT NULL AND access_time IS NOT NULL),
c AS (SELECT by_who, min(period) AS cohort FROM v GROUP BY by_who),
s AS (SELECT cohort, count(*) AS n_visitors FROM c GROUP BY cohort),
g AS (SELECT cohort, n_visitors, unnest(range(cohort, (SELECT max(period) FROM v) + 1)) AS period FROM s),
a AS (SELECT cohort, period, count(*) AS n_active FROM v JOIN c USING (by_who) GROUP BY cohort, period)
SELECT cohort, period, n_visitors, coalesce(n_active, 0) AS n_active,
       coalesce(n_active, 0) / n_visitors AS retention
FROM g LEFT JOIN a USING (cohort, period)
"""


def run_visitor_retention(spark: SparkSession, folder: str, length: int = 100_000) -> DataFrame:
    """Visitors by the period of their first visit, and how many are active in each later one."""
    return visitor_retention(*load(spark, folder, "access_log"), length)


REPAIR_PROFILES_SQL = """
WITH p AS (SELECT *, nullif(trim(nationality), '') AS text, lower(nullif(trim(nationality), '')) AS key
           FROM profiles),
t AS (SELECT key, text FROM p WHERE key IS NOT NULL GROUP BY key, text
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, text) = 1),
c AS (SELECT key, country_code AS code FROM p WHERE key IS NOT NULL AND country_code IS NOT NULL
      GROUP BY key, country_code
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, country_code) = 1),
n AS (SELECT key, t.text, c.code, count(*) AS n FROM p JOIN t USING (key) LEFT JOIN c USING (key)
      GROUP BY key, t.text, c.code),
b AS (SELECT code, text FROM n WHERE code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, text) = 1),
r AS (SELECT p.id, p.name, p.hobby, p.nationality AS old, p.country_code AS old_code,
             CASE WHEN p.key IS NULL THEN b.text ELSE n.text END AS nationality,
             CASE WHEN p.key IS NULL THEN p.country_code ELSE n.code END AS country_code
      FROM p LEFT JOIN n ON n.key = p.key LEFT JOIN b ON b.code = p.country_code)
SELECT id, name, nationality, country_code, hobby,
       nationality IS DISTINCT FROM old OR country_code IS DISTINCT FROM old_code AS changed FROM r
"""


def run_repair_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with nationalities and country codes spelt alike and completed from each other."""
    return social.repair_profiles(*load(spark, folder, "profiles"))
