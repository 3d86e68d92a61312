"""Jobs stay exact when one key holds a third of the rows.

The tables are made up for the test: one page receives a third of all
visits, one visitor makes a third of them, one person lists a third of all
friendships, and some visits are delivered twice.  Adaptive execution is set
to split skewed partitions at a tiny size, so the skew-join path is taken.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from table_rows import assert_same_rows
from weft import schemas
from weft.plans import social

N_PROFILES = 60
N_VISITS = 3000


def _tables(spark, folder):
    profiles = [(i, f"name{i % 7}", ["A", "b", None][i % 3], i % 5, "h") for i in range(1, N_PROFILES + 1)]
    friendships = []
    for r in range(1, 1201):
        person = 3 if r % 3 == 0 else 1 + r % (N_PROFILES + 5)
        friendships.append((r, person, 1 + (r * 7) % (N_PROFILES + 5), "1/1/2020", "d"))
    log = []
    for a in range(1, N_VISITS + 1):
        page = 1 if a % 3 == 0 else 1 + (a * 11) % (N_PROFILES + 5)
        who = 2 if a % 3 == 1 else 1 + (a * 13) % (N_PROFILES + 5)
        row = (a, who, page, [" View", "like", None][a % 3], (a * 37) % 5000)
        log.append(row)
        if a % 50 == 0:
            log.append(row)                       # a re-delivered copy
    for name, rows, schema in (("profiles", profiles, schemas.PROFILES),
                               ("friendships", friendships, schemas.FRIENDSHIPS),
                               ("access_log", log, schemas.ACCESS_LOG)):
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(
            os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    _tables(spark, folder)
    con = duckdb.connect()
    for name in ("profiles", "friendships", "access_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield folder, con
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
    con.close()


JOBS = ["top_pages", "friend_counts", "access_stats", "unvisited_friends", "short_lived_users",
        "popular_users", "sociable_users", "distinct_visits", "visited_friends",
        "mutual_friendships", "user_engagement_summary", "access_type_counts",
        "access_log_ingest", "user_sessions", "friend_reciprocity"]


@pytest.mark.parametrize("name", JOBS)
def test_job_exact_under_skew(spark, skewed, name):
    folder, con = skewed
    run = getattr(social, f"run_{name}")
    sql = getattr(social, f"{name.upper()}_SQL")
    assert_same_rows(run(spark, folder), con.execute(sql).fetchall())
