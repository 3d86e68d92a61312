"""Physical-plan checks: filters reach the scan, no Python evaluation in the
hot path, no cross products, no single-partition windows or exchanges."""

from __future__ import annotations

import pytest

from weft.operators import sessions, social, transactions
from weft.sources.tables import read_table


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return {name: read_table(spark, sf_dir, name)
            for name in ("profiles", "friendships", "access_log", "transactions", "points",
                         "rectangles")}


def _no_python(plan: str):
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_pages_plan(tables):
    plan = plan_of(social.top_pages(tables["profiles"], tables["access_log"]))
    _no_python(plan)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<access_id:bigint,what_page:bigint>" in plan


def test_filter_reaches_scan(tables):
    plan = plan_of(transactions.transactions_at_least(tables["transactions"]))
    assert "PushedFilters: [IsNotNull(total), GreaterThanOrEqual(total,200.00)]" in plan


def test_mutual_friendships_is_an_equi_join(tables):
    plan = plan_of(social.mutual_friendships(tables["friendships"]))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_sessions_keep_partitioned_windows(tables):
    plan = plan_of(sessions.user_sessions(social.unique_visits(tables["access_log"])))
    assert "SinglePartition" not in plan
    _no_python(plan)


def test_distinct_estimates_use_sketches_that_grow(tables):
    # Fixed-size sketches take 3 KB for every visitor and page, however few visits they have.
    for estimate in (social.approx_distinct_pages_per_user, social.approx_distinct_visitors_per_page):
        assert "ObjectHashAggregate" in plan_of(estimate(tables["access_log"]))
