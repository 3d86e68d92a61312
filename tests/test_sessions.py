"""Visit sessions against a direct per-visitor scan, on rows the tests build."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from weft.operators.sessions import sessions_from_cells, user_sessions, visit_cells


def brute_sessions(visits, gap):
    by_user = {}
    for who, t in visits:
        by_user.setdefault(who, []).append(t)
    out = []
    for who, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((who, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((who, start, prev, n))
    return sorted(out)


def _frame(spark, visits):
    return spark.createDataFrame(visits, "by_who bigint, access_time bigint")


def test_sessions_edges(spark):
    gap = 10
    visits = [(1, 0), (1, 10), (1, 21), (1, 21), (1, 31), (2, -15), (2, -5), (2, 6),
              (3, 100), (4, 0), (4, 1000), (4, 1010), (4, 1021)]
    got = sorted(tuple(r) for r in user_sessions(_frame(spark, visits), gap).collect())
    assert got == brute_sessions(visits, gap)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(-200, 200)), min_size=1, max_size=60),
       st.integers(1, 25), st.integers(1, 4))
def test_sessions_match_scan(spark, visits, gap, block):
    cells = visit_cells(_frame(spark, visits), gap)
    got = sorted(tuple(r) for r in sessions_from_cells(cells, gap, block).collect())
    assert got == brute_sessions(visits, gap)
