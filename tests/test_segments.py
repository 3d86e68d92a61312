"""Customer segments against plain k-means runs."""

from __future__ import annotations

import numpy as np

from weft.operators.segments import customer_segments, segment_profiles
from weft.sources.tables import read_table


def _cost(x, labels):
    return sum(((x[labels == s] - x[labels == s].mean(axis=0)) ** 2).sum() for s in np.unique(labels))


def _plain_kmeans(x, k, seed):
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(60):
        labels = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([x[labels == s].mean(axis=0) if (labels == s).any() else centres[s] for s in range(k)])
    return _cost(x, labels)


def test_segments_are_tight_and_repeatable(spark, sf_dir):
    customers, tx = (read_table(spark, sf_dir, name) for name in ("customers", "transactions"))
    found = customer_segments(customers, tx)
    rows = found.orderBy("id").collect()
    x, labels = np.array([r["measures"] for r in rows]), np.array([r["segment"] for r in rows])
    assert len(rows) == customers.count() and set(labels) == {1, 2, 3, 4, 5}
    assert np.allclose(x.mean(axis=0), 0) and np.allclose(x.std(axis=0), 1)
    assert _cost(x, labels) <= 1.05 * min(_plain_kmeans(x, 5, seed) for seed in range(20))
    assert sum(r["n_customers"] for r in segment_profiles(found).collect()) == len(rows)
    again = customer_segments(customers.repartition(7), tx.repartition(3)).orderBy("id").collect()
    assert [r["segment"] for r in again] == labels.tolist()


def test_no_customers(spark, sf_dir):
    customers, tx = (read_table(spark, sf_dir, name) for name in ("customers", "transactions"))
    assert customer_segments(customers.where("false"), tx).count() == 0
