"""Write-then-read round trips through fresh temporary folders."""

from __future__ import annotations

import csv
import os
import random

from pyspark.sql import types as T
from weft.sources.centroids import load_centroids, save_centroids


def test_centroid_text_round_trip(spark, tmp_path):
    rows = [(1, 0.5, -2.25, None), (2, 1e-9, 12345.678, "True"), (3, -0.0, 3.0, "False")]
    path = str(tmp_path / "c")
    save_centroids(spark, rows, path)
    cents, bad = load_centroids(spark, path)
    got = sorted((r["cluster_id"], r["center"][0], r["center"][1]) for r in cents.collect())
    assert got == [(1, 0.5, -2.25), (2, 1e-9, 12345.678), (3, -0.0, 3.0)]
    assert bad.count() == 0


def test_temporary_folder_is_fresh(tmp_path):
    assert not os.listdir(tmp_path)
