"""Versioned snapshots of a table in one folder.

A table folder holds ``v-000001``, ``v-000002``, ... subfolders; the current
table is the highest version Spark has committed (``_SUCCESS``).  A new
snapshot always goes to a version number above every existing folder, so a
write that stopped midway is never read and never overwritten, and running
the same update again simply commits an equal snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.session import list_dir, path_exists, path_join


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, bool]]:
    out = []
    for name in list_dir(spark, folder):
        if name.startswith("v-") and name[2:].isdigit():
            done = path_exists(spark, path_join(folder, name, "_SUCCESS"))
            out.append((int(name[2:]), done))
    return sorted(out)


def current_version(spark: SparkSession, folder: str) -> int | None:
    committed = [v for v, done in _versions(spark, folder) if done]
    return committed[-1] if committed else None


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest committed snapshot."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot in {folder}")
    return spark.read.parquet(path_join(folder, f"v-{version:06d}"))


def commit_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version and return it read back."""
    spark = df.sparkSession
    existing = _versions(spark, folder)
    version = (existing[-1][0] + 1) if existing else 1
    path = path_join(folder, f"v-{version:06d}")
    df.write.parquet(path)
    return spark.read.parquet(path)
