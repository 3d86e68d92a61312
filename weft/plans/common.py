"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.session import fresh_dir, path_join
from weft.sources.tables import read_table


def load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables of ``folder``."""
    return [read_table(spark, folder, name) for name in names]


class RunFolder:
    """A fresh output folder for one job run; ``path(name)`` names an output inside it."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.root = root or fresh_dir(spark, job)

    def path(self, name: str) -> str:
        return path_join(self.root, name)
