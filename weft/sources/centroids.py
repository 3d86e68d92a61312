"""Centroid tables as ``id:x,y[,extra]`` text lines.

Saved iterations live in ``<folder>/iteration-NNNN``; a folder counts as
saved once Spark has committed it (``_SUCCESS``).  A save that was interrupted
is not seen when resuming, and the next attempt at the same iteration goes to
``iteration-NNNN-2`` and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.session import list_dir, path_exists, path_join
from weft.sources.lines import parse_centroids
from weft.sources.readers import read_lines


def new_iteration_dir(spark: SparkSession, folder: str, iteration: int) -> str:
    """A folder for ``iteration`` that no earlier attempt has used."""
    first = path = path_join(folder, f"iteration-{iteration:04d}")
    attempt = 1
    while path_exists(spark, path):
        attempt += 1
        path = f"{first}-{attempt}"
    return path


def save_centroids(spark: SparkSession, rows: list[tuple], path: str) -> None:
    """Write ``(id, x, y[, extra])`` rows as one text file of ``id:x,y[,extra]`` lines."""
    lines = []
    for row in rows:
        cid, x, y = row[0], row[1], row[2]
        line = f"{cid}:{float(x)!r},{float(y)!r}"
        if len(row) > 3 and row[3] is not None:
            line += f",{row[3]}"
        lines.append((line,))
    spark.createDataFrame(lines, "value string").coalesce(1).write.text(path)


def load_centroids(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``id:x,y[,extra]`` lines; returns ``(centroids, rejected lines)``."""
    parsed, bad = parse_centroids(read_lines(spark, path))
    return parsed.select("cluster_id", "center"), bad


def load_flags(spark: SparkSession, path: str) -> list[tuple[int, float, float, str | None]]:
    """Saved rows with their extra field (a small, k-row file)."""
    rows = spark.read.text(path).collect()
    out = []
    for r in rows:
        head, _, rest = r["value"].partition(":")
        parts = rest.split(",")
        out.append((int(head), float(parts[0]), float(parts[1]),
                    parts[2].strip() if len(parts) > 2 else None))
    return sorted(out)


def saved_iterations(spark: SparkSession, folder: str) -> dict[int, str]:
    """Committed iterations under ``folder``: number to path."""
    done = {}
    for name in list_dir(spark, folder):
        if name.startswith("iteration-") and path_exists(
                spark, path_join(folder, name, "_SUCCESS")):
            done[int(name.split("-")[1])] = path_join(folder, name)
    return done
