"""Lloyd's k-means over a table of 2-D points.

The points lie in the cells of a square grid.  For each cell, only a few centroids can be
nearest to a point in it; which ones follows from the cell's corners alone.  A point is compared
with these, so the work hardly depends on the number of centroids.  Ties go to the smaller id.

An iterated run goes further.  Equal points are counted once, and every cell knows its number
of points and their sums.  Where one centroid is nearest to a whole cell, the sums are all a step
needs; Spark only looks at the points of the other cells, which lie along the borders between
clusters.  What reaches the driver is a row per cell and per centroid.

Centres are means of the points, computed as exact sums of the integer coordinates divided by
the counts; a centroid that receives no point is dropped.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft import schemas
from weft.sources.writers import save

Centroids = list[tuple[int, float, float]]
SIDE = 64  # cells in a row of the grid
CENTRES = "cell int, centres array<struct<cid:int,cx:double,cy:double>>"


@dataclass
class KMeansRun:
    """Result of an iterated run."""

    centroids: Centroids
    iterations: int
    history: list[dict] = field(default_factory=list)
    last_shift: dict[int, float] = field(default_factory=dict)


def as_points(points: DataFrame) -> DataFrame:
    """``x, y`` as doubles (repeated points stay repeated)."""
    return points.select(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))


def collect_centroids(centroids: DataFrame) -> Centroids:
    """The (small) centroid table as a sorted list of ``(id, x, y)``."""
    rows = centroids.select("cluster_id", "center").collect()
    return sorted((int(r["cluster_id"]), float(r["center"][0]), float(r["center"][1]))
                  for r in rows)


def centroid_frame(spark: SparkSession, cents: Centroids, **extra) -> DataFrame:
    """A centroid list as ``cluster_id, center`` (plus constant columns)."""
    df = spark.createDataFrame([(c, [x, y]) for c, x, y in cents], schemas.CENTROIDS)
    for name, value in extra.items():
        df = df.withColumn(name, value if isinstance(value, Column) else F.lit(value))
    return df


@dataclass(frozen=True)
class Grid:
    """``SIDE`` by ``SIDE`` square cells that cover all points, numbered from 0 row by row."""

    x: float
    y: float
    width: float

    def cell(self) -> Column:
        """The cell of the point ``x, y``."""
        column, row = (F.least(F.floor((F.col(name) - low) / self.width), F.lit(SIDE - 1))
                       for name, low in (("x", self.x), ("y", self.y)))
        return (row * SIDE + column).cast("int")

    def bounds(self) -> np.ndarray:
        """``low x, high x, low y, high y`` of every cell, a little wide for rounding."""
        row, column = np.divmod(np.arange(SIDE * SIDE), SIDE)
        low = np.stack([self.x + column * self.width, self.y + row * self.width])
        margin = 1e-6 * self.width
        return np.stack([low[0] - margin, low[0] + self.width + margin,
                         low[1] - margin, low[1] + self.width + margin], axis=1)


def grid_over(points: DataFrame) -> Grid:
    """The smallest grid over ``points``."""
    low_x, high_x, low_y, high_y = (float(v or 0) for v in points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")).first())
    return Grid(low_x, low_y, max(high_x - low_x, high_y - low_y) / SIDE or 1.0)


def possible_centres(bounds: np.ndarray, cents: Centroids) -> list[np.ndarray]:
    """For every cell, the indices of the centroids that can be nearest to a point in it.

    A centroid drops out if another is nearer to the whole cell.
    """
    cx, cy = (np.array([c[i] for c in cents], np.float64) for i in (1, 2))
    out: list[np.ndarray] = []
    for low_x, high_x, low_y, high_y in bounds:
        near = np.hypot(np.maximum(0, np.maximum(low_x - cx, cx - high_x)),
                        np.maximum(0, np.maximum(low_y - cy, cy - high_y)))
        far = np.hypot(np.maximum(abs(cx - low_x), abs(cx - high_x)),
                       np.maximum(abs(cy - low_y), abs(cy - high_y)))
        out.append(np.flatnonzero(near <= far.min(initial=np.inf) * (1 + 1e-9)))
    return out


def _with_nearest(points: DataFrame, cells: list[int], choices: list[np.ndarray], cents: Centroids,
                  how: str) -> DataFrame:
    """``points`` with ``best``: ``struct(d2, cid, cx, cy)`` of the nearest centroid.

    ``choices`` are the possible centroids of each of ``cells``.
    """
    rows = [(int(cell), [cents[i] for i in found]) for cell, found in zip(cells, choices)]
    centres = points.sparkSession.createDataFrame(rows, CENTRES)  # at most one row per cell of the grid

    def distance(c: Column) -> Column:
        dx, dy = F.col("x") - c["cx"], F.col("y") - c["cy"]
        return F.struct((dx * dx + dy * dy).alias("d2"), c["cid"].alias("cid"), c["cx"].alias("cx"),
                        c["cy"].alias("cy"))

    return points.join(F.broadcast(centres), "cell", how).withColumn(
        "best", F.array_min(F.transform("centres", distance))).drop("centres", "cell")


def with_nearest(points: DataFrame, cents: Centroids) -> DataFrame:
    """``points`` with ``best``, the nearest centroid; null for points without a place."""
    grid = grid_over(points)
    return _with_nearest(points.withColumn("cell", grid.cell()), list(range(SIDE * SIDE)),
                         possible_centres(grid.bounds(), cents), cents, "left")


def _cluster_sums(points: DataFrame) -> DataFrame:
    """``cid, sx, sy, n`` over points with ``best``, each standing for ``n``."""
    return points.groupBy(F.col("best")["cid"].alias("cid")).agg(
        F.sum(F.col("x") * F.col("n")).alias("sx"), F.sum(F.col("y") * F.col("n")).alias("sy"),
        F.sum("n").alias("n"))


class GriddedPoints:
    """Saved distinct points ``x, y, n, cell``, with the bounds and sums of every occupied cell."""

    def __init__(self, points: DataFrame):
        counted = points.groupBy("x", "y").agg(F.count("*").alias("n"))
        self.rows = save(counted.withColumn("cell", grid_over(points).cell()), "points-by-cell")
        cells = self.rows.where("cell IS NOT NULL").groupBy("cell").agg(
            F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.sum(F.col("x") * F.col("n")),
            F.sum(F.col("y") * F.col("n")), F.sum("n")).collect()
        self.cells = [r["cell"] for r in cells]
        self.bounds = np.array([r[1:5] for r in cells], np.float64).reshape(-1, 4)
        self.sums = np.array([r[5:] for r in cells], np.float64).reshape(-1, 3)

    def step(self, cents: Centroids) -> Centroids:
        """One Lloyd step; returns the surviving new centroids."""
        choices = possible_centres(self.bounds, cents)
        sums = {cid: np.zeros(3) for cid, _, _ in cents}
        shared = []
        for i, found in enumerate(choices):
            if len(found) == 1:
                sums[cents[found[0]][0]] += self.sums[i]
            else:
                shared.append(i)
        if shared and cents:
            border = _with_nearest(self.rows, [self.cells[i] for i in shared], [choices[i] for i in shared],
                                   cents, "inner")
            for r in _cluster_sums(border).collect():
                sums[r["cid"]] += [float(r["sx"]), float(r["sy"]), r["n"]]
        return sorted((cid, float(x / n), float(y / n)) for cid, (x, y, n) in sums.items() if n)


def step(points: DataFrame, cents: Centroids) -> Centroids:
    """One Lloyd step over ``points`` (``x, y``); returns the surviving new centroids."""
    if not cents:
        return []
    rows = _cluster_sums(with_nearest(points.select("x", "y"), cents).withColumn("n", F.lit(1))).where(
        "cid IS NOT NULL").collect()
    return sorted((int(r["cid"]), r["sx"] / r["n"], r["sy"] / r["n"]) for r in rows)


def shifts(before: Centroids, after: Centroids) -> dict[int, float]:
    """Euclidean move of every surviving centroid."""
    old = {c: (x, y) for c, x, y in before}
    return {c: math.hypot(x - old[c][0], y - old[c][1]) for c, x, y in after}


def run(points: DataFrame | GriddedPoints, init: Centroids, max_iter: int, tol: float | None,
        on_step=None, start_iteration: int = 0) -> KMeansRun:
    """Iterate from ``init``: exactly ``max_iter`` steps when ``tol`` is None,
    else until every surviving centroid moved at most ``tol``.

    ``on_step(iteration, centroids)`` is called after each step (used to
    save progress).
    """
    gridded = points if isinstance(points, GriddedPoints) else GriddedPoints(points)
    cents = list(init)
    result = KMeansRun(cents, start_iteration)
    for it in range(start_iteration + 1, max_iter + 1):
        new = gridded.step(cents)
        moved = shifts(cents, new)
        max_shift = max(moved.values()) if moved else 0.0
        converged = tol is not None and all(s <= tol for s in moved.values())
        result.history.append({"iteration": it, "converged": converged,
                               "max_shift": max_shift, "n_clusters": len(new)})
        result.centroids, result.iterations, result.last_shift = new, it, moved
        cents = new
        if on_step is not None:
            on_step(it, new)
        if converged:
            break
    return result


def kmeans_step(points: DataFrame, init: DataFrame) -> DataFrame:
    """``cluster_id, center`` after one step from the centroid table ``init``."""
    cents = step(points, collect_centroids(init))
    return centroid_frame(points.sparkSession, cents)


def kmeans_fixed(points: DataFrame, init: DataFrame, n_iter: int = 10) -> DataFrame:
    """``cluster_id, center`` after exactly ``n_iter`` steps."""
    out = run(points, collect_centroids(init), n_iter, None)
    return centroid_frame(points.sparkSession, out.centroids)


def kmeans_converge(points: DataFrame, init: DataFrame, max_iter: int = 20,
                    tol: float = 1.0) -> DataFrame:
    """``cluster_id, center, iteration``: centroids after the last step run."""
    out = run(points, collect_centroids(init), max_iter, tol)
    return centroid_frame(points.sparkSession, out.centroids,
                          iteration=F.lit(out.iterations).cast("int"))


def kmeans_progress(points: DataFrame, init: DataFrame, max_iter: int = 20,
                    tol: float = 1.0) -> DataFrame:
    """``iteration, converged, max_shift, n_clusters``: one row per step run."""
    out = run(points, collect_centroids(init), max_iter, tol)
    rows = [(h["iteration"], h["converged"], float(h["max_shift"]), h["n_clusters"])
            for h in out.history]
    return points.sparkSession.createDataFrame(
        rows, "iteration int, converged boolean, max_shift double, n_clusters int")


def kmeans_centroid_status(points: DataFrame, init: DataFrame, max_iter: int = 20,
                           tol: float = 1.0) -> DataFrame:
    """``cluster_id, center, converged``: each final centroid with its own flag."""
    out = run(points, collect_centroids(init), max_iter, tol)
    rows = [(c, [x, y], out.last_shift.get(c, 0.0) <= tol) for c, x, y in out.centroids]
    return points.sparkSession.createDataFrame(
        rows, "cluster_id int, center array<double>, converged boolean")


def assign(points: DataFrame, cents: Centroids) -> DataFrame:
    """Every point row with ``cluster_id`` and ``center`` of its nearest centroid.

    No shuffle, one output row per input row.
    """
    return (with_nearest(points, cents)
            .withColumn("cluster_id", F.col("best")["cid"])
            .withColumn("center", F.array(F.col("best")["cx"], F.col("best")["cy"]))
            .drop("best"))


def kmeans_cost(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """``cost, n_points``: summed squared distance to the nearest centroid."""
    return with_nearest(points.select("x", "y"), collect_centroids(centroids)).agg(
        F.sum(F.col("best")["d2"]).alias("cost"), F.count(F.lit(1)).alias("n_points"))


def random_centroids(k: int, seed: int, low: int = 0, high: int = 9999) -> Centroids:
    """``k`` seeded random integer points in ``[low, high]^2``, ids from 1."""
    rng = random.Random(seed)
    return [(i + 1, float(rng.randint(low, high)), float(rng.randint(low, high)))
            for i in range(k)]


def compare_k(points: DataFrame, init: DataFrame, ks: Sequence[int] | None = None, max_iter: int = 20,
              tol: float = 1.0) -> DataFrame:
    """``k, n_clusters, iteration, converged, cost``: one run to convergence for each number of clusters.

    A run starts from the ``k`` centroids of ``init`` with the smallest ids.  ``ks`` defaults to every
    number up to all of them.  The points are grouped once for all runs.
    """
    cents = sorted(collect_centroids(init))
    gridded = GriddedPoints(points)
    rows = []
    for k in ks or range(1, len(cents) + 1):
        out = run(gridded, cents[:k], max_iter, tol)
        cost = with_nearest(gridded.rows.select("x", "y", "n"), out.centroids).agg(
            F.sum(F.col("best")["d2"] * F.col("n"))).first()[0]
        rows.append((k, len(out.centroids), out.iterations, out.history[-1]["converged"], float(cost or 0)))
    return points.sparkSession.createDataFrame(
        rows, "k int, n_clusters int, iteration int, converged boolean, cost double")
