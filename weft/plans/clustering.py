"""k-means jobs over the points and centroids tables.

The ``*_SQL`` statements of the results unroll the iterations: ``s0`` is the centroid table and
each ``s<i>`` one assignment-and-average step over weighted distinct points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import clustering as km
from weft.plans.common import RunFolder, load
from weft.sources.centroids import (load_flags, new_iteration_dir, save_centroids,
                                    saved_iterations)
from weft.sources.lines import lines_under, parse_centroids
from weft.sources.writers import write_once, write_table


def _steps_sql(n: int) -> str:
    """CTEs ``pw`` (weighted points) and ``s0`` ... ``s<n>`` (centroids after each step)."""
    parts = ["pw AS (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y, count(*) AS w "
             "FROM points GROUP BY x, y)",
             "s0 AS (SELECT cluster_id, center[1] AS cx, center[2] AS cy FROM centroids)"]
    for i in range(1, n + 1):
        parts.append(
            f"s{i} AS (SELECT cid AS cluster_id, sum(x * w) / sum(w) AS cx, "
            f"sum(y * w) / sum(w) AS cy FROM (SELECT p.x, p.y, p.w, "
            f"min({{'d': (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy), "
            f"'id': c.cluster_id}}).id AS cid FROM pw p, s{i - 1} c GROUP BY p.x, p.y, p.w) a "
            f"GROUP BY cid)")
    return "WITH " + ",\n".join(parts)


def _progress_sql(n: int, tol: float) -> str:
    """Adds ``sh`` (per-step max shift and cluster count) and ``stop`` (steps run)."""
    shifts = " UNION ALL ".join(
        f"SELECT {i} AS it, max(sqrt((b.cx - a.cx) * (b.cx - a.cx) + (b.cy - a.cy) * "
        f"(b.cy - a.cy))) AS max_shift, count(*) AS n FROM s{i} b JOIN s{i - 1} a "
        f"ON a.cluster_id = b.cluster_id" for i in range(1, n + 1))
    all_steps = " UNION ALL ".join(f"SELECT {i} AS it, * FROM s{i}" for i in range(1, n + 1))
    return (_steps_sql(n) + f",\nsh AS ({shifts}),\n"
            f"stop AS (SELECT coalesce(min(it), {n}) AS it FROM sh WHERE max_shift <= {tol}),\n"
            f"allsteps AS ({all_steps})")


KMEANS_STEP_SQL = _steps_sql(1) + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, [cx, cy] AS center FROM s1
"""

KMEANS_FIXED_SQL = _steps_sql(10) + """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, [cx, cy] AS center FROM s10
"""

KMEANS_CONVERGE_SQL = _progress_sql(20, 1.0) + """
SELECT CAST(a.cluster_id AS INTEGER) AS cluster_id, [a.cx, a.cy] AS center,
       CAST(stop.it AS INTEGER) AS iteration
FROM allsteps a JOIN stop ON a.it = stop.it
"""

KMEANS_PROGRESS_SQL = _progress_sql(20, 1.0) + """
SELECT CAST(sh.it AS INTEGER) AS iteration, sh.max_shift <= 1.0 AS converged, sh.max_shift,
       CAST(sh.n AS INTEGER) AS n_clusters
FROM sh JOIN stop ON sh.it <= stop.it
"""

KMEANS_CENTROID_STATUS_SQL = _progress_sql(20, 1.0) + """,
prev AS (SELECT 0 AS it, * FROM s0 UNION ALL SELECT * FROM allsteps)
SELECT CAST(a.cluster_id AS INTEGER) AS cluster_id, [a.cx, a.cy] AS center,
       sqrt((a.cx - p.cx) * (a.cx - p.cx) + (a.cy - p.cy) * (a.cy - p.cy)) <= 1.0 AS converged
FROM allsteps a JOIN stop ON a.it = stop.it
JOIN prev p ON p.it = a.it - 1 AND p.cluster_id = a.cluster_id
"""

KMEANS_ASSIGN_SQL = _progress_sql(20, 1.0) + """,
fin AS (SELECT a.cluster_id, a.cx, a.cy FROM allsteps a JOIN stop ON a.it = stop.it),
lab AS (SELECT p.x, p.y, min({'d': (CAST(p.x AS DOUBLE) - f.cx) * (CAST(p.x AS DOUBLE) - f.cx)
                                  + (CAST(p.y AS DOUBLE) - f.cy) * (CAST(p.y AS DOUBLE) - f.cy),
                             'id': f.cluster_id}).id AS cid
        FROM (SELECT DISTINCT x, y FROM points) p, fin f GROUP BY p.x, p.y)
SELECT pt.x, pt.y, CAST(l.cid AS INTEGER) AS cluster_id, [f.cx, f.cy] AS center
FROM points pt JOIN lab l ON l.x = pt.x AND l.y = pt.y JOIN fin f ON f.cluster_id = l.cid
"""

KMEANS_COST_SQL = """
WITH pw AS (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y, count(*) AS w
            FROM points GROUP BY x, y),
c AS (SELECT center[1] AS cx, center[2] AS cy FROM centroids)
SELECT sum(d * w) AS cost, CAST(sum(w) AS BIGINT) AS n_points
FROM (SELECT p.x, p.y, p.w, min((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS d
      FROM pw p, c GROUP BY p.x, p.y, p.w) t
"""

LOAD_CENTROIDS_SQL = """
SELECT file, CAST(regexp_extract(text, '^\\s*(\\d+)\\s*:', 1) AS INTEGER) AS cluster_id,
       [CAST(regexp_extract(text, ':\\s*([^,]+),', 1) AS DOUBLE),
        CAST(regexp_extract(text, ',\\s*([^,]+?)\\s*(,|$)', 1) AS DOUBLE)] AS center
FROM record_lines
WHERE file LIKE 'centroids/%'
  AND regexp_matches(text, '^\\s*\\d+\\s*:\\s*[+-]?[0-9.eE+-]+\\s*,\\s*[+-]?[0-9.eE+-]+\\s*(,.*)?$')
"""


def run_kmeans_step(spark: SparkSession, folder: str) -> DataFrame:
    """One step from the centroids table."""
    points, cents = load(spark, folder, "points", "centroids")
    return km.kmeans_step(points, cents)


def run_kmeans_fixed(spark: SparkSession, folder: str, n_iter: int = 10) -> DataFrame:
    """Exactly ``n_iter`` steps."""
    points, cents = load(spark, folder, "points", "centroids")
    return km.kmeans_fixed(points, cents, n_iter)


def run_kmeans_converge(spark: SparkSession, folder: str, max_iter: int = 20,
                        tol: float = 1.0) -> DataFrame:
    """Steps until no centroid moves more than ``tol`` (or ``max_iter``)."""
    points, cents = load(spark, folder, "points", "centroids")
    return km.kmeans_converge(points, cents, max_iter, tol)


def run_kmeans_progress(spark: SparkSession, folder: str, max_iter: int = 20,
                        tol: float = 1.0) -> DataFrame:
    """Per-step convergence report."""
    points, cents = load(spark, folder, "points", "centroids")
    return km.kmeans_progress(points, cents, max_iter, tol)


def run_kmeans_centroid_status(spark: SparkSession, folder: str, max_iter: int = 20,
                               tol: float = 1.0) -> DataFrame:
    """Final centroids, each flagged by its last move."""
    points, cents = load(spark, folder, "points", "centroids")
    return km.kmeans_centroid_status(points, cents, max_iter, tol)


def run_kmeans_assign(spark: SparkSession, folder: str, max_iter: int = 20,
                      tol: float = 1.0) -> DataFrame:
    """Every point labelled with its nearest final centroid."""
    points, cents = load(spark, folder, "points", "centroids")
    final = km.run(points, km.collect_centroids(cents), max_iter, tol)
    return km.assign(points, final.centroids).select("x", "y", "cluster_id", "center")


def run_kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Summed squared distance from every point to its nearest given centroid."""
    points, cents = load(spark, folder, "points", "centroids")
    return km.kmeans_cost(points, cents)


def run_load_centroids(spark: SparkSession, folder: str,
                       out: RunFolder | None = None) -> DataFrame:
    """Parse saved centroid lines; lines of another shape are written as rejects."""
    (lines,) = load(spark, folder, "record_lines")
    out = out or RunFolder(spark, "load_centroids")
    parsed, bad = parse_centroids(lines_under(lines, "centroids/"))
    write_table(bad, out.path("rejected"))
    return parsed.select("file", "cluster_id", "center")


def run_kmeans_random_init(spark: SparkSession, folder: str, k: int = 8, seed: int = 42,
                           max_iter: int = 20, tol: float = 1.0) -> DataFrame:
    """Converge from ``k`` seeded random integer centres instead of the centroid table."""
    (points,) = load(spark, folder, "points")
    out = km.run(points, km.random_centroids(k, seed), max_iter, tol)
    return km.centroid_frame(spark, out.centroids, iteration=F.lit(out.iterations).cast("int"))


def kmeans_job(points: DataFrame, init: DataFrame, out_dir: str, max_iter: int = 20,
               tol: float = 1.0, stop_after: int | None = None) -> DataFrame:
    """The resumable clustering job.

    Saves the seeds as iteration 0 and the centroids after every step as
    ``id:x,y,<moved at most tol>`` text under ``out_dir/centroids``; a run
    finds the last committed iteration there and continues from it.  When
    the run converges (or reaches ``max_iter``) every point is written with
    its cluster.  ``stop_after`` ends a run early after that many steps, as
    an interruption would.  Returns the final centroids with the total
    number of steps.
    """
    spark = points.sparkSession
    saved = f"{out_dir.rstrip('/')}/centroids"
    if not saved_iterations(spark, saved):
        save_centroids(spark, km.collect_centroids(init), new_iteration_dir(spark, saved, 0))
    last, path = max(saved_iterations(spark, saved).items())
    rows = load_flags(spark, path)
    cents = [(c, x, y) for c, x, y, _ in rows]
    finished = last >= max_iter or (last > 0 and all(f == "True" for *_, f in rows))
    if not finished:
        limit = max_iter if stop_after is None else min(max_iter, last + stop_after)
        previous = {"cents": cents}

        def on_step(it, new):
            moved = km.shifts(previous["cents"], new)
            flagged = [(c, x, y, str(moved[c] <= tol)) for c, x, y in new]
            save_centroids(spark, flagged, new_iteration_dir(spark, saved, it))
            previous["cents"] = new

        result = km.run(points, cents, limit, tol, on_step=on_step, start_iteration=last)
        cents, last = result.centroids, result.iterations
        converged = bool(result.history) and result.history[-1]["converged"]
        finished = converged or last >= max_iter
    final = km.centroid_frame(spark, cents, iteration=F.lit(last).cast("int"))
    if finished:
        labelled = f"{out_dir.rstrip('/')}/labelled"
        write_once(km.assign(points, cents).select("x", "y", "cluster_id"), labelled)
    return final


def run_kmeans_job(spark: SparkSession, folder: str, max_iter: int = 20, tol: float = 1.0,
                   out: RunFolder | None = None) -> DataFrame:
    """Read points and seeds, iterate to convergence saving every step, label points."""
    points, cents = load(spark, folder, "points", "centroids")
    out = out or RunFolder(spark, "kmeans_job")
    return kmeans_job(points, cents, out.root, max_iter, tol)


def run_kmeans_compare_k(spark: SparkSession, folder: str, ks: list[int] | None = None, max_iter: int = 20,
                         tol: float = 1.0) -> DataFrame:
    """Final cost of k-means for every number of clusters, to choose one."""
    return km.compare_k(*load(spark, folder, "points", "centroids"), ks, max_iter, tol)
