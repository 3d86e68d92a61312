"""Grid-density jobs over the points table (20 x 20 cells on 10000 x 10000)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import density as dens
from weft.plans.common import RunFolder, load
from weft.sources.writers import write_lines, write_table

CELL_COUNTS_SQL = """
SELECT CAST((499 - least(floor(y / 20), 499)) * 500 + least(floor(x / 20), 499) + 1 AS INTEGER)
         AS cell,
       count(*) AS n
FROM points
WHERE x BETWEEN 0 AND 10000 AND y BETWEEN 0 AND 10000
GROUP BY 1
"""

RELATIVE_DENSITY_SQL = f"""
WITH c AS ({CELL_COUNTS_SQL}),
g AS (SELECT cell, (cell - 1) % 500 AS cc, 499 - (cell - 1) // 500 AS rr, n FROM c),
offs AS (SELECT * FROM (VALUES (-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0),
                               (1, 1)) t(dr, dc)),
contrib AS (
  SELECT cell, n AS own, 0 AS nb FROM g
  UNION ALL
  SELECT (499 - (rr + dr)) * 500 + (cc + dc) + 1 AS cell, 0 AS own, n AS nb
  FROM g, offs
  WHERE cc + dc BETWEEN 0 AND 499 AND rr + dr BETWEEN 0 AND 499),
s AS (SELECT cell, sum(own) AS n, sum(nb) AS nsum FROM contrib GROUP BY cell),
k AS (SELECT cell, n, nsum,
             (CASE WHEN (cell - 1) % 500 IN (0, 499) THEN 2 ELSE 3 END)
             * (CASE WHEN (cell - 1) // 500 IN (0, 499) THEN 2 ELSE 3 END) - 1 AS nn
      FROM s)
SELECT CAST(cell AS INTEGER) AS cell, CAST(n AS BIGINT) AS n,
       CASE WHEN n = 0 THEN 0.0
            WHEN nsum = 0 THEN CAST(n * 10 AS DOUBLE)
            ELSE CAST(n * nn AS DOUBLE) / CAST(nsum AS DOUBLE) END AS density
FROM k
"""

TOP_DENSE_CELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY density DESC, cell) AS INTEGER) AS rank, cell, density
FROM ({RELATIVE_DENSITY_SQL}) d
ORDER BY density DESC, cell LIMIT 100
"""

DENSE_CELL_NEIGHBORS_SQL = f"""
WITH d AS ({RELATIVE_DENSITY_SQL}),
t AS (SELECT cell, density FROM d ORDER BY density DESC, cell LIMIT 100),
offs AS (SELECT * FROM (VALUES (-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0),
                               (1, 1)) o(dr, dc)),
p AS (SELECT t.cell, t.density,
             CAST((499 - ((499 - (t.cell - 1) // 500) + dr)) * 500
                  + ((t.cell - 1) % 500 + dc) + 1 AS INTEGER) AS neighbor
      FROM t, offs
      WHERE (t.cell - 1) % 500 + dc BETWEEN 0 AND 499
        AND (499 - (t.cell - 1) // 500) + dr BETWEEN 0 AND 499)
SELECT p.cell, p.density, p.neighbor, coalesce(d.density, 0.0) AS neighbor_density
FROM p LEFT JOIN d ON d.cell = p.neighbor
"""


def run_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Points per occupied cell."""
    (points,) = load(spark, folder, "points")
    return dens.cell_counts(points)


def run_relative_density(spark: SparkSession, folder: str) -> DataFrame:
    """Density of every occupied cell and its neighbours."""
    (points,) = load(spark, folder, "points")
    return dens.relative_density(dens.cell_counts(points))


def run_top_dense_cells(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` cells of highest relative density."""
    (points,) = load(spark, folder, "points")
    return dens.top_dense_cells(dens.relative_density(dens.cell_counts(points)), k)


def run_dense_cell_neighbors(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Neighbours of the densest cells with their densities."""
    (points,) = load(spark, folder, "points")
    pairs = dens.dense_cell_neighbors(dens.relative_density(dens.cell_counts(points)), k)
    return pairs.select("cell", "density", "neighbor", "neighbor_density")


def run_density_hotspot_report(spark: SparkSession, folder: str, k: int = 100,
                               out: RunFolder | None = None) -> DataFrame:
    """The whole density job.

    Writes every cell's density as a table, then reports the top ``k`` cells
    with their neighbour lists from that table, one text line per top cell.
    """
    (points,) = load(spark, folder, "points")
    out = out or RunFolder(spark, "density_hotspot_report")
    density = write_table(dens.relative_density(dens.cell_counts(points)), out.path("density"))
    report = write_table(dens.hotspot_report(density, k), out.path("top_cells"))
    neighbours = F.array_join(F.transform(
        "neighbors", lambda s: F.format_string("%d:%s", s["neighbor"],
                                               s["neighbor_density"].cast("string"))), " ")
    write_lines(report.orderBy("rank").select(F.format_string(
        "%d\t%d\t%s\t%s", "rank", "cell", F.col("density").cast("string"), neighbours)
        .alias("line")), out.path("report"))
    return report


def run_hotspot_regions(spark: SparkSession, folder: str, factor: int = 5) -> DataFrame:
    """Neighbouring crowded cells joined into regions, with points and bounding box."""
    (points,) = load(spark, folder, "points")
    return dens.hotspot_regions(points, factor)
