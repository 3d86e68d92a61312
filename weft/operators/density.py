"""Grid density: points per cell, density relative to the neighbouring
cells, the densest cells and their neighbourhoods.

Only ``cell_counts`` touches the points; it is one aggregation with
map-side partial counts.  Everything after it works on at most
``side * side`` cells (250,000 for the default grid), a bound fixed by the
grid and not by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.grid import cell_of, in_extent, neighbour_count, neighbours
from weft.operators.groups import components
from weft.sources.writers import save


def cell_counts(points: DataFrame, cell_size: int = 20, extent: int = 10000) -> DataFrame:
    """``cell, n``: points per occupied cell; points outside the extent are dropped."""
    kept = points.where(in_extent(F.col("x"), F.col("y"), extent))
    return (kept.groupBy(cell_of(F.col("x"), F.col("y"), cell_size, extent).alias("cell"))
            .agg(F.count(F.lit(1)).alias("n")))


def relative_density(counts: DataFrame, cells_per_side: int = 500,
                     isolated_factor: int = 10) -> DataFrame:
    """``cell, n, density`` for every occupied cell and every neighbour of one.

    Each occupied cell sends its count to its neighbours (``explode`` of at
    most eight offsets), and one aggregation adds up, per cell, its own count
    and the sum over its neighbours.  Density is ``n * neighbours / sum``, a
    single division so equal ratios tie exactly; an isolated cell scores
    ``isolated_factor * n`` and an empty one 0.
    """
    side = cells_per_side
    own = counts.select("cell", F.col("n").alias("own"), F.lit(0).cast("bigint").alias("nb"))
    spread = counts.select(F.explode(neighbours(F.col("cell"), side)).alias("cell"),
                           F.lit(0).cast("bigint").alias("own"), F.col("n").alias("nb"))
    sums = own.unionByName(spread).groupBy("cell").agg(F.sum("own").alias("n"),
                                                        F.sum("nb").alias("nsum"))
    nn = neighbour_count(F.col("cell"), side)
    density = (F.when(F.col("n") == 0, F.lit(0.0))
               .when(F.col("nsum") == 0, (F.col("n") * isolated_factor).cast("double"))
               .otherwise((F.col("n") * nn).cast("double") / F.col("nsum").cast("double")))
    return sums.select(F.col("cell").cast("int").alias("cell"), "n", density.alias("density"))


def top_dense_cells(density: DataFrame, k: int = 100) -> DataFrame:
    """``rank, cell, density`` of the ``k`` densest cells, ties to the smaller cell.

    A ``TakeOrderedAndProject`` keeps ``k`` rows per task; the rank is then
    numbered over those ``k`` rows only.
    """
    order = [F.desc("density"), F.asc("cell")]
    top = density.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "cell", "density")


def dense_cell_neighbors(density: DataFrame, k: int = 100, cells_per_side: int = 500) -> DataFrame:
    """``cell, density, neighbor, neighbor_density`` for each of the top ``k`` cells.

    The top cells are chosen first and only then expanded to their (at most
    eight) neighbours, so the expansion is bounded by ``8 * k`` rows.
    """
    top = top_dense_cells(density, k)
    pairs = top.select("rank", "cell", "density",
                       F.explode(neighbours(F.col("cell"), cells_per_side)).alias("neighbor"))
    lookup = density.select(F.col("cell").alias("neighbor"),
                            F.col("density").alias("neighbor_density"))
    return (pairs.join(lookup, "neighbor", "left")
            .select("rank", "cell", "density", "neighbor",
                    F.coalesce(F.col("neighbor_density"), F.lit(0.0)).alias("neighbor_density")))


def hotspot_report(density: DataFrame, k: int = 100, cells_per_side: int = 500) -> DataFrame:
    """``rank, cell, density, neighbors``: the top cells with their sorted neighbour list."""
    pairs = dense_cell_neighbors(density, k, cells_per_side)
    return (pairs.groupBy("rank", "cell", "density")
            .agg(F.sort_array(F.collect_list(F.struct("neighbor", "neighbor_density")))
                 .alias("neighbors"))
            .select(F.col("rank").cast("int").alias("rank"), "cell", "density", "neighbors"))


def hotspot_regions(points: DataFrame, factor: int = 5, cell_size: int = 20,
                    extent: int = 10000) -> DataFrame:
    """Neighbouring crowded cells joined into regions, named by their smallest cell.

    A cell is crowded when it holds more than ``factor`` times the mean over the whole grid.
    Returns ``region, n_cells, n_points`` and the bounding box ``x1, y1, x2, y2`` of the points.
    """
    side = extent // cell_size
    x, y = F.col("x"), F.col("y")
    cells = save(points.where(in_extent(x, y, extent)).groupBy(
        cell_of(x, y, cell_size, extent).alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("x1"), F.min("y").alias("y1"),
        F.max("x").alias("x2"), F.max("y").alias("y2")), "grid-cells")
    total = cells.agg(F.sum("n")).scalar()
    crowded = save(cells.where(F.col("n") * (side * side) > total * factor), "crowded-cells")
    pairs = crowded.select(F.col("cell").alias("a"), F.explode(neighbours(F.col("cell"), side)).alias("cell"))
    edges = pairs.join(crowded.select("cell"), "cell").select(
        F.col("a").cast("bigint"), F.col("cell").cast("bigint").alias("b"))
    return (crowded.join(components(edges, "regions"), F.col("cell") == F.col("id"), "left")
            .groupBy(F.coalesce("component_id", "cell").cast("int").alias("region"))
            .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_points"),
                 *[f(c).cast("bigint").alias(c) for f, c in
                   ((F.min, "x1"), (F.min, "y1"), (F.max, "x2"), (F.max, "y2"))]))
