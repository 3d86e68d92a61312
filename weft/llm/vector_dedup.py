"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected on many random directions.  Several projections together name a cell
in each of some tables, and only vectors that meet in a cell are looked at.  There, every
further projection is sorted, and each vector collides with those in a window around its own
value.  Pairs with enough such collisions are verified by their exact cosine.  The number of
tables and of collisions asked for follow from the share of true pairs that may be missed
(``MISSED``), whatever the number of dimensions.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.groups import components, join_groups
from weft.sources.writers import save

MISSED = 1e-7
DIRECTIONS = 32  # sorted projections whose collisions are counted
WINDOW = 2.0  # half a window and
CELL = 6.0  # the side of a cell, in standard deviations of a linked pair's distance
SLICE = 1024  # vectors of a large cell that are compared with as many others at once
TASK_ROWS = 20_000  # vectors in the cells that are worked on together
PAIRS = 5_000_000  # pairs whose collisions are counted at once


def collisions_needed(share: float, missed: float) -> int:
    """The most collisions out of ``DIRECTIONS`` that all but ``missed`` of the pairs reach,
    if each projection collides with probability ``share``."""
    below = 0.0
    for count in range(DIRECTIONS + 1):
        below += math.comb(DIRECTIONS, count) * share**count * (1 - share)**(DIRECTIONS - count)
        if below > missed:
            return count
    return DIRECTIONS


def plan_cells(vectors: int, least_cosine: float) -> tuple[int, int]:
    """(projections per cell, tables) for so many vectors.

    Cells use more projections as vectors grow in number, so that chance meetings don't grow
    with them; more tables then make up for the linked pairs that such cells part.
    """
    spread = math.sqrt(2 * (1 - least_cosine))
    chance = min(0.9, CELL * spread / (2 * math.sqrt(math.pi)))
    size = max(2, math.ceil(math.log(max(vectors, 2) / 50) / -math.log(chance)))
    together = (1 - math.sqrt(2 / math.pi) / CELL) ** size
    return size, math.ceil(math.log(MISSED) / math.log1p(-together))


@functools.cache
def _directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, count))


def _unit(data: list[bytes]) -> np.ndarray:
    vectors = np.stack([np.frombuffer(x, np.float64) for x in data])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(vectors: np.ndarray, labels: np.ndarray, size: int, tables: int, side: float) -> np.ndarray:
    """The cell that each unit vector falls into in every table."""
    dimensions = vectors.shape[1]
    places = vectors @ _directions(dimensions, size * tables, 1)
    shifts = np.random.default_rng(2).random(size * tables)
    steps = np.floor(places / side + shifts).astype(np.int64).reshape(-1, tables, size)
    code = np.arange(tables) + dimensions * 1_000 + 1_000_003 * labels[:, None]
    for i in range(size):
        code = (code ^ (code >> 29)) * 0x5851F42D4C957F2D + steps[:, :, i]
    return code


def _cell_writer(size: int, tables: int, side: float) -> Callable:
    """Adds the cells of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, labels = batch.column("vector").to_pylist(), batch.column("label").to_numpy()
            cells = np.zeros((len(data), tables), np.int64)
            lengths = np.array([len(x) for x in data])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                cells[rows] = _cells(_unit([data[i] for i in rows]), labels[rows], size, tables, side)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(cells), pa.list_(pa.int64()))],
                [*batch.schema.names, "cells"])

    return run


def close_pairs(vectors: np.ndarray, groups: np.ndarray, half_window: float,
                needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors of one group that are close in at least ``needed`` projections.

    ``groups`` numbers the group of each vector, from 0 without gaps, in ascending order.
    """
    rows, sizes = np.arange(len(groups)), np.bincount(groups)
    starts, bases = np.cumsum(sizes) - sizes, np.cumsum(sizes**2) - sizes**2
    found = np.zeros((sizes**2).sum(), np.uint8)
    for values in (vectors @ _directions(vectors.shape[1], DIRECTIONS, 3)).T:
        # All groups are sorted at once, too far apart for a window to reach the next one.
        values = values + groups * (np.ptp(values) + 2 * half_window)
        order = np.argsort(values)
        ranked = values[order]
        ahead = np.searchsorted(ranked, ranked + half_window, side="right") - rows - 1
        one = np.repeat(rows, ahead)
        other = order[one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(ahead) - ahead, ahead)]
        one = order[one]
        low, high, group = np.minimum(one, other), np.maximum(one, other), groups[one]
        found[bases[group] + (low - starts[group]) * sizes[group] + high - starts[group]] += 1
    pairs = np.flatnonzero(found >= needed)
    group = np.searchsorted(bases, pairs, side="right") - 1
    low, high = np.divmod(pairs - bases[group], sizes[group])
    return starts[group] + low, starts[group] + high


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the smallest one that the links ``a - b`` connect it with."""
    root = np.arange(count)
    while True:
        lower, least = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(lower, root[a], least)
        np.minimum.at(lower, root[b], least)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _linker(least_cosine: float, half_window: float, needed: int,
            cells: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Links within many cells, or within pairs of slices of large ones.

    Returns for each linked vector the copies that it links with for the first time, that is,
    leaving out those it also meets in an earlier table, and the smallest row connected.
    """

    def verified(part: pa.Table, groups: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        vectors = _unit(part.column("vector").to_pylist())
        own, low, high, label, turn = (part.column(c).to_numpy() for c in ("own", "low", "high", "label", "turn"))
        pairs = close_pairs(vectors, groups, half_window, needed)
        for at in range(0, len(pairs[0]), 50_000):
            a, b = (side[at:at + 50_000] for side in pairs)
            fits = (low[a] == high[a]) | (own[a] != own[b])
            fits &= np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least_cosine
            a, b = a[fits], b[fits]
            linked, places = np.unique(np.concatenate([a, b]), return_inverse=True)
            met = cells(vectors[linked], label[linked])
            met = met[places[:len(a)]] == met[places[len(a):]]
            yield a, b, ~(met & (np.arange(met.shape[1]) < turn[a, None])).any(axis=1)

    def run(table: pa.Table) -> pa.Table:
        keys = ["cell", "low", "high", "label"]
        table = table.sort_by([(key, "ascending") for key in [*keys, "vec_id"]])
        columns = np.stack([table.column(key).to_numpy() for key in keys])
        starts = np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0)))
        sizes = np.diff(np.append(starts, table.num_rows))
        chunk = np.cumsum(sizes**2) // PAIRS
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for number in np.unique(chunk):
            inside = np.flatnonzero(chunk == number)
            first, rows = starts[inside[0]], sizes[inside].sum()
            found = list(verified(table.slice(first, rows), np.repeat(np.arange(len(inside)), sizes[inside])))
            if found:
                a, b, new = (np.concatenate(x) for x in zip(*found))
                roots[first:first + rows] = first + _roots(rows, a, b)
                np.add.at(links, first + a[new], copies[first + b[new]])
                np.add.at(links, first + b[new], copies[first + a[new]])
        linked = (links > 0) | (roots != np.arange(len(ids)))
        return pa.table({"vec_id": ids[linked], "links": links[linked], "root": ids[roots[linked]]})

    return run


def near_vectors(embeddings: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``least_cosine``.

    Returns one row per input row: ``vec_id, n_links`` (vectors it links with directly),
    ``component_id`` (the smallest id reachable by links, its own included) and ``kept``
    (whether that is its own).  Vectors that are null, all zero, or hold a null or non-finite
    number, and those without a label or an id, link with nothing; so do vectors of different
    length.  Rows that repeat an id share the links of all of them.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"),
                             F.col(label_col).cast("long").alias("label"), vector.alias("v"))
    fine = F.expr("""vec_id IS NOT NULL AND label IS NOT NULL AND size(v) > 0
        AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))
        AND exists(v, x -> x <> 0)""")
    rows = rows.withColumn("digest", F.when(fine, F.sha2(F.to_json(F.struct("label", "v")), 256)))
    classes = save(rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
        F.first("label").alias("label"), F.first("v").alias("v")), "vector-classes")

    spread = math.sqrt(2 * (1 - least_cosine))
    size, tables = plan_cells(classes.count(), least_cosine)
    celled = save(_packed(classes).mapInArrow(
        _cell_writer(size, tables, CELL * spread),
        "vec_id long, copies long, label long, vector binary, cells array<long>"), "vector-cells")
    placed = celled.select("vec_id", F.posexplode("cells").alias("turn", "cell"))
    shared = placed.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    shared = save(shared.withColumn("slices", F.ceil(F.col("members") / SLICE).cast("int")), "shared-cells")
    met = join_groups(placed, shared, "cell", "members",
                      classes.count() * tables).where("slices IS NOT NULL")
    met = met.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    tasks = met.join(celled.drop("cells"), "vec_id").select(
        "cell", "turn", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "own", "vec_id", "label", "copies", "vector")
    rows_met = shared.agg(F.sum(F.col("members") * F.col("slices"))).first()[0] or 0
    together = F.pmod(F.xxhash64("cell", "low", "high"), F.lit(-(-rows_met // TASK_ROWS) or 1))
    needed = collisions_needed(math.erf(WINDOW / math.sqrt(2)), MISSED)
    cells = functools.partial(_cells, size=size, tables=tables, side=CELL * spread)
    links = save(tasks.groupBy(together.alias("task"), F.octet_length("vector").alias("length")).applyInArrow(
        _linker(least_cosine, WINDOW * spread, needed, cells), "vec_id long, links long, root long"),
        "vector-links")
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = classes.select("digest", "copies", "vec_id").join(counted, "vec_id", "left").join(
        groups, F.col("vec_id") == F.col("id"), "left").select(
        "digest", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    out = join_groups(rows.select("vec_id", "digest"), found, "digest", "copies", rows.count())
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _packed(classes: DataFrame) -> DataFrame:
    """Vectors as the bytes of their doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.asarray(v.values, np.float64).tobytes() for v in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(packed, pa.binary())],
                ["vec_id", "copies", "label", "vector"])

    return classes.select("vec_id", "copies", "label", "v").mapInArrow(
        run, "vec_id long, copies long, label long, vector binary")
