"""Whitening embeddings: projection on principal components, each scaled to unit variance.

The components come from the covariance by spectral divide and conquer.  The polar factor of the
covariance minus a number is a projector onto the components with a larger variance than that
number, so it splits the space in two.  Each half is split again until it is one component.  The
polar factor is found by QDWH, the dynamically weighted Halley iteration.

Spark sums up the covariance; only matrices with a side of the vectors' length reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.sources.writers import save

EPS = np.finfo(np.float64).eps
ROWS = 4096  # vectors in memory at once as doubles


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix that isn't singular."""
    size = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound on the smallest singular value; too low only costs a round or two.
    low = max(EPS, 1 / (np.linalg.norm(np.linalg.inv(x)) + 1 / EPS**0.99))
    for _ in range(40):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root))
        q = (p - 1)**2 / 4
        r = p + q - 1
        if r > 100:
            basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
            step = (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        else:
            step = (p - q / r) * np.linalg.solve(np.eye(size) + r * x.T @ x, x.T).T
        new = q / r * x + step
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if moved < 10 * size * EPS or (1 - low < 10 * EPS and moved < np.cbrt(EPS)):
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces of ``a``, larger variances first; None if all are equal."""
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size))
    if spread <= 4 * size * EPS * abs(middle):
        return None
    mix = np.random.default_rng(size).standard_normal((size, size))
    for shift in (0, 0.03, -0.03, 0.07, -0.07, 0.13, -0.13, 0.2, -0.2):
        # The number to split at must not be a variance itself.
        moved = a - (middle + shift * spread / np.sqrt(size)) * np.eye(size)
        if np.linalg.cond(moved) > 1e13:
            continue
        above = (polar_factor(moved) + np.eye(size)) / 2
        count = round(np.trace(above))
        if 0 < count < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            upper = np.linalg.qr(above @ mix[:, :count])[0]
            lower = mix[:, count:] - upper @ (upper.T @ mix[:, count:])
            lower = np.linalg.qr(lower - above @ lower)[0]
            return upper, lower
    return None


def top_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest variances, falling, and their unit directions as columns.

    Of each direction, the entry furthest from zero is positive.
    """
    todo, variances, directions = [np.eye(len(covariance))], [], []
    while todo and len(variances) < most:
        basis = todo.pop()
        part = basis.T @ covariance @ basis
        part = (part + part.T) / 2
        halves = _split(part) if len(part) > 1 else None
        if halves:
            todo += [basis @ halves[1], basis @ halves[0]]
        else:
            variances += np.diag(part).tolist()
            directions += list(basis.T)
    found = np.array(directions[:most]).reshape(-1, len(covariance)).T
    found = found / np.linalg.norm(found, axis=0)
    signs = np.sign(found[np.abs(found).argmax(axis=0), range(found.shape[1])]) if found.size else 1
    return np.array(variances[:most]), found * signs


@dataclass
class Whitening:
    """How vectors are whitened, from ``count`` different ones whose entries add up to ``sums``."""

    count: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float = 0.0  # largest entry of the whitened covariance minus the identity

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates of ``rows``; a component without variance is 0 everywhere."""
        scale = np.zeros(len(self.variances))
        varied = self.varied()
        scale[varied] = 1 / np.sqrt(self.variances[varied])
        return (rows - np.array(self.sums, np.float64) / self.count) @ self.directions * scale

    def varied(self) -> np.ndarray:
        """Which components have a variance above rounding errors."""
        return self.variances > len(self.sums) * EPS * max(self.total_variance, 0)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each entry times ``scale``, rounded down, so that sums don't depend on the order of rows;
    null for vectors that are null, empty or hold a null, an infinite or no number."""
    doubles = vector.cast("array<double>")
    fine = (F.size(doubles) > 0) & F.forall(doubles, lambda c: F.coalesce(
        F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(fine, F.transform(doubles, lambda c: F.floor(c * scale)))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, length)


def _outer_sum(vectors: DataFrame, length: int, center: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over ``vectors`` of the outer product of each centred vector with itself."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = center(_matrix(batch.column(0).slice(at, ROWS), length))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                ["row", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = np.stack(table.column("sums").to_numpy())
        return pa.table({"row": table.column("row")[:1], "sums": [np.sort(sums, axis=0).sum(axis=0)]})

    schema = "row int, sums array<double>"
    rows = vectors.mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([r["sums"] for r in sorted(rows)])


def fit_whitening(vectors: DataFrame, most: int) -> Whitening | None:
    """Fit up to ``most`` components on the different ones among ``vectors`` (one column of long
    arrays of equal length); None if there are none."""
    distinct = save(vectors.toDF("x").distinct(), "distinct-vectors")
    count = distinct.count()
    if not count:
        return None
    by_place = distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(
        F.sum(F.col("entry").cast("decimal(38,0)")).alias("total"))
    sums = [int(r["total"]) for r in by_place.orderBy("place").collect()]
    mean = np.array(sums, np.float64) / count
    covariance = _outer_sum(distinct, len(sums), lambda rows: rows - mean) / count
    fitted = Whitening(count, sums, *top_components(covariance, most), float(np.trace(covariance)))
    varied = fitted.varied()
    white = _outer_sum(distinct, len(sums), fitted.apply) / count
    fitted.identity_error = float(np.abs(white - np.diag(varied.astype(float))).max(initial=0))
    return fitted


def whiten(embeddings: DataFrame, most: int = 4, scale: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector on the ``most`` components with the largest variance.

    Entries are first multiplied by ``scale`` and rounded down.  Each different vector counts once
    in the fit, however many copies it has.  Returns one row per vector: ``vec_id, x`` (its whole
    numbers), ``whitened`` (array of coordinates), and what is the same for all: ``n`` and ``sums``
    of the fit, ``explained`` (array of shares of the total variance) and ``identity_error``, how far
    the whitened covariance is from the identity.

    Left out are vectors that are null, empty or hold a null, infinite or no number, and those
    whose length isn't the most common one (of equally common ones, the greatest).  A component without
    variance has coordinate 0.  Without vectors the result is empty.
    """
    rows = save(embeddings.select(F.col(id_col).cast("long").alias("vec_id"), whole_numbers(
        F.col(vector_col), scale).alias("x")).where("x IS NOT NULL"), "whole-vectors")
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 0
    rows = rows.where(F.size("x") == length)
    fitted = fit_whitening(rows.select("x"), most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = fitted.apply(_matrix(batch.column(1), length))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(white), pa.list_(pa.float64()))], ["vec_id", "x", "whitened"])

    if fitted is None:
        white, same = rows.withColumn("whitened", F.array().cast("array<double>")), (0, [], [], 0.0)
    else:
        white = rows.mapInArrow(run, "vec_id long, x array<long>, whitened array<double>")
        shares = fitted.variances / fitted.total_variance if fitted.total_variance else 0 * fitted.variances
        same = (fitted.count, fitted.sums, shares.tolist(), fitted.identity_error)
    return white.select("*", F.lit(same[0]).cast("long").alias("n"),
                        F.lit(same[1]).cast("array<long>").alias("sums"),
                        F.lit(same[2]).cast("array<double>").alias("explained"),
                        F.lit(same[3]).alias("identity_error"))
