"""Whitening of embeddings: the strongest directions of their covariance, each scaled to unit variance.

Spark sums the vectors and then, in a second pass, the products of the centred vectors. What reaches the driver is one
matrix of the vectors' width, whatever the number of rows. Its leading eigenvectors are found by contour integration
(the FEAST method): the resolvent is integrated around the wanted interval of the spectrum, which projects onto the
eigenvectors inside it, and a Rayleigh-Ritz step takes them out of the projected space. How many eigenvalues lie in the
interval is known beforehand from the inertia of the shifted matrix, so a missed one is noticed.

Vectors that are null or hold null, NaN or infinite entries take no part, nor do those of another length than most.
Repeated rows count as often as they occur. Directions without variance cannot be scaled and are left out, so a table
with fewer than two different vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.llm import tables
from tastecircle.llm.vectors import finite_vectors, matrix, same_length

COMPONENTS = 8
NODES, ROUNDS, PRECISION = 16, 60, 2e-14


# ------------------------------------------------------------------ eigenvectors of one symmetric matrix

def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the tridiagonal matrix that reflections turn a symmetric matrix into."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size == 0:
            continue
        rest = a[k + 1:, k:]
        rest -= np.outer(2 / size * v, v @ rest)
        rest = a[k:, k + 1:]
        rest -= np.outer(rest @ v, 2 / size * v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above shift: the positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, positive = 1.0, 0
    for d, o in zip(diagonal, np.append(0.0, off)):
        pivot = d - shift - o * o / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        positive += pivot > 0
    return positive


def lower_edge(diagonal: np.ndarray, off: np.ndarray, bottom: float, top: float, wanted: int) -> float:
    """A shift with exactly the wanted number of eigenvalues above it, or more where equal ones can't be told apart."""
    low, high = bottom, top
    while high - low > 1e-12 * max(abs(bottom), abs(top)):
        middle = (low + high) / 2
        above = count_above(diagonal, off, middle)
        if above == wanted:
            return middle
        low, high = (middle, high) if above > wanted else (low, middle)
    return low


def leading_eigenvectors(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size, scale = len(a), np.abs(a).sum(1).max(initial=0.0)
    wanted = min(wanted, size)
    if scale == 0 or not wanted:
        return np.zeros(0), np.zeros((size, 0))
    a = a / scale
    diagonal, off = tridiagonal(a)
    top = 1.01
    edge = lower_edge(diagonal, off, -top, top, wanted)
    inside = count_above(diagonal, off, edge)
    angle, weight = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (angle + 1))
    centre, radius = (top + edge) / 2, (top - edge) / 2
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * inside + 8)))
    for _ in range(ROUNDS):
        projected = sum(w / 2 * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - a, basis)).real
                        for t, w in zip(turn, weight))
        frame, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(frame.T @ a @ frame)
        basis = frame @ mix
        chosen = np.flatnonzero(values > edge)[::-1]
        errors = np.linalg.norm(a @ basis[:, chosen] - basis[:, chosen] * values[chosen], axis=0)
        if len(chosen) == inside and errors.max() < PRECISION * np.sqrt(size):
            return values[chosen][:wanted] * scale, basis[:, chosen][:, :wanted]
    raise ArithmeticError(f"{inside} eigenvalues lie above {edge * scale}, but the projection did not settle on them")


# ------------------------------------------------------------------ sums over all vectors

def summed(rows: DataFrame, column: str, scale: int, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The entrywise sum, over all rows, of the flat array that of_batch makes of a batch's matrix.

    Every task sends one array; its length depends on the vectors' width only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(matrix(batch.column(0), scale))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["sums"])

    parts = rows.select(column).mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "value"))
    return [r["value"] for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]


@dataclass
class Whitening:
    """What turns a vector into its whitened components: (x - mean) @ directions / sqrt(variances)."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean; the mean's whole part is taken off first, which loses nothing."""
        whole = self.sums // self.n
        return x - whole - (self.sums - whole * self.n) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))


def fit(rows: DataFrame, column: str, scale: int, count: int, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from all rows, which hold finite vectors of one length."""
    sums = np.array(summed(rows, column, scale, lambda x: x.sum(0).astype(np.int64), "long"), np.int64)
    found = Whitening(count, sums, np.ones(0), np.zeros((len(sums), 0)), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        c = found.centred(x)
        return (c.T @ c).ravel()

    covariance = np.array(summed(rows, column, scale, products, "double")).reshape(len(sums), len(sums)) / count
    variances, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
    kept = variances > len(sums) * np.finfo(float).eps * np.trace(covariance)
    return Whitening(count, sums, variances[kept], directions[:, kept], float(np.trace(covariance)))


def identity_error(rows: DataFrame, column: str, scale: int, found: Whitening) -> float:
    """Largest entry by which the covariance of the whitened rows differs from the identity, measured on all rows."""
    def products(x: np.ndarray) -> np.ndarray:
        w = found.apply(x)
        return np.concatenate((w.sum(0), (w.T @ w).ravel()))

    size = len(found.variances)
    values = np.array(summed(rows, column, scale, products, "double")) / found.n
    mean, square = values[:size], values[size:].reshape(size, size)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(size)).max())


def whiten(rows: DataFrame, key: str, column: str, scale: int, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: its key, component, n, deviation, whitened, explained and identity_error.

    Entries are first rounded down to multiples of 1 / scale. ``deviation`` is the exact sum of (n x - sum of x)^2 over the
    dimensions, NULL where it exceeds a long. ``explained`` is the component's share of the total variance.
    """
    usable, size, count = same_length(finite_vectors(rows.select(key, column), column), column)
    schema = f"{key} {dict(rows.dtypes)[key]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not count or not size:
        return rows.sparkSession.createDataFrame([], schema)
    found = fit(usable, column, scale, count, components)
    width = len(found.variances)
    if not width:
        return rows.sparkSession.createDataFrame([], schema)
    error, explained = identity_error(usable, column, scale, found), found.variances / found.total_variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), scale)
            far = found.n * x.astype(np.int64) - found.sums
            fits = (far.astype(np.float64) ** 2).sum(1) < 2.0 ** 63 - 2.0 ** 12
            owner = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(owner), found.n)), pa.array((far * far).sum(1)[owner], mask=~fits[owner]),
                pa.array(found.apply(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(owner), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first components, with entries in steps of 1/1024."""
    return whiten(tables.embeddings(spark, data_dir), "vec_id", "embedding", 1024)
