"""Embedding whitening: vectors turned into uncorrelated components of variance 1, the most telling ones first.

Means and the covariance are summed over the cluster, centred before anything is
multiplied.  The covariance matrix, whose size depends only on the number of
dimensions, is then taken apart in one place: Householder reflections make it
tridiagonal, counting sign changes (Sturm) brackets each leading eigenvalue, and
inverse iteration finds its vector, kept orthogonal to those of close
eigenvalues.  The components are sent to all tasks, which project their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Eigenvalues closer than this share of the largest one form a cluster; their vectors are kept orthogonal.
CLOSE = 1e-3
#: Components with a smaller share of the largest variance are rounding errors.
LEAST_SHARE = 1e-12
#: Vectors projected at a time.
VECTORS_AT_A_TIME = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, neighbours, basis) with matrix = basis @ T @ basis.T, by Householder reflections."""
    a, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        mirror /= size
        rest = a[k + 1 :, k:]
        rest -= 2 * np.outer(mirror, mirror @ rest)
        rest = a[k:, k + 1 :]
        rest -= 2 * np.outer(rest @ mirror, mirror)
        rest = basis[:, k + 1 :]
        rest -= 2 * np.outer(rest @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, all bracketed at once by halving."""
    radius = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    tiny = np.finfo(float).tiny
    low, high = (np.full(count, x) for x in ((diagonal - radius).min(), (diagonal + radius).max()))
    # Of n eigenvalues, the k-th largest is where the number of smaller ones reaches n - k.
    below = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        pivot, smaller = np.ones(count), np.zeros(count, int)
        for d, b in zip(diagonal, np.append(0, beside)):
            pivot = d - middle - b * b / pivot
            pivot = np.where(np.abs(pivot) < tiny / np.finfo(float).eps, -tiny / np.finfo(float).eps, pivot)
            smaller += pivot < 0
        low, high = np.where(smaller > below, low, middle), np.where(smaller > below, middle, high)


def solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """x with T x = right for a tridiagonal T, the larger of two rows leading; pivots below ``least`` count as that."""
    n = len(diagonal)
    rows = []
    first, second, value = diagonal[0], beside[0] if n > 1 else 0.0, right[0]
    for k in range(1, n):
        ahead = beside[k] if k < n - 1 else 0.0
        low = (beside[k - 1], diagonal[k], ahead, right[k])
        top = (first, second, 0.0, value)
        if abs(low[0]) > abs(top[0]):
            top, low = low, top
        top = (top[0] if abs(top[0]) > least else least, *top[1:])
        share = low[0] / top[0]
        rows.append(top)
        first, second, value = low[1] - share * top[1], low[2] - share * top[2], low[3] - share * top[3]
    x = np.zeros(n + 2)
    x[n - 1] = value / (first if abs(first) > least else least)
    for k in range(n - 2, -1, -1):
        pivot, one, two, value = rows[k]
        x[k] = (value - one * x[k + 1] - two * x[k + 2]) / pivot
    return x[:n]


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their unit vectors (as rows), at most ``count``.

    Eigenvalues below LEAST_SHARE of the largest are left out.
    """
    diagonal, beside, basis = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(matrix)))
    values = values[values > LEAST_SHARE * max(values[0], 0)]
    vectors, random = np.zeros((len(values), len(matrix))), np.random.default_rng(1)
    for k, value in enumerate(values):
        close = vectors[:k][values[:k] - value <= CLOSE * values[0]]
        x = random.standard_normal(len(matrix))
        for _ in range(4):
            x = solved(diagonal - value, beside, x / np.linalg.norm(x), np.finfo(float).eps * values[0])
            for _ in range(2):
                x -= close.T @ (close @ x)
        vectors[k] = x / np.linalg.norm(x)
    return values, vectors @ basis.T


def matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in parts, each with its vectors as the rows of a matrix."""
    for batch in batches:
        for start in range(0, len(batch), VECTORS_AT_A_TIME):
            part = batch.slice(start, VECTORS_AT_A_TIME)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def added_up(vectors: DataFrame, kind: str, shape: tuple[int, int], products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the matrix that ``products`` gives for some of them.

    Each task adds up its own share, and Spark sums the shares entry by entry.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(products(x) for _, x in matrices(batches, 0))
        if not np.isscalar(total):
            for k, row in enumerate(total):
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([row])], ["row", "entries"])

    shares = vectors.select("steps").mapInArrow(add, f"row int, entries array<{kind}>")
    entries = shares.select("row", F.posexplode("entries").alias("column", "entry")).groupBy("row", "column").agg(F.sum("entry").alias("entry")).toArrow()
    found = np.zeros(shape, np.int64 if kind == "bigint" else np.float64)
    found[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries["entry"].to_numpy()
    return found


class Whitening(NamedTuple):
    """What whitening needs to know: each component's ``axes`` row turns a centred vector into a value of variance 1."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, in whole numbers."""
        return self.n * steps - self.sums


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, steps) of the vectors that have no NULL in them and as many dimensions as most (of equally many the longer)."""
    whole = vectors.select("vec_id", F.col("steps").cast("array<bigint>").alias("steps")).where("size(steps) > 0 and not exists(steps, x -> x is null)")
    usual = whole.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("steps") == (usual.size if usual else 0))


def fitted(vectors: DataFrame, count: int) -> Whitening:
    """Learn the ``count`` leading components from all of the :func:`usable` vectors."""
    first = vectors.select(F.size("steps")).first()
    size = first[0] if first else 0
    both = added_up(vectors, "bigint", (2, size), lambda x: np.stack([x.sum(axis=0), np.full(x.shape[1], len(x))])) if size else np.zeros((2, 0), np.int64)
    start = Whitening(int(both[1].max(initial=0)), both[0], np.zeros((0, size)), np.zeros(0))
    if not start.n:
        return start

    def products(steps: np.ndarray) -> np.ndarray:
        apart = start.centred(steps) / start.n
        return apart.T @ apart

    covariance = added_up(vectors, "double", (size, size), products) / start.n
    values, components = leading_eigenvectors((covariance + covariance.T) / 2, count)
    return start._replace(axes=components / np.sqrt(values)[:, None], explained=values / max(np.trace(covariance), np.finfo(float).tiny))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""

    def products(steps: np.ndarray) -> np.ndarray:
        values = fit.centred(steps) / fit.n @ fit.axes.T
        return values.T @ values

    size = len(fit.axes)
    return float(np.abs(added_up(vectors, "double", (size, size), products) / fit.n - np.eye(size)).max()) if size else 0.0


def projected(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): each vector's value on every component.

    ``deviation`` is the exact squared distance from the mean times the square of
    the number of vectors; NULL where a BIGINT cannot hold it.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(fit)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = sent.value
        for part, steps in matrices(batches, 1):
            apart = fit.centred(steps)
            small = np.abs(apart).max() < (2**62 / apart.shape[1]) ** 0.5
            squares = ((apart if small else apart.astype(object)) ** 2).sum(axis=1).tolist()
            deviation = pa.array([s if s < 2**63 else None for s in squares], pa.int64())
            values = apart / fit.n @ fit.axes.T
            ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays([part.column(0), deviation, pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "steps").mapInArrow(project, f"vec_id {kind}, deviation bigint, whitened array<double>")


def whitened_vectors(vectors: DataFrame, count: int = 32) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): one row for each vector and component.

    ``vectors`` has ``vec_id`` and ``steps``, an array of whole numbers: real
    values are to be counted in small steps first, so that sums are exact and do
    not depend on the order of the rows.  Components are numbered from 1 by
    falling variance, of which ``explained`` is the share; their sign is
    arbitrary.  Components without variance are left out, so vectors that are
    all equal give no rows.  ``n`` is the number of vectors used.

    Vectors that are NULL, empty, hold a NULL or have another number of
    dimensions than most give no rows.  Repeated rows count and are returned
    each time.  Other columns are not read.
    """
    known = usable(vectors)
    fit = fitted(known, count)
    shares = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    rows = projected(known, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(known, fit)).alias("identity_error"),
    )
