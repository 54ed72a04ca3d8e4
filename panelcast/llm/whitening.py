"""Whitening of embeddings: uncorrelated components with variance one, commonest direction first.

The covariance is summed up in Spark.  Its eigenvectors are first found in single precision and
then corrected by matrix products in double precision, after Ogita and Aishima; directions whose
eigenvalues lie too close together for that are told apart by small problems of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS = 8192


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A list array without NULLs as one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def covariance(vectors: DataFrame, name: str, n: int, mean: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``n``) of the array column ``name``, centred before multiplying.

    Tasks send one row per dimension, so what reaches the driver depends on the number of
    dimensions alone.
    """
    size = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS):
                centred = _matrix(batch.column(0).slice(i, _ROWS)) - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["row", "products"])

    parts = vectors.select(name).mapInArrow(products, "row int, products array<double>")
    sums = (parts.select("row", F.posexplode("products").alias("col", "product"))
            .groupBy("row", "col").agg(F.sum("product").alias("product")).toArrow())
    out = np.zeros((size, size))
    out[sums["row"].to_numpy(), sums["col"].to_numpy()] = sums["product"].to_numpy()
    return (out + out.T) / (2 * n)


def _single_precision(matrix: np.ndarray) -> np.ndarray:
    """Eigenvectors of a symmetric matrix, scaled so that single precision can hold it."""
    scale = np.abs(matrix).max()
    return np.linalg.eigh((matrix / (scale or 1)).astype("float32"))[1].astype("float64")


def _orthogonal(vectors: np.ndarray) -> np.ndarray:
    """Nearly orthogonal unit vectors (columns), made so to double precision."""
    for _ in range(2):
        vectors = vectors + vectors @ (np.eye(vectors.shape[1]) - vectors.T @ vectors) / 2
    return vectors


def _clusters(values: np.ndarray, gap: float) -> Iterator[np.ndarray]:
    """Positions of values that follow one another at no more than ``gap``, two at least."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        if len(group) > 1:
            yield group


def eigenvectors(matrix: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix.

    Each round squares the error of the vectors.  A correction grows as two eigenvalues come
    closer, so those within a thousand times the present error are left out of it but for making
    their vectors orthogonal; the matrix within the span of such vectors, less its mean
    eigenvalue, is then solved on its own.  Rounds end when the error no longer falls.
    """
    found, last, norm = _single_precision(matrix), np.inf, np.linalg.norm(matrix, 2)
    best = found
    for _ in range(rounds):
        skew = np.eye(len(matrix)) - found.T @ found
        inner = found.T @ matrix @ found
        values = np.diag(inner) / (1 - np.diag(skew))
        error = 2 * (np.linalg.norm(inner - np.diag(values), 2) + norm * np.linalg.norm(skew, 2))
        if not error < last:
            break
        best, last = found, error
        gaps = values[None, :] - values[:, None]
        close = 1000 * error
        near = np.abs(gaps) <= close
        step = np.where(near, skew / 2, (inner + values[None, :] * skew) / np.where(near, 1, gaps))
        found = found + found @ step
        for group in _clusters(values, close):
            part = found[:, group]
            shifted = part.T @ (matrix @ part - values[group].mean() * part)
            found[:, group] = part @ _orthogonal(_single_precision((shifted + shifted.T) / 2))
    best = _orthogonal(best)
    values = np.einsum("ij,ij->j", best, matrix @ best)
    order = np.argsort(-values, kind="stable")
    best = best[:, order]
    return values[order], best * np.where(best[np.abs(best).argmax(axis=0), range(len(best))] < 0, -1, 1)


@dataclass
class Whitening:
    """What was learnt from ``n`` vectors: their sums by dimension, and one row per component."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The share of all variance that each component has."""
        return [float(v / self.total_variance) for v in self.variances]

    def apply(self, vector: Column) -> Column:
        """The whitened components of each vector as array<double>."""
        mean = np.array([s / self.n for s in self.sums]) if self.n else np.zeros(0)
        weights = (self.directions / np.sqrt(self.variances)[:, None]).T

        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                parts = [list((_matrix(vectors.slice(i, _ROWS)) - mean) @ weights) for i in range(0, len(vectors), _ROWS)]
                yield pa.array([row for part in parts for row in part], pa.list_(pa.float64()))

        return F.arrow_udf(project, "array<double>").asNondeterministic()(vector)


def fit(vectors: DataFrame, name: str, components: int = 16) -> Whitening:
    """Learn the whitening of whole-number vectors in the array<long> column ``name``.

    The vectors must be of one length and hold no NULL.  Each row counts; take repeated vectors
    out before if they shouldn't.  ``vectors`` is read four times, so write it first.  There are
    at most ``components`` components, and none for directions in which the vectors do not
    differ.  With no rows there are none.  ``identity_error`` is the largest difference between
    the covariance of the whitened vectors and the identity matrix.
    """
    size = vectors.select(F.size(name).alias("size")).first()
    sums = [F.sum(F.get(name, F.lit(i))).alias(f"s{i}") for i in range(size["size"] if size else 0)]
    n, *totals = vectors.agg(F.count(F.lit(1)), *sums).first()
    if not totals:
        return Whitening(n, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    matrix = covariance(vectors, name, n, np.array([s / n for s in totals]))
    values, found = eigenvectors(matrix)
    kept = np.flatnonzero(values[:components] > len(values) * np.finfo(float).eps * values[0])
    model = Whitening(n, totals, values[kept], found[:, kept].T, float(np.trace(matrix)))
    if len(kept):
        white = vectors.select(model.apply(F.col(name)).alias("white"))
        model.identity_error = float(np.abs(covariance(white, "white", n, np.zeros(len(kept))) - np.eye(len(kept))).max())
    return model


def whole_numbers(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Vectors on a grid of ``steps`` per unit, as array<long>, so that equal ones can be found.

    NULL for a NULL vector and for one that holds a NULL, NaN, an infinity or a number that does
    not fit the grid.
    """
    fits = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0 ** 40)
    return F.when(F.forall(vector, fits), F.transform(
        vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + offset))
