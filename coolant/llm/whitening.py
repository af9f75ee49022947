"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The eigenvectors of the covariance are built up step by step. A task starts with no spread and adds
centred rows as rank-one changes of its eigenvectors and eigenvalues: the new eigenvalues solve the
secular equation, and directions that a row doesn't touch are left alone (deflation). Spectra of
tasks are merged the same way, one eigenvector after another.

What rounding leaves over is removed by a Rayleigh-Ritz step: the covariance of all vectors is taken
in the coordinates found so far, where it is almost diagonal, and solved exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.session import ship_package

FAN_IN = 32  # partial results that are merged at once


def is_finite(vector: str | Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce(whole, F.lit(False))


class Spectrum(NamedTuple):
    """Count and exact sums of vectors, with eigenvalues (ascending) and eigenvectors of their scatter around the mean."""

    count: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        # Whole and remaining part apart: large sums would lose digits in one division.
        return np.array([s // self.count + s % self.count / self.count for s in self.sums])


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots r of 1 + sum(weights / (poles - r)), one above each pole, and the matrix of poles - r.

    Each root is measured from the nearer of its two poles, so that small distances keep their
    digits. Between the poles the sum is replaced by two simple fractions with the same slope.
    """
    above = np.append(poles[1:], poles[-1] + 2 * weights.sum())
    width = above - poles
    from_poles = np.subtract.outer(poles, poles)
    left = np.tri(len(poles)).T
    root = width / 2
    at_middle = 1 + weights @ (1 / (from_poles - root))
    right = at_middle < 0
    right[-1] = False
    origin = np.where(right, above, poles)
    from_origin = np.subtract.outer(poles, origin)
    near = 1e-30 * width  # no root lies on its pole
    low = np.where(right, -root, np.where(at_middle < 0, root, near))
    high = np.where(right, -near, np.where(at_middle < 0, width, root))
    root = (low + high) / 2
    gap, terms = np.empty_like(from_origin), np.empty_like(from_origin)
    for _ in range(40):
        np.subtract(from_origin, root, out=gap)
        np.reciprocal(gap, out=terms)
        value = 1 + weights @ terms
        terms *= terms
        slope = weights @ terms
        terms *= left
        slope_left = weights @ terms
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        to_left, to_right = poles - origin - root, above - origin - root
        c = value - to_left * slope_left - to_right * (slope - slope_left)
        a = (to_left + to_right) * value - to_left * to_right * slope
        b = to_left * to_right * value
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - spread) / np.where(c == 0, 1, 2 * c), 2 * b / np.where(a + spread == 0, 1, a + spread))
        new = root + step
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        close = (np.abs(new - root) <= 1e-6 * np.abs(new)).all()
        root = new
        if close:  # digits double with each step
            break
    np.subtract(from_origin, root, out=gap)
    return origin + root, np.where(gap == 0, np.finfo(float).tiny, gap)


def rank_one(values: np.ndarray, vectors: np.ndarray, vector: np.ndarray, weight: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after ``weight`` times the vector's outer product with itself is added."""
    z = vector @ vectors * np.sqrt(weight)
    size = np.sqrt(z @ z)
    scale = max(values[-1], size * size)
    if size * size <= 1e-30 * scale or size == 0:
        return values, vectors
    same = np.diff(values) <= 1e-14 * scale
    if same.any():  # of equal eigenvalues' directions, turn one towards the vector and the others away from it
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
        vectors = vectors.copy()
        for first, last in edges.reshape(-1, 2):
            part, length = slice(first, last + 1), np.sqrt(z[first:last + 1] @ z[first:last + 1])
            mirror = z[part].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            if length:
                vectors[:, part] -= np.outer(vectors[:, part] @ mirror, mirror * (2 / (mirror @ mirror)))
                z[part], z[last] = 0, -np.copysign(length, z[last])
    touched = np.abs(z) * size > 1e-15 * scale
    if not touched.any():
        return values, vectors
    roots, gap = secular_roots(values[touched], z[touched] ** 2)
    turn = z[touched][:, None] / gap
    turn /= np.sqrt(np.einsum("ij,ij->j", turn, turn))
    if touched.all():
        return roots, vectors @ turn
    values, vectors = values.copy(), vectors.copy()
    values[touched], vectors[:, touched] = roots, vectors[:, touched] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _with(known: Spectrum, count: int, sums: tuple[int, ...], changes: Iterable[np.ndarray]) -> Spectrum:
    """Add ``count`` vectors whose scatter around their own mean is the sum of the changes' outer products."""
    values, vectors = known.values, known.vectors
    if known.count:
        away = Spectrum(count, sums, values, vectors).mean - known.mean
        values, vectors = rank_one(values, vectors, away, known.count * count / (known.count + count))
    for change in changes:
        values, vectors = rank_one(values, vectors, change)
    return Spectrum(known.count + count, tuple(s + t for s, t in zip(known.sums, sums)), values, vectors)


def add_rows(rows: np.ndarray, known: Spectrum | None = None) -> Spectrum:
    """Add the rows of an integer matrix to a spectrum.

    Many rows are first turned into as many as they have columns, by an orthogonal factorisation,
    which leaves their scatter as it is.
    """
    size = rows.shape[1]
    sums = tuple(map(int, rows.sum(0)))
    around_mean = rows - Spectrum(len(rows), sums, rows, rows).mean
    known = known or Spectrum(0, (0,) * size, np.zeros(size), np.eye(size))
    return _with(known, len(rows), sums, np.linalg.qr(around_mean, mode="r"))


def merge(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of both sets of vectors."""
    return _with(a, b.count, b.sums, (np.sqrt(np.maximum(b.values, 0)) * b.vectors).T)


def _matrices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows whose vectors have the same length, with their vectors as a matrix."""
    for batch in batches:
        lengths = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a and lengths[a]:
                part = batch.slice(a, b - a)
                yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)


def _combined(frame: DataFrame, column: str, add: Callable, join: Callable) -> dict:
    """One result for each vector length over all rows: ``add(matrix, result)`` in tasks, ``join(a, b)`` between them.

    Tasks' results are merged ``FAN_IN`` at a time, so the driver gets no more than that.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for _, matrix in _matrices(batches, column):
            found[matrix.shape[1]] = add(matrix, found.get(matrix.shape[1]))
        yield pa.record_batch([pa.array([pickle.dumps(found)], pa.binary())], ["found"])

    def joined(pickled: Iterable[bytes]) -> dict:
        total = {}
        for found in map(pickle.loads, pickled):
            for length, value in found.items():
                total[length] = join(total[length], value) if length in total else value
        return total

    def fold_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = joined(x.as_py() for batch in batches for x in batch.column(0))
        yield pa.record_batch([pa.array([pickle.dumps(total)], pa.binary())], ["found"])

    parts = frame.select(column).mapInArrow(fold, "found binary")
    number = frame.rdd.getNumPartitions()
    while number > FAN_IN:
        number = -(-number // FAN_IN)
        parts = parts.repartition(number).mapInArrow(fold_again, "found binary")
    return joined(bytes(row[0]) for row in parts.collect())


def whiten(frame: DataFrame, vector_col: str, components: int = 32, id_col: str = "vec_id") -> DataFrame:
    """Each vector's coordinates along the components of largest variance, each with variance 1.

    ``vector_col`` holds arrays of long, so sums are exact. Columns: the id, component (from 1), n
    (vectors in all), deviation (exact sum of (n * x - sum of x)^2 over the vector; null where it
    exceeds a long), whitened, explained (the component's share of all variance) and identity_error
    (largest deviation of the whitened vectors' covariance from the identity).

    Null and empty vectors, and those with null entries, are left out. Where lengths differ, only vectors of the most common
    length count (the longer one in a tie). Repeated rows and ids count as often as they occur.
    Components without variance are 0 for all vectors. An empty table gives no rows.
    """
    spark = frame.sparkSession
    ship_package(spark)
    kind = frame.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = frame.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(
        "size(x) > 0 and forall(x, c -> c is not null)")
    spectra = _combined(rows, "x", add_rows, merge)
    if not spectra:
        return spark.createDataFrame([], schema)
    size, found = max(spectra.items(), key=lambda x: (x[1].count, x[0]))
    n, sums, mean = found.count, np.array(found.sums, object), found.mean
    basis = np.linalg.qr(found.vectors)[0]

    def scatter(turn: np.ndarray) -> np.ndarray:
        """Covariance of all vectors in the coordinates given by the columns of ``turn``."""
        def add(matrix: np.ndarray, known: np.ndarray | None) -> np.ndarray | float:
            if matrix.shape[1] != size:
                return 0.0
            along = (matrix - mean) @ turn
            return along.T @ along + (0.0 if known is None else known)

        return _combined(rows, "x", add, lambda a, b: a + b)[size] / n

    ritz = scatter(basis)
    values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
    top = np.argsort(-values, kind="stable")[:components]
    variance, total = values[top], float(np.trace(ritz))
    some = variance > 1e-13 * max(total, 1e-300)
    directions = basis @ turn[:, top] * np.where(some, 1 / np.sqrt(np.where(some, variance, 1)), 0)
    error = float(np.abs(scatter(directions) - np.eye(len(top))).max())
    explained = np.where(some, variance / (total or 1), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches, "x"):
            if matrix.shape[1] != size:
                continue
            rows, k = len(matrix), len(top)
            apart = matrix.astype(object) * n - sums if n * np.abs(matrix - mean).max() > 2 ** 31 / size else (
                matrix * n - sums.astype(np.int64))
            deviation = [int(d) if d < 2 ** 63 else None for d in (apart ** 2).sum(1).tolist()]
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.record_batch([
                part.column("id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)), pa.array(deviation, pa.int64()).take(each),
                pa.array(((matrix - mean) @ directions).ravel()), pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of all embeddings, in steps of 1/64 so that sums don't depend on their order."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(is_finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten(vectors.select("vec_id", steps.alias("steps")), "steps")
