"""Whiten vectors along their principal components, found by the Jacobi-Davidson method.

The covariance matrix is never formed. Spark multiplies it with a few directions at a time: each
task centres its vectors, projects them on the directions and adds up what they give back. The
small problems stay on the driver: they hold a few numbers per dimension, whatever the number of
vectors.

Each round finds the best eigenvectors within the directions so far (Rayleigh-Ritz). Those whose
residuals have reached double precision are locked. For the next ones, a few steps of MINRES solve
the correction equation, projected away from all that is known, and give new directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.matrices import packed, rows_as_matrix, unpacked, usable_vectors
from cinerank.llm.work import stored

Product = Callable[[np.ndarray], np.ndarray]
_STEPS = 3  # of MINRES for each correction
_ROUNDS = 500


def _away(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """``vectors`` without their parts along ``known``; twice, for the sake of rounding."""
    for _ in range(2):
        vectors = vectors - known @ (known.T @ vectors)
    return vectors


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros_like(a), where=b > 0)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, for all columns side by side.

    A column whose solution is exact stays as it is.
    """
    beta = np.linalg.norm(right, axis=0)
    before, vector = np.zeros_like(right), _ratio(right, np.broadcast_to(beta, right.shape))
    found, step, earlier = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, cosine, sine = beta, -np.ones_like(beta), np.zeros_like(beta)
    delta, epsilon, last = np.zeros_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        image = product(vector)
        alpha = (vector * image).sum(axis=0)
        image = image - alpha * vector - last * before
        last = np.linalg.norm(image, axis=0)
        side, gamma = cosine * delta + sine * alpha, sine * delta - cosine * alpha
        length = np.hypot(gamma, last)
        step, earlier = _ratio(vector - side * step - epsilon * earlier, np.broadcast_to(length, right.shape)), step
        delta, epsilon = -cosine * last, sine * last
        cosine, sine = _ratio(gamma, length), _ratio(last, length)
        found, left = found + cosine * left * step, sine * left
        before, vector = vector, _ratio(image, np.broadcast_to(last, right.shape))
    return found


def largest_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator without negative ones, falling,
    and their eigenvectors as columns, to double precision."""
    count = min(count, size)
    wide = 3 * count
    tolerance = 4 * size * np.finfo(float).eps
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(size, min(size, wide + count))))[0]
    image = product(basis)
    locked, values = np.zeros((size, 0)), []
    for _ in range(_ROUNDS):
        small = basis.T @ image
        ritz, mix = np.linalg.eigh((small + small.T) / 2)
        ritz, basis, image = ritz[::-1], basis @ mix[:, ::-1], image @ mix[:, ::-1]
        residuals = _away(image - basis * ritz, locked)
        exact = np.linalg.norm(residuals, axis=0) <= tolerance * max([*values, ritz[0]])
        # A basis of the whole space leaves nothing to correct.
        exact |= basis.shape[1] + len(values) >= size
        done = min(int(np.argmin(np.append(exact, False))), count - len(values))
        values += ritz[:done].tolist()
        locked = np.hstack((locked, basis[:, :done]))
        if len(values) == count:
            return np.array(values), locked
        basis, image = basis[:, done:], _away(image[:, done:], locked)

        near, shifts = basis[:, :wide], ritz[done : done + wide]

        def projected(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - near * (near * x).sum(axis=0)

        def shifted(x: np.ndarray) -> np.ndarray:
            x = projected(x)
            return projected(product(x) - shifts * x)

        corrections = minres(shifted, -projected(residuals[:, done : done + wide]), _STEPS)
        if basis.shape[1] > 3 * wide:
            basis, image = basis[:, : 2 * wide], image[:, : 2 * wide]
        known = np.hstack((locked, basis))
        corrections = _away(corrections / np.maximum(np.linalg.norm(corrections, axis=0), 1e-300), known)
        new = np.linalg.qr(corrections[:, : size - known.shape[1]])[0]
        new = np.linalg.qr(_away(new, known))[0]
        basis, image = np.hstack((basis, new)), np.hstack((image, _away(product(new), locked)))
    raise ArithmeticError(f"eigenvectors did not reach double precision in {_ROUNDS} rounds")


@dataclass(frozen=True)
class Whitening:
    """What vectors of one width need to be whitened; it holds ``width`` numbers per component."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def _sums(matrices: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and their exact sums per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for rows, _ in unpacked(batches):
            total = total + np.append(rows.sum(axis=0, dtype=np.int64), len(rows))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["slot", "value"])

    added = matrices.mapInArrow(add, "slot int, value long").groupBy("slot").agg(F.sum("value").alias("value"))
    *sums, n = (row["value"] for row in sorted(added.collect()))
    return n, sums


def _centred_product(matrices: DataFrame, n: int, sums: list[int]) -> Product:
    """Multiplies directions with the covariance matrix, in one pass over the vectors.

    The last column of what it returns has the variance of each dimension.
    """
    mean = np.array(sums) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(mean), directions.shape[1] + 1))
            for rows, _ in unpacked(batches):
                centred = rows - mean
                total[:, :-1] += centred.T @ (centred @ directions)
                total[:, -1] += (centred * centred).sum(axis=0)
            slots = pa.array(range(total.size), pa.int32())
            yield pa.RecordBatch.from_arrays([slots, pa.array(total.ravel())], names=["slot", "value"])

        added = matrices.mapInArrow(add, "slot int, value double").groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
        return (added.sort_values("slot")["value"].to_numpy() / n).reshape(len(mean), -1)

    return product


def learn_whitening(matrices: DataFrame, components: int) -> Whitening:
    """Fit to distinct vectors of one width, packed into matrices."""
    n, sums = _sums(matrices)
    measured = _centred_product(matrices, n, sums)
    trace = float(measured(np.zeros((len(sums), 1)))[:, -1].sum())
    values, vectors = largest_eigenpairs(lambda x: measured(x)[:, :-1], len(sums), components)
    # Along the other directions the vectors don't differ, so nothing can be scaled to one.
    spread = values > 16 * len(sums) * np.finfo(float).eps * trace
    values, vectors = values[spread], vectors[:, spread]
    error = 0.0
    if len(values):
        covariance = vectors.T @ measured(vectors)[:, :-1] / np.sqrt(np.outer(values, values))
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(n, sums, values, vectors, trace, error)


def _deviations(rows: np.ndarray, fit: Whitening) -> pa.Array:
    """Exact sums of ``(n * x - S) ** 2`` over the dimensions."""
    apart = rows * fit.n - np.array(fit.sums)
    most = int(np.abs(apart).max(initial=0))
    if most * most * apart.shape[1] >= 1 << 63:
        apart = apart.astype(object)
    found = (apart * apart).sum(axis=1)
    return pa.array([Decimal(int(value)) for value in found], pa.decimal128(38, 0))


def whitened_rows(rows: DataFrame, components: int = 4) -> DataFrame:
    """Every vector along the first principal components, scaled to a variance of one.

    ``rows`` has a long ``vec_id`` and ``vector``, an array of long. Returns one row per vector and
    component: ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors, to which all is fitted),
    ``deviation`` (the exact squared distance from the mean, times n squared), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (the largest
    difference between the covariance of the results and the identity).

    Null and empty vectors and those that hold a null are left out. Repeated rows come out as often
    as they go in. Vectors of different widths are whitened apart. Components along which the
    vectors don't differ are left out, so equal vectors and empty tables give no rows.
    """
    clean = usable_vectors(rows.select("vec_id", "vector"))
    matrices = stored(packed(clean.select("vector").distinct()), "whitening-vectors")
    widths = [row["width"] for row in matrices.select("width").distinct().collect()]
    fits = {width: learn_whitening(matrices.where(F.col("width") == width), components) for width in widths}

    def project(width: int, fit: Whitening):
        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean, scaled = np.array(fit.sums) / fit.n, fit.vectors / np.sqrt(fit.values)
            count = len(fit.values)
            for batch in batches:
                values = rows_as_matrix(batch.column(1), width)
                each = pa.array(np.repeat(np.arange(batch.num_rows), count))
                size = batch.num_rows * count
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(each),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                        pa.array(np.full(size, fit.n)),
                        _deviations(values, fit).take(each),
                        pa.array(((values - mean) @ scaled).ravel()),
                        pa.array(np.tile(fit.values / fit.trace, batch.num_rows)),
                        pa.array(np.full(size, fit.identity_error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

        return whiten

    layout = (
        "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double"
    )
    found = [
        clean.where(F.size("vector") == width).mapInArrow(project(width, fit), layout)
        for width, fit in fits.items()
        if len(fit.values)
    ]
    return reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], layout)
