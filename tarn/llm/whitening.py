"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first cut to multiples of ``1 / scale``.  As whole numbers, their
sums and products are exact, so the fit is the same under any partitioning.
Spark sums up the scatter of the distinct vectors around their mean.  What is
left is one matrix as wide as a vector: a pivoted Cholesky factorisation gives
its triangular factor, and one-sided Jacobi rotations make the columns of that
factor orthogonal.  Their squared norms are then the eigenvalues and the
normalised columns the components, small ones as accurate as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.session import scratch_path

#: Whole numbers up to this size are exact as doubles.
EXACT = 2**53


class Whitening(NamedTuple):
    """A fitted transform.  ``sums`` are the exact totals of ``count`` distinct
    vectors; ``components`` holds one unit column for each of ``variances``,
    which fall; ``trace`` is the variance of all dimensions together.
    ``identity_error`` tells how far the whitened vectors' covariance is from
    the identity, at most, over its entries."""

    scale: int
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float | None = None


def whole_entries(vector: Column, scale: int) -> Column:
    """A vector's entries times ``scale``, rounded down; null if any is null or not finite."""
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda v: F.floor(F.lit(scale) * v.cast("double"))))


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of ``a``, transposed, and ``b``, as Python integers."""
    if len(a) * float(np.abs(a).max()) * float(np.abs(b).max()) < EXACT:
        return (a.astype(float).T @ b.astype(float)).astype(np.int64).astype(object)
    return a.astype(object).T @ b.astype(object)


def summed_products(fit: DataFrame, centre: np.ndarray, squares: bool) -> np.ndarray:
    """Sums over all vectors ``x`` of the fit table, each as ``y = (1, x - centre)``:
    of ``y``, as a matrix of one row, or of all products of its entries.

    Each task sends one number for each entry of the matrix.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            y = np.hstack([np.ones((len(x), 1), np.int64), x - centre])
            found = exact_product(y if squares else y[:, :1], y)
            total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel().tolist(), pa.decimal128(38, 0))], names=["i", "j", "v"])

    entries = fit.mapInArrow(add, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    wide = len(centre) + 1
    matrix = np.zeros((wide if squares else 1, wide), object)
    matrix[entries["i"].to_numpy(), entries["j"].to_numpy()] = [int(v) for v in entries["v"].to_pylist()]
    return matrix


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor whose product with its own transpose is ``matrix``: lower
    triangular once its rows are in the order of their pivots.  Has one column
    for each independent dimension."""
    rest, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * rest.diagonal().max(initial=0.0)
    while len(columns) < len(matrix):
        pivot = rest.diagonal().argmax()
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def rotated_columns(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal.

    The columns are paired as in a tournament, so each round rotates half as
    many disjoint pairs as there are columns, all at once.
    """
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    enough = max(len(factor), 8) * np.finfo(float).eps
    worst = np.inf
    while half and worst > enough:
        worst = 0.0
        for _ in range(len(order) - 1):
            p, q = order[:half], order[:half - 1:-1]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.where(aa * bb > 0, np.sqrt(aa) * np.sqrt(bb), np.inf)
            worst = max(worst, cosine.max())
            turn = cosine > 0
            zeta = (bb - aa) / np.where(turn, 2 * ab, 1.0)
            t = np.where(turn, np.copysign(1.0, zeta) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            c = 1 / np.hypot(1.0, t)
            columns[:, p], columns[:, q] = c * a - c * t * b, c * t * a + c * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return columns


def fit_whitening(vectors: DataFrame, components: int = 4, vector: str = "embedding", scale: int = 256) -> Whitening | None:
    """Fit the transform on each distinct vector once, copies aside.

    Vectors that are null or hold a null, NaN or infinite entry take no part,
    nor do those of another length than the most common one (the longer one of
    two).  Returns None if no vector is left.  Directions whose variance is zero,
    or lost in rounding beside the largest, give no component, so there may be
    fewer than asked for.  The driver holds one matrix as wide as a vector,
    however many vectors there are.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "distinct-vectors")
    vectors.select(whole_entries(F.col(vector), scale).alias("x")).where("size(x) > 0").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    widest = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widest is None:
        return None
    fit = fit.where(F.size("x") == widest["width"])
    (n, *sums), = summed_products(fit, np.zeros(widest["width"], np.int64), squares=False)
    centre = np.array([round(s / n) for s in sums], np.int64)
    products = summed_products(fit, centre, squares=True)
    # Exact: n * n times the covariance, what rounding the centre left over included.
    covariance = ((n * products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])) / (n * n)).astype(float)
    columns = rotated_columns(pivoted_cholesky(covariance))
    variances = (columns * columns).sum(axis=0)
    best = np.argsort(-variances, kind="stable")[:components]
    best = best[variances[best] > 0]
    model = Whitening(scale, n, np.array(sums, object), columns[:, best] / np.sqrt(variances[best]), variances[best],
                      float(covariance.trace()))
    return model._replace(identity_error=identity_error(fit, model))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest entry, by size, of the whitened vectors' covariance minus the identity."""
    k = len(model.variances)
    if not k:
        return 0.0
    white = fit.select(F.lit(0).alias("id"), "x").mapInArrow(projection(model), "id int, deviation decimal(38,0), whitened array<double>")
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def projection(model: Whitening):
    """A function over Arrow batches of keys and whole vectors, see ``whiten``."""
    mean = np.array([s / model.count for s in model.sums], float)
    weights = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            largest = model.count * int(np.abs(x).max()) + max(map(abs, model.sums))
            whole = np.int64 if largest * largest * x.shape[1] < 2**63 else object
            off = x.astype(whole) * model.count - model.sums.astype(whole)
            deviation = (off * off).sum(axis=1)
            deviation = (pa.array(deviation).cast(pa.decimal128(38, 0)) if whole is np.int64
                         else pa.array(deviation.tolist(), pa.decimal128(38, 0)))
            white = (x - mean) @ weights
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), deviation, pa.ListArray.from_arrays(offsets, white.ravel())], names=["id", "deviation", "whitened"])

    return project


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector that can take part, as ``key``, ``deviation`` and ``whitened``.

    ``whitened`` has one entry for each component of the model.  ``deviation``
    is the exact squared distance to the mean, times the square of the model's
    ``count``.  Repeated rows stay; a null key stays null.
    """
    whole = vectors.select(F.col(key).alias("id"), whole_entries(F.col(vector), model.scale).alias("x")).where(
        F.size("x") == len(model.sums))
    kind = vectors.schema[key].dataType.simpleString()
    return whole.mapInArrow(projection(model), f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", key)
