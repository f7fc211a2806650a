"""Whitening embeddings: their leading principal components, scaled to unit variance.

The covariance matrix is never formed.  Its eigenvectors come from the Jacobi-Davidson
method, which only needs products of the covariance with a few vectors; each product
is one pass over the embeddings, on all executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.llm.vectors import matrix

_ROUNDING = np.finfo(float).eps
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def _correction(product: Callable[[np.ndarray], np.ndarray], known: np.ndarray, values: np.ndarray,
                residuals: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of the correction equations, one for each column of ``residuals``.

    MINRES: of all vectors that ``steps`` products reach, the one with the smallest
    remaining error.  The equations are projected to the complement of ``known``."""
    def project(y: np.ndarray) -> np.ndarray:
        return y - known @ (known.T @ y)

    start = -project(residuals)
    sizes = np.linalg.norm(start, axis=0)
    reached, system = [start / np.maximum(sizes, 1e-300)], np.zeros((len(sizes), steps + 1, steps))
    for step in range(steps):
        image = project(product(reached[-1]) - reached[-1] * values)
        for repeat in range(2):  # twice, so that rounding leaves them orthogonal
            for i, old in enumerate(reached):
                share = (old * image).sum(axis=0)
                system[:, i, step] += share
                image = image - old * share
        system[:, step + 1, step] = np.linalg.norm(image, axis=0)
        reached.append(image / np.maximum(system[:, step + 1, step], 1e-300))
    out = np.zeros_like(start)
    for column, size in enumerate(sizes):
        weights = np.linalg.lstsq(system[column], np.eye(steps + 1)[0] * size)[0]
        out[:, column] = sum(v[:, column] * w for v, w in zip(reached, weights))
    return out


def _new_directions(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal ``known``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    for repeat in range(2):
        vectors = vectors - known @ (known.T @ vectors)
    left, size, _ = np.linalg.svd(vectors, full_matrices=False)
    left = left[:, size > 1e-10]
    return np.linalg.qr(left - known @ (known.T @ left))[0]


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, count: int,
                       inner_steps: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their eigenvectors, as columns.

    ``product`` multiplies the symmetric matrix by the columns it gets.  All wanted pairs
    are improved together, so that an iteration costs ``inner_steps`` + 1 products.
    A pair is locked when its residual is down to rounding, and later ones stay orthogonal to it.
    """
    left = count = min(count, dims)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, count)))[0]
    images, locked, found = product(basis), np.zeros((dims, 0)), np.zeros(0)
    stuck, smallest = 0, np.inf
    while left:
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images[:, :left] - basis[:, :left] * values[:left]
        errors = np.linalg.norm(residuals, axis=0) / max(abs(found[0] if len(found) else values[0]), 1e-300)
        stuck, smallest = (0, errors[0]) if errors[0] < smallest / 2 else (stuck + 1, smallest)
        # In the whole space nothing is left to find; a residual that no longer falls is the products' own rounding.
        enough = np.inf if len(found) + basis.shape[1] >= dims else 1e-12 if stuck > 3 else 64 * _ROUNDING
        done = left if (errors <= enough).all() else int(np.argmin(errors <= enough))
        if done:
            locked, found = np.hstack([locked, basis[:, :done]]), np.append(found, values[:done])
            basis, images, values, residuals = basis[:, done:], images[:, done:], values[done:], residuals[:, done:]
            left, stuck, smallest = left - done, 0, np.inf
        if left:
            if basis.shape[1] > 12 * count:  # go on with the best directions only
                basis, images = basis[:, :4 * count], images[:, :4 * count]
            change = _correction(product, np.hstack([locked, basis[:, :left]]), values[:left], residuals, inner_steps)
            new = _new_directions(change, np.hstack([locked, basis]))
            if not new.shape[1]:
                new = _new_directions(np.random.default_rng(basis.shape[1]).normal(size=(dims, 1)), np.hstack([locked, basis]))
            basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    order = np.argsort(-found, kind="stable")
    return found[order], np.linalg.qr(locked[:, order])[0]


def _totals(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum over all tasks of what ``part`` makes of the vectors of a batch; every task sends one value per place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                here = part(matrix(batch.column(0))).ravel()
                total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    value = F.col("value") if kind == "double" else F.col("value").cast("decimal(20,0)")
    sums = rows.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum(value).alias("total"))
    return [r["total"] for r in sorted(sums.collect())]


@dataclass
class Whitening:
    """What ``fit_whitening`` learned: ``directions`` has a column for each component, over its standard deviation."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(rows: DataFrame, components: int = 8) -> Whitening | None:
    """Principal components of the column ``x``, arrays of longs with equal lengths; None without rows.

    Vectors are centred before they are multiplied, so a mean that is large against the
    spread costs no digits.  Components without variance are left out: there are fewer
    than ``components`` if the vectors span fewer dimensions."""
    first = rows.select(F.size("x")).first()
    if first is None:
        return None
    n, *sums = (int(v) for v in _totals(rows, lambda x: np.append(len(x), x.sum(axis=0)), "long"))
    mean = np.array([s / n for s in sums])
    total = sum(_totals(rows, lambda x: ((x - mean) ** 2).sum(axis=0))) / n

    def product(y: np.ndarray) -> np.ndarray:
        return np.array(_totals(rows, lambda x: (x - mean).T @ ((x - mean) @ y))).reshape(y.shape) / n

    variances, vectors = leading_eigenpairs(product, len(mean), components)
    kept = variances > len(mean) * _ROUNDING * total
    vectors, variances = vectors[:, kept], variances[kept]
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(variances))] < 0, -1, 1)
    directions, k, error = vectors / np.sqrt(variances), len(variances), 0.0
    if k:
        def moments(x: np.ndarray) -> np.ndarray:
            w = (x - mean) @ directions
            return np.vstack([w.sum(axis=0), w.T @ w])
        centre, *second = np.array(_totals(rows, moments)).reshape(k + 1, k) / n
        error = float(np.abs(np.array(second) - np.outer(centre, centre) - np.eye(k)).max())
    return Whitening(n, np.array(sums), mean, directions, variances / total if k else variances, error)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (n * x - S)^2, exact; NULL if it doesn't fit in a long."""
    away = x * n - sums
    if (away.astype(float) ** 2).sum(axis=1).max(initial=0) < 2.0 ** 62:
        return pa.array((away ** 2).sum(axis=1))
    exact = (away.astype(object) ** 2).sum(axis=1)
    return pa.array([v if v < 2 ** 63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """Every vector's value on each whitened component.

    ``vector_col`` holds whole numbers, as ``vectors.fixed_point`` makes them.  NULL and empty vectors take no
    part, nor do vectors with another length than most have (of equally frequent lengths,
    the largest counts).  Repeated rows count each time, and a NULL ID is kept.

    Returns, for each vector and component from 1, ``vec_id, component, n`` (vectors in the
    fit), ``deviation`` (the squared distance from the mean, times n squared, exact; NULL if
    beyond a long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened values' covariance is from the identity).
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x"))
    rows = materialize(usable.filter("size(x) > 0"))
    usual = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    rows = rows.filter(F.size("x") == (usual["dims"] if usual else 0))
    model = fit_whitening(rows, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    count = len(model.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), model.n)), _deviations(x, model.n, model.sums).take(pa.array(each)),
                 pa.array(((x - model.mean) @ model.directions).ravel()), pa.array(np.tile(model.explained, len(x))),
                 pa.array(np.full(len(each), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, RESULT)
