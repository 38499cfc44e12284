"""Whitening of embeddings along their strongest principal components.

The components are eigenvectors of the covariance, found by the
Jacobi-Davidson method without forming the covariance: the vectors stay
distributed, and each step multiplies their centred rows with a few trial
directions at once. Only arrays of the size of these directions travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.sources.scratch import materialize

BLOCK = 4096  # vectors packed into one matrix
MOST_PARTS = 256  # tasks that add up matrices, each ending in one array for the driver
INNER_STEPS = 4
MOST_STEPS = 500
#: A residual counts as zero below this many units in the last place, per dimension.
ROUNDING = 2 * np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """``components`` holds one unit eigenvector per column, by falling
    ``variances``; ``sums`` are those of the ``count`` vectors of the fit."""

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL or empty and hold finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the spans of ``bases``."""
    for _ in range(3):
        new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
        for basis in bases:
            new = new - basis @ (basis.T @ new)
        if not new.size:
            break
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-8]
    return new


def _corrections(product: Product, shifts: np.ndarray, residuals: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (A - shift) t = -residual orthogonal to
    ``known``: one column per shift, all advanced together by MINRES, so that
    every step is one distributed product."""
    away = lambda x: x - known @ (known.T @ x)
    tiny = np.finfo(float).tiny
    right = away(-residuals)
    beta = np.linalg.norm(right, axis=0)
    now, before = right / np.maximum(beta, tiny), np.zeros_like(right)
    solution, first, second = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    rest, link = beta.copy(), np.zeros_like(beta)
    cos, sin, old_cos, old_sin = (np.full_like(beta, x) for x in (1.0, 0.0, 1.0, 0.0))
    for _ in range(INNER_STEPS):
        following = away(product(now) - shifts * now) - link * before
        alpha = np.sum(now * following, axis=0)
        following = following - alpha * now
        next_link = np.linalg.norm(following, axis=0)
        # the new column of the tridiagonal matrix, turned by the last two rotations
        far, near = old_sin * link, cos * old_cos * link + sin * alpha
        corner = cos * alpha - sin * old_cos * link
        length = np.maximum(np.hypot(corner, next_link), tiny)
        old_cos, old_sin, cos, sin = cos, sin, corner / length, next_link / length
        direction = (now - near * second - far * first) / length
        first, second = second, direction
        solution = solution + cos * rest * direction
        rest = -sin * rest
        before, now, link = now, following / np.maximum(next_link, tiny), next_link
    return away(solution)


def largest_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a
    symmetric matrix of ``size`` rows without negative eigenvalues.

    ``product`` multiplies the matrix with a block of columns. Pairs are
    locked, largest first, once their residuals are zero up to rounding; the
    others go on in the space orthogonal to them.
    """
    count = min(count, size)
    most = max(16 * count, 128)  # columns of the search space before a restart
    random = np.random.default_rng(0)
    locked = np.zeros((size, 0))
    space = _orthonormal(random.normal(size=(size, min(size, 2 * count))))
    image = product(space)
    largest = 0.0
    for _ in range(MOST_STEPS):
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        space, image, values = space @ turn[:, ::-1], image @ turn[:, ::-1], values[::-1]
        wanted = count - locked.shape[1]
        top = space[:, :wanted]
        residuals = image[:, :wanted] - top * values[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        largest = max(largest, values[0])
        small = np.linalg.norm(residuals, axis=0) <= ROUNDING * size * largest
        full = space.shape[1] + locked.shape[1] == size
        done = wanted if full else int(np.argmin(np.append(small, False)))
        locked = np.hstack([locked, top[:, :done]])
        space, image = space[:, done:], image[:, done:]
        if locked.shape[1] == count:
            break
        wanted, values, residuals = wanted - done, values[done:], residuals[:, done:]
        if space.shape[1] + wanted > most:
            space, image = space[:, : 2 * count], image[:, : 2 * count]
        steps = _corrections(product, values[:wanted], residuals, np.hstack([locked, space[:, :wanted]]))
        new = _orthonormal(steps, locked, space)
        if not new.size:  # a fresh direction where the corrections add none
            new = _orthonormal(random.normal(size=(size, 1)), locked, space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    else:
        raise RuntimeError(f"eigenvectors did not settle in {MOST_STEPS} steps")
    # Rayleigh-Ritz once more with fresh products, which orders near ties
    locked = np.linalg.qr(locked)[0]
    small_matrix = locked.T @ product(locked)
    values, turn = np.linalg.eigh((small_matrix + small_matrix.T) / 2)
    return values[::-1], locked @ turn[:, ::-1]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as matrices of doubles, up to ``BLOCK`` rows each."""
    for batch in batches:
        vectors = batch.column(0)
        for at in range(0, len(vectors), BLOCK):
            matrix = np.asarray(vectors[at : at + BLOCK].flatten(), np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([matrix.tobytes()], pa.binary())], ["matrix"])


def _sum(blocks: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of`` over all matrices. Each task adds up its own, and their
    number is bounded, so the driver gets few arrays at any number of vectors.
    Nothing is shuffled, as there are many sums of little work each."""

    def partial(rows):
        total = None
        for row in rows:
            part = of(np.frombuffer(row[0]).reshape(-1, size))
            total = part if total is None else total + part
        return [] if total is None else [total]

    return blocks.coalesce(MOST_PARTS).rdd.mapPartitions(partial).reduce(np.add)


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 8) -> Whitening | None:
    """The strongest ``components`` of the covariance of all usable vectors.

    Vectors are :func:`usable` ones of the most common length (of the longest,
    if tied). Directions without variance are left out, so there can be fewer
    components. Without usable vectors there is none to learn: None. Sums are exact
    if the vectors hold integers and these sums stay below 2^53.
    """
    column = F.col(f"`{vector}`").cast("array<double>")
    good = vectors.select(column.alias("vector")).where(usable(F.col("vector")))
    common = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, count = common["size"], common["count"]
    packed = good.where(F.size("vector") == size).mapInArrow(_pack, "matrix binary")
    blocks = materialize(packed, "vector-blocks")
    sums = _sum(blocks, size, lambda rows: rows.sum(axis=0))

    def over_centred(of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _sum(blocks, size, lambda rows: of((count * rows - sums) / count)) / count

    total = float(over_centred(lambda rows: np.square(rows).sum()))
    if not total:
        return Whitening(count, sums, 0.0, np.zeros(0), np.zeros((size, 0)))
    product = lambda block: over_centred(lambda rows: rows.T @ (rows @ block))
    variances, found = largest_eigenpairs(product, size, components)
    real = variances > 8 * ROUNDING * size * total
    return Whitening(count, sums, total, variances[real], found[:, real])


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "vector", name: str = "whitened") -> DataFrame:
    """``vectors`` with the column ``name``: each vector's distance from the mean
    along every component, in standard deviations. NULL for vectors that are
    not :func:`usable` or of another length than those of the fit."""
    if model is None:
        return vectors.withColumn(name, F.lit(None).cast("array<double>"))
    count, sums, scaled = model.count, model.sums, model.components / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        if rows.empty:
            return rows
        return pd.Series([*((count * np.stack(rows) - sums) / count @ scaled)])

    column = F.col(f"`{vector}`").cast("array<double>")
    fits = usable(column) & (F.size(column) == len(sums))
    # the function sees a vector in every row; results of stand-ins are dropped
    stand_in = F.array_repeat(F.lit(0.0), len(sums))
    return vectors.withColumn(name, F.when(fits, project(F.when(fits, column).otherwise(stand_in))))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest entry, without sign, of the covariance of whitened vectors
    minus the identity. NULLs are left out; 0 if nothing is left."""
    some = whitened.where(F.col(f"`{column}`").isNotNull()).select(F.col(f"`{column}`").alias("vector"))
    first = some.first()
    if first is None or not first["vector"]:
        return 0.0
    size = len(first["vector"])
    blocks = some.mapInArrow(_pack, "matrix binary")
    with_one = lambda rows: np.hstack([np.ones((len(rows), 1)), rows])
    moments = _sum(blocks, size, lambda rows: with_one(rows).T @ with_one(rows))
    means = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(means, means)
    return float(np.abs(covariance - np.eye(size)).max())
