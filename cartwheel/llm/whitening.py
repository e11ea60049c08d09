"""Whiten embeddings: independent components of equal variance, strongest first.

The components are eigenvectors of the vectors' covariance. That matrix is never
built. A Jacobi-Davidson search only asks for its products with blocks of
directions, and each product is one pass over the vectors in Spark.

Entries are first put on a grid of 1/64, so that sums over all vectors are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Grid points to one, and what is added to make them positive.
GRID, SHIFT = 64, 1_000_000
#: Entries of this size or more don't fit the grid; they count as not finite.
_HUGE = float(1 << 40)


def grid_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector in a column: the rows that are whole, and their grid points."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    first = np.r_[0, np.cumsum(lengths)]
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        values = flat[first[at][:, None] + np.arange(length)]
        whole = (np.abs(values) < _HUGE).all(axis=1)
        if whole.any():
            yield at[whole], np.floor(GRID * values[whole]).astype(np.int64) + SHIFT


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, all columns at once."""
    norm = lambda m: np.sqrt((m * m).sum(axis=0))
    divide = lambda x, y: np.divide(x, y, out=np.zeros(np.broadcast(x, y).shape), where=y > 0)
    beta = norm(right)
    now, before = divide(right, beta), np.zeros_like(right)
    left, beta = beta, np.zeros_like(beta)
    found, way, way_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        image = multiply(now)
        alpha = (now * image).sum(axis=0)
        following = image - alpha * now - beta * before
        size = norm(following)
        delta = cos * alpha - cos_before * sin * beta
        rho = np.hypot(delta, size)
        step = divide(now - (sin * alpha + cos_before * cos * beta) * way - sin_before * beta * way_before, rho)
        cos_before, sin_before, cos, sin = cos, sin, divide(delta, rho), divide(size, rho)
        found += cos * left * step
        left = -sin * left
        way_before, way, before, now, beta = way, step, now, divide(following, size), size
    return found


def leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric ``size`` x ``size`` matrix, and their unit vectors.

    ``multiply`` returns the matrix times a block of columns; nothing else is known
    of it. Each round takes the best pairs that the search space has (Rayleigh-Ritz)
    and widens the space by corrections of those not yet exact: solutions of the
    projected equations by ``inner`` steps of MINRES. A pair whose residual has
    reached double precision is locked: it gets no more corrections. The search ends
    when all are, or when rounding in the products leaves nothing to gain.
    """
    count = min(count, size)
    widest = min(size, max(4 * count, count + 16))
    space = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, count + 8))))[0]
    image, least = multiply(space), np.inf
    while True:
        inside = space.T @ image
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        turn = turn[:, ::-1]
        values, vectors = values[::-1][:count], space @ turn[:, :count]
        residuals = image @ turn[:, :count] - vectors * values
        sizes = np.sqrt((residuals**2).sum(axis=0))
        exact = size * np.finfo(float).eps * max(abs(values[0]), np.finfo(float).tiny)
        open_ = sizes > exact
        stalled = sizes.max() > least / 2 and sizes.max() < 1e4 * exact
        if not open_.any() or space.shape[1] == size or stalled:
            return values, vectors / np.sqrt((vectors**2).sum(axis=0))
        least = min(least, sizes.max())
        if space.shape[1] + open_.sum() > widest and widest < size:  # start again from the best directions
            kept = turn[:, : count + 8]
            space, image = space @ kept, image @ kept
        project = lambda m, known=vectors: m - known @ (known.T @ m)
        shifted = lambda m, own=values[open_], project=project: project(multiply(project(m)) - own * project(m))
        new = minres(shifted, -residuals[:, open_], inner)
        new /= np.maximum(np.sqrt((new**2).sum(axis=0)), np.finfo(float).tiny)
        for _ in range(2):
            new -= space @ (space.T @ new)
        left, strength, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, strength > 1e-10][:, : size - space.shape[1]]
        if not new.shape[1]:  # the corrections lie in the space already: try other directions
            new = np.random.default_rng(space.shape[1]).normal(size=(size, min(8, size - space.shape[1])))
        for _ in range(2):
            new = np.linalg.qr(new - space @ (space.T @ new))[0]
        space, image = np.c_[space, new], np.c_[image, multiply(new)]


class _Centred:
    """Vectors of one length, read anew for every pass, less their mean."""

    def __init__(self, source: DataFrame):
        self.source = source
        lengths = self._sum(lambda _, x: np.r_[len(x), x.sum(axis=0)], "bigint").collect()
        by_length: dict[int, dict[int, int]] = {}
        for length, place, total in lengths:
            by_length.setdefault(length, {})[place] = total
        #: The length that most vectors have, the longer one of two.
        self.size = max(by_length, key=lambda k: (by_length[k][0], k), default=0)
        own = by_length.get(self.size, {0: 0})
        self.n = own[0]
        self.sums = np.array([own[k + 1] for k in range(self.size)], np.int64)

    def _sum(self, function: Callable[[int, np.ndarray], np.ndarray], kind: str) -> DataFrame:
        """Sums of what ``function`` returns for the vectors of each length in a batch."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for _, x in grid_vectors(batch.column(0)):
                    part = function(x.shape[1], x)
                    if part is not None:
                        total[x.shape[1]] = total.get(x.shape[1], 0) + part
            for length, values in total.items():
                yield pa.RecordBatch.from_arrays([pa.array([length]), pa.array([values])], names=["length", "value"])

        parts = self.source.select("vector").mapInArrow(run, f"length bigint, value array<{kind}>")
        return parts.select("length", F.posexplode("value").alias("place", "value")).groupBy("length", "place").agg(F.sum("value"))

    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        n, sums = self.n, self.sums
        return lambda x: (n * x - sums) / n

    def total(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``function`` over all batches of centred vectors."""
        size, centre = self.size, self.centre()
        rows = self._sum(lambda length, x: function(centre(x)).ravel() if length == size else None, "double").collect()
        return np.array([value for _, _, value in sorted(rows)])

    def multiply(self, block: np.ndarray) -> np.ndarray:
        """The covariance times a block of columns."""
        return self.total(lambda y: y.T @ (y @ block)).reshape(block.shape) / self.n


def whiten(vectors: DataFrame, count: int, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Project vectors on their ``count`` strongest components, each scaled to variance 1.

    A vector is left out if it is null or empty, has an entry that is null or not
    finite (or beyond 2^40), or is not as long as most. Each other row, repeated
    ones too, returns one row per component, numbered from 1 by falling variance:

    key, component, n (number of vectors), deviation (exact squared distance of n
    times the vector's grid points from their sums; null beyond the range of long),
    whitened, explained (the component's share of all variance) and identity_error
    (how far the covariance of the whitened values is from the identity).

    Directions in which the vectors don't differ are no components; without any
    component, or vectors, nothing is returned.
    """
    source = vectors.select(F.col(f"`{column}`").cast("array<double>").alias("vector"), F.col(f"`{key}`").alias("_key"))
    schema = StructType([StructField(key, source.schema["_key"].dataType), *StructType.fromDDL("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double").fields])
    centred = _Centred(source)
    n, sums, size, centre = centred.n, centred.sums, centred.size, centred.centre()
    spread = centred.total(lambda y: (y * y).sum(axis=0)) / n if n else np.zeros(0)
    if not spread.any():
        return vectors.sparkSession.createDataFrame([], schema)
    values, directions = leading_eigenpairs(centred.multiply, size, count)
    real = values > size * np.finfo(float).eps * values[0]
    values, scaled = values[real], directions[:, real] / np.sqrt(values[real])
    found = len(values)
    moments = centred.total(lambda y: np.c_[np.ones(len(y)), y @ scaled].T @ (y @ scaled)).reshape(found + 1, found) / n
    error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(found)).max())
    explained = values / math.fsum(spread)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in grid_vectors(batch.column(0)):
                if x.shape[1] != size:
                    continue
                apart = n * x - sums
                if float(np.abs(apart).max()) ** 2 * size < 2.0**63:
                    deviation = pa.array((apart * apart).sum(axis=1))
                else:
                    exact = (sum(int(v) ** 2 for v in row) for row in apart)
                    deviation = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
                rows = pa.array(np.repeat(np.arange(len(at)), found))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).take(pa.array(np.repeat(at, found))),
                        pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(at))),
                        pa.array(np.full(len(rows), n)),
                        deviation.take(rows),
                        pa.array((centre(x) @ scaled).ravel()),
                        pa.array(np.tile(explained, len(at))),
                        pa.array(np.full(len(rows), error)),
                    ],
                    names=schema.names,
                )

    return source.mapInArrow(project, schema)


def run_whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 32 strongest components."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"), count=32)
