"""Whiten embeddings: turn them so that their components are uncorrelated, with variance one.

The covariance comes from variances alone (polarisation): for every dimension and every
sum of two dimensions the squared centred values are added up, and

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.

Entries are whole numbers of 1/256, so all sums are exact and don't depend on the order of rows.
Values are centred on the whole number next to the mean before they are squared; the rest of the
mean, under one half, is taken off exactly at the end.  What reaches the driver is one number
per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import materialize, scratch_path

STEPS = 256
#: Larger entries (in steps) are no embeddings; below this, all sums fit in 38 digits.
LARGEST = 1 << 40
COMPONENTS = 4
_TOTALS = "a int, b int, total decimal(38,0)"


def in_steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Replace ``column`` by ``x``, its entries in whole steps of 1/256, rounded down.

    Leaves out vectors that are NULL, empty, or hold an entry that is NULL, not finite or
    beyond ``LARGEST``, and those that have another number of entries than most.
    """
    usable = F.expr(f"size({column}) > 0 and forall({column}, c -> c is not null and abs(double(c)) * {STEPS} <= {LARGEST})")
    x = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS))
    stepped = vectors.where(usable).withColumn("x", x)
    if column != "x":
        stepped = stepped.drop(column)
    lengths = stepped.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return stepped.where(F.size("x") == (lengths.length if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _roomy(values: np.ndarray, largest_sum: int) -> np.ndarray:
    """Whole numbers that can be added up to ``largest_sum``: Python's own where 64 bits are too few."""
    return values if largest_sum < 1 << 62 else values.astype(object)


def _totals(a: np.ndarray, b: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array([int(t) for t in total], pa.decimal128(38, 0))],
        ["a", "b", "total"],
    )


def _added(parts: DataFrame, width: int) -> np.ndarray:
    """Sum up partial totals and return them as a table of ``width`` columns, one row per dimension."""
    found = np.zeros((width, width), dtype=object)
    for row in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect():  # bounded by the dimensions
        found[row.a, row.b] = int(row.total)
    return found


@dataclass(frozen=True)
class Whitening:
    """A fitted rotation: ``axes`` has one unit eigenvector per column, by falling ``variances``.

    The mean is ``centre`` (whole numbers) plus ``rest / n``.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of all variance; 0 where nothing varies."""
        total = self.variances.sum()
        return self.variances / total if total > 0 else self.variances * 0

    def apply(self, x: np.ndarray, components: int) -> np.ndarray:
        """Whitened components; a direction in which nothing varies gives 0."""
        spread = self.variances[:components]
        varies = spread > max(self.variances[0], 0) * len(self.variances) * np.finfo(float).eps
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, spread, 1)), 0)
        return ((x - self.centre) - self.rest / self.n) @ self.axes[:, :components] * scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sum of all x) squared over the dimensions; None beyond 64 bits."""
        apart = x - self.centre
        largest = (int(np.abs(apart).max(initial=0)) + 1) * self.n
        squares = (_roomy(apart, largest * largest * x.shape[1]) * self.n - self.rest) ** 2
        return [int(s) if s < 1 << 63 else None for s in squares.sum(axis=1)]


def fit_whitening(distinct: DataFrame) -> Whitening | None:
    """Fit on a stored table of ``x`` vectors of one length, each counted once; None without vectors."""
    first = distinct.first()
    if first is None:
        return None
    width = len(first.x)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            total = _roomy(x, LARGEST * max(1, len(x))).sum(axis=0)
            # The last entry counts the vectors.
            yield _totals(np.arange(width + 1), np.zeros(width + 1), np.append(total, len(x)))

    columns = distinct.select("x")
    found = _added(columns.mapInArrow(sums, _TOTALS), width + 1)[:, 0]
    n, all_x = int(found[-1]), found[:-1]
    centre = (2 * all_x + n) // (2 * n)
    rest, centre = all_x - centre * n, centre.astype(np.int64)
    first_of, second_of = np.triu_indices(width)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), dtype=object)
        for batch in batches:
            apart = _matrix(batch.column(0)) - centre
            apart = _roomy(apart, 4 * int(np.abs(apart).max(initial=0)) ** 2 * max(1, len(apart)))
            for a in range(width):
                total[a, a] += (apart[:, a] ** 2).sum()
                total[a, a + 1 :] += ((apart[:, a : a + 1] + apart[:, a + 1 :]) ** 2).sum(axis=0)
        yield _totals(first_of, second_of, total[first_of, second_of])

    total = _added(columns.mapInArrow(squares, _TOTALS), width)
    own = total.diagonal() * n - rest**2  # n * n times the variance of each dimension
    covariance = np.zeros((width, width))
    for a, b in zip(first_of, second_of):
        if a == b:
            covariance[a, a] = own[a] / (n * n)
        else:
            both = total[a, b] * n - (rest[a] + rest[b]) ** 2
            covariance[a, b] = covariance[b, a] = (both - own[a] - own[b]) / (2 * n * n)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = np.maximum(variances[::-1], 0), axes[:, ::-1]
    largest = np.abs(axes).argmax(axis=0)
    axes = axes * np.sign(axes[largest, np.arange(width)])  # the same signs in every run
    return Whitening(n, centre, rest.astype(np.int64), variances, axes)


def identity_error(distinct: DataFrame, model: Whitening, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components, components))
        for batch in batches:
            white = model.apply(_matrix(batch.column(0)), components)  # centred already
            total += white.T @ white
        a, b = np.indices(total.shape, dtype=np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total.ravel())], ["a", "b", "total"])

    parts = distinct.select("x").mapInArrow(products, "a int, b int, total double")
    rows = parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()
    return max(abs(r.total / model.n - (r.a == r.b)) for r in rows)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable vector (vec_id, embedding): vec_id, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    The rotation is fitted on the distinct vectors, ``n`` in number; every row is then whitened, repeated
    rows each time.  ``whitened`` and ``explained`` have one entry per component, fewer than asked
    for if the vectors have fewer dimensions.  ``deviation`` (see :meth:`Whitening.deviations`) is
    NULL beyond 64 bits.  See :func:`in_steps` for the vectors left out.  Where fewer directions
    vary than there are components, the others are 0 and ``identity_error`` is 1.
    """
    folder = scratch_path(vectors.sparkSession, "whitening")
    stepped = materialize(in_steps(vectors.select("vec_id", "embedding")), f"{folder}/steps")
    distinct = materialize(stepped.select("x").distinct(), f"{folder}/distinct")
    model = fit_whitening(distinct)
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    components = min(components, len(model.variances))
    error, explained = identity_error(distinct, model, components), model.explained[:components]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, size = _matrix(batch.column(1)), batch.num_rows
            ends = pa.array(np.arange(size + 1, dtype=np.int32) * components)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.full(size, model.n)), pa.array(model.deviations(x), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(model.apply(x, components).ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(explained, size))), pa.array(np.full(size, error)),
                ],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return stepped.select(F.col("vec_id").cast("long"), "x").mapInArrow(turn, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each."""
    rows = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    each = rows.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"), "identity_error",
    )
