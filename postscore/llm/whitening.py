"""Whitening of embeddings by shifted Cholesky QR.

The components of a set of vectors follow from the triangular factor R of its
centred rows. R is found without moving the rows: each task adds up the products
of its own rows, and their sum, the Gram matrix, is as small as the dimensions.
Its Cholesky factor makes the rows nearly orthogonal, by a triangular solve for each
row. The first factor is made safe by a small shift of the diagonal; further passes
over the solved rows mend what that and rounding leave. The factors are multiplied
into R, whose singular values and vectors are those of the rows. Unlike the
covariance matrix itself, this keeps components with little variance precise.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import new_folder

# Passes end earlier once the solved rows are orthogonal.
MAX_PASSES = 6
# Standard deviations below this share of the largest are rounding errors, not components.
LEAST = 1e-9


@dataclass
class Whitening:
    """What ``fit`` learned from ``n`` vectors with per-dimension ``sums``; components are the columns, largest variance first."""

    n: int
    sums: np.ndarray
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    deviations: np.ndarray = field(default_factory=lambda: np.zeros(0))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` less the mean. Whole numbers lose its whole part first, so that large ones stay exact."""
        base = self.sums // self.n if self.sums.dtype.kind == "i" else self.sums / self.n
        return (rows - base) - (self.sums - base * self.n) / self.n

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.components / self.deviations)


def matrix(column: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Q of rows = Q R, for each upper triangular factor R in turn."""
    for r in factors:
        q = np.empty_like(rows)
        for j in range(len(r)):
            q[:, j] = (rows[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
        rows = q
    return rows


def gram(vectors: DataFrame, width: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the products of every two columns of ``rows_of(vectors)``, added up by the cluster."""
    above = np.triu_indices(width)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = rows_of(matrix(batch["x"]))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(above[0]), dtype=np.int32)), pa.array(total[above])], ["cell", "value"])

    cells = vectors.mapInArrow(partial, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros((width, width))
    for cell, value in cells.collect():  # as many as pairs of dimensions
        i, j = above[0][cell], above[1][cell]
        out[i, j] = out[j, i] = value
    return out


def sums_of(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension, exact for whole numbers."""
    whole = isinstance(vectors.schema["x"].dataType.elementType, T.IntegralType)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + matrix(batch["x"]).sum(axis=0)
        if n:
            values = np.concatenate(([n], total)).astype(np.int64 if whole else float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["place", "value"])

    parts = vectors.mapInArrow(partial, f"place int, value {'long' if whole else 'double'}")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    values = np.array([r.value for r in found] or [0])
    return int(values[0]), values[1:]


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Learn at most ``components`` components from all rows of ``vectors`` (x array of numbers, of equal length, no nulls).

    The covariance has the number of vectors as its divisor. Directions in which the vectors do
    not differ give no component; equal vectors, a single one or none give none at all. The
    sign of a component is chosen so that its largest entry is positive. ``vectors`` is read several times.
    """
    n, sums = sums_of(vectors)
    model, width = Whitening(n, sums), len(sums)
    if not n:
        return model
    factors: list[np.ndarray] = []
    eps = np.finfo(float).eps
    while True:
        products = gram(vectors, width, lambda x: solved(model.centred(x), factors))
        values, directions = np.linalg.eigh(products)
        largest = max(values[-1], 0.0)
        # Orthogonal up to a factor, apart from directions without any variance.
        settled = factors and np.all((values > largest / 2) | (values < largest * LEAST**2))
        if settled or not largest or len(factors) == MAX_PASSES:
            break
        shift = 11 * (n * width + width * (width + 1)) * eps * largest
        factors.append(np.linalg.cholesky(products + shift * np.eye(width)).T)
    # The last products are nearly those of orthogonal rows; their root takes in what is left.
    r = np.sqrt(np.maximum(values, 0))[:, None] * directions.T
    for factor in reversed(factors):
        r = r @ factor
    _, spread, axes = np.linalg.svd(r)
    k = min(components, int(np.sum(spread > LEAST * spread[0]))) if spread[0] else 0
    axes = axes[:k].T
    model.components = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(k)])
    model.deviations = spread[:k] / np.sqrt(n)
    model.explained = spread[:k] ** 2 / max(np.sum(spread**2), np.finfo(float).tiny)
    if k:
        model.identity_error = float(np.abs(gram(vectors, k, model.whitened) / n - np.eye(k)).max())
    return model


def whitened(model: Whitening, vectors: Column) -> Column:
    """The components of a column of vectors as an array of doubles, each with mean 0 and variance 1 over the vectors learned from."""

    @F.arrow_udf("array<double>")
    def of(column: pa.Array) -> pa.Array:
        k = len(model.deviations)
        rows = model.whitened(matrix(column)) if k and len(column) else np.zeros((len(column), k))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * k), pa.array(rows.ravel()))

    return of(vectors)


def whitened_steps(rows: DataFrame, row_id: str, vector: str, components: int) -> DataFrame:
    """Whitened components of vectors of fractions, one row for each vector and component.

    An entry c is read as the whole number floor(64 c) + 1,000,000, so sums and the
    distance from the mean are exact. Each distinct vector counts once for the components. Returns
    (``row_id``, component, n, deviation, whitened, explained, identity_error): the component's number from 1, the
    distinct vectors, the squared distance from their mean times n squared, the value, the component's share
    of the variance, and how far the whitened values of all are from being uncorrelated.

    Vectors that are null, hold null or non-finite entries, or have another length than most distinct
    ones are left out. Repeated rows each get theirs. Without components (see ``fit``) there are no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    read = rows.filter(finite).select(F.col(row_id), steps.alias("x"))
    path = new_folder(spark, "distinct-vectors")
    read.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = length.length if length else 0
    model = fit(distinct.filter(F.size("x") == length), components)
    # n x - sum for each dimension; too large a square is an error, not a wrong number.
    apart = F.zip_with("x", F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>"), lambda x, s: model.n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    found = read.filter(F.size("x") == length).select(row_id, deviation.alias("deviation"), whitened(model, F.col("x")).alias("values"))
    return found.select(row_id, "deviation", F.posexplode("values").alias("place", "whitened")).select(
        row_id,
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
