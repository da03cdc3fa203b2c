"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are the rows of one tall matrix, of which each task sees a part. Instead
of its covariance, whose small eigenvalues lose half their digits, the matrix itself is
factored into orthonormal columns and a small triangle. A pass over the vectors adds up the
Gram matrix of the rows as orthogonalised so far; its Cholesky factor, made safe by a small
shift, orthogonalises them further by a triangular solve. After three passes the columns are
orthonormal to rounding. The product of the factors then has the singular values of the whole
matrix, and its right singular vectors are the principal components.

Only sums leave the tasks: a matrix of dimension by dimension from each, added up by Spark.

Vectors are read as whole numbers on a grid (``floor(1024 * entry) + 100000``), so means and
squared deviations are exact however the rows are divided among tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM_PASSES = 3
STEP, OFFSET = 1024.0, 100_000
LARGEST = 2.0 ** 32                # entries beyond are off the grid, like infinite ones
ROWS = 2048                        # vectors that a task handles at once
SMALLEST = 1e-12                   # components with less of the largest eigenvalue have no direction of their own


def grid_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, lengths and entries on the grid, end to end, of the vectors without null or non-finite entries."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null entries become NaN
    row = np.repeat(np.arange(len(column)), lengths)
    good = lengths > 0
    good[row[~(np.abs(values) < LARGEST)]] = False
    return np.flatnonzero(good), lengths[good], np.floor(values[good[row]] * STEP).astype(np.int64) + OFFSET


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _of_length(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and rows of the vectors with ``dims`` entries."""
    places, lengths, values = grid_rows(column)
    return places[lengths == dims], values[np.repeat(lengths == dims, lengths)].reshape(-1, dims)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length and dimension, count and sum of this task's entries."""
    totals: dict[int, np.ndarray] = {}
    for batch in _small(batches):
        _, lengths, values = grid_rows(batch["vector"])
        for dims in map(int, np.unique(lengths)):
            rows = values[np.repeat(lengths == dims, lengths)].reshape(-1, dims)
            total = totals.setdefault(dims, np.zeros(dims + 1, np.int64))
            total += np.append(rows.sum(axis=0), len(rows))
    for dims, total in totals.items():
        yield pa.RecordBatch.from_pydict({"dims": [dims] * (dims + 1), "place": range(dims + 1), "total": total})


def _add_up(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], dims: int, shape: tuple[int, int]) -> np.ndarray:
    """The sum over all vectors of a matrix that ``of_rows`` gives for a batch of them."""
    def partial(batches):
        total = np.zeros(shape)
        for batch in _small(batches):
            total += of_rows(_of_length(batch["vector"], dims)[1])
        yield pa.RecordBatch.from_pydict({"place": range(total.size), "total": total.ravel()})

    found = vectors.mapInArrow(partial, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(shape[0] * shape[1])
    total[found["place"].to_numpy()] = found["total"].to_numpy()
    return total.reshape(shape)


@dataclass
class Whitening:
    """The fitted transformation: ``(x - sums / n) @ directions`` has unit covariance."""

    n: int
    sums: np.ndarray            # per dimension, exact
    directions: np.ndarray      # dimensions by components, each divided by its standard deviation
    explained: np.ndarray       # share of all variance, per component

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows - sums / n``, where only the fraction of the mean is rounded."""
        whole, rest = np.divmod(self.sums, self.n)
        return (rows - whole) - rest / self.n

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Exact sums of ``(n * x - sum) ** 2`` over the dimensions."""
        scaled = rows * self.n - self.sums
        if scaled.size and float(np.abs(scaled).max()) ** 2 * rows.shape[1] >= 2.0 ** 62:
            scaled = scaled.astype(object)
        return (scaled * scaled).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Principal components of the array column ``vector``, by falling variance; None without any vector.

    If vectors differ in length, those of the commonest one count, of equally common ones the shortest.
    """
    sums = vectors.mapInArrow(_sums, "dims long, place long, total long").groupBy("dims", "place").agg(F.sum("total").alias("total"))
    counts = sums.where("place = dims").orderBy(F.desc("total"), "dims").select("dims", "total").first()
    if counts is None:
        return None
    dims, n = counts["dims"], counts["total"]
    ordered = sums.where(F.col("dims") == dims).where("place < dims").orderBy("place").toArrow()
    model = Whitening(n, ordered["total"].to_numpy(), np.zeros((dims, 0)), np.zeros(0))

    factors: list[np.ndarray] = []
    for _ in range(GRAM_PASSES):
        def gram(rows, factors=tuple(factors)):
            rows = model.centred(rows)
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows.T).T
            return rows.T @ rows

        total = _add_up(vectors, gram, dims, (dims, dims))
        if len(factors) < GRAM_PASSES - 1:
            # Enough for a factor to exist whatever the rounding; later passes make up for it.
            shift = 11 * (n * dims + dims * (dims + 1)) * np.finfo(float).eps * np.trace(total)
            factors.append(np.linalg.cholesky(total + max(shift, np.finfo(float).tiny) * np.eye(dims)).T)
    # The last factor as a symmetric root, which also exists where columns depend on each other.
    values, axes = np.linalg.eigh(total)
    whole = np.sqrt(np.maximum(values, 0))[:, None] * axes.T
    for factor in reversed(factors):
        whole = whole @ factor
    _, singular, right = np.linalg.svd(whole)
    variance = singular ** 2 / n
    kept = [i for i in range(min(components, dims)) if variance[i] > SMALLEST * max(variance[0], np.finfo(float).tiny)]
    model.directions = right[kept].T / np.sqrt(variance[kept])
    model.explained = variance[kept] / variance.sum() if kept else np.zeros(0)
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    dims, parts = model.directions.shape
    if not parts:
        return 0.0

    def products(rows):
        white = model.apply(rows)  # of centred rows, so centred itself
        return white.T @ white

    return float(np.abs(_add_up(vectors, products, dims, (parts, parts)) / model.n - np.eye(parts)).max())


def whiten(table: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """Per vector and component its whitened coordinate, with the figures of the fit.

    Columns: ``key``, ``component`` (from 1, by falling variance), ``n`` vectors in the fit,
    ``deviation`` of the vector from the mean (decimal, exact, in units of the grid and ``n``),
    ``whitened``, ``explained`` share of the variance, ``identity_error`` of the whole fit.
    Null vectors, empty ones and those with null or non-finite entries have no rows and no part
    in the fit, nor have vectors of another length than most. Components without variance are
    left out: equal vectors have none. Rows with equal or null keys stay rows of their own.
    """
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    schema = "component int, n long, deviation string, whitened double, explained double, identity_error double"
    key_type = rows.schema["key"].dataType.simpleString()
    model = fit_whitening(rows.select("vector"), components)
    if model is None:
        found = rows.where("false").select("key", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in schema.split(", ")])
    else:
        error, (dims, parts) = identity_error(rows.select("vector"), model), model.directions.shape

        def transform(batches):
            for batch in _small(batches):
                places, grid = _of_length(batch["vector"], dims)
                white, size = model.apply(grid), len(places) * parts
                yield pa.RecordBatch.from_pydict({
                    "key": batch["key"].take(pa.array(np.repeat(places, parts))),
                    "component": np.tile(np.arange(1, parts + 1, dtype=np.int32), len(places)), "n": np.full(size, model.n),
                    "deviation": pa.array([str(d) for d in model.deviations(grid) for _ in range(parts)], pa.string()),
                    "whitened": white.ravel(), "explained": np.tile(model.explained, len(places)),
                    "identity_error": np.full(size, error)})

        found = rows.mapInArrow(transform, f"key {key_type}, {schema}")
    return found.select(F.col("key").alias(key), "component", "n", F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                        "whitened", "explained", "identity_error")
