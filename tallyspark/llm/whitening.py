"""Whitening embeddings: uncorrelated components of variance one.

The orthogonal basis comes from shifted Cholesky QR.  Each pass adds up the
products of the centred rows' columns on the executors, factors that small
matrix, and multiplies the rows by the inverse factor from then on, until the
columns are orthonormal.  The factors multiply up to one triangle R, whose
singular value decomposition gives the components: unlike the covariance
itself, R keeps small components exact.

Entries are first read as fixed-point numbers, ``floor(scale * entry) +
offset``, so that sums over the rows are exact in whatever order they arrive.

Defined results: a vector that is null, empty or holds a null, infinite or
not-a-number entry is left out, as is one whose length is not the commonest
(of equally common lengths, the greater).  Repeated rows and ids count and
return as often as they occur.  Components without variance are not
returned, so equal vectors, or none, give no rows.  Only the id and the
vector are read, whatever else the table holds.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_PASSES = 8
EXACT = 2**62  # whole numbers below this fit a long


@dataclass(frozen=True)
class FixedPoint:
    """How entries become whole numbers."""

    scale: int = 64
    offset: int = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """What fitting found: ``weights`` turns centred rows into whitened ones."""

    numbers: FixedPoint
    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def usable_rows(vectors: pa.Array, size: int, numbers: FixedPoint) -> tuple[np.ndarray, np.ndarray]:
    """The places of the usable vectors, and their fixed-point entries."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    right = np.flatnonzero(pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False) == size)
    entries = vectors.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(entries).all(axis=1)
    whole = np.floor(entries[finite] * numbers.scale)
    if np.abs(whole).max(initial=0) >= EXACT:
        raise ValueError("an entry is too large for the fixed-point scale")
    return right[finite], whole.astype(np.int64) + numbers.offset


def _totals(vectors: DataFrame, size: int, numbers: FixedPoint) -> tuple[int, np.ndarray]:
    """The number of usable vectors and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            _, rows = usable_rows(batch.column(0), size, numbers)
            total += np.append(rows.sum(axis=0), len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)], ["cell", "total"])

    found = vectors.mapInArrow(add, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect()
    total = np.array([value for _, value in sorted(found)], dtype=np.int64)
    return (int(total[-1]), total[:-1]) if len(total) else (0, np.zeros(size, np.int64))


def _products(vectors: DataFrame, fit: Whitening) -> np.ndarray:
    """The products of all columns of the rows after ``fit``, and their sums
    in a last row.  Each task returns one small matrix, and Spark adds these."""
    size, width = fit.weights.shape
    upper = np.triu_indices(width + 1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            _, rows = usable_rows(batch.column(0), size, fit.numbers)
            turned = np.column_stack([(fit.n * rows - fit.sums) / fit.n @ fit.weights, np.ones(len(rows))])
            total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "total"])

    found = vectors.mapInArrow(multiply, "cell bigint, total double").groupBy("cell").agg(F.sum("total")).collect()
    out = np.zeros((width + 1, width + 1))
    out[upper] = [value for _, value in sorted(found)]
    return np.triu(out) + np.triu(out, 1).T


def fit_whitening(vectors: DataFrame, components: int = 32, numbers: FixedPoint = FixedPoint()) -> Whitening | None:
    """Fit whitening to the first column of ``vectors``; None without variance.

    The driver holds matrices of the vectors' length only.
    """
    lengths = vectors.groupBy(F.size(vectors.columns[0]).alias("size")).count().filter("size > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    n, sums = _totals(vectors, size, numbers)
    if n == 0:
        return None
    small = np.finfo(float).eps
    inverse = triangle = np.eye(size)
    for turn in range(MAX_PASSES):
        gram = _products(vectors, Whitening(numbers, n, sums, inverse, np.zeros(0)))[:size, :size]
        if not gram.any():
            return None
        if np.abs(gram - np.eye(size)).max() < 1e-12 * size:
            break
        # The shift keeps the factor defined where columns nearly depend on
        # each other; later passes make up for it.
        least, most = np.linalg.eigvalsh(gram)[[0, -1]]
        bound = 11 * size * (size + 1) * small * most
        factor = np.linalg.cholesky(gram + (bound if least < bound else 0) * np.eye(size)).T
        inverse, triangle = np.linalg.solve(factor.T, inverse.T).T, factor @ triangle
    else:  # dependent columns never become orthonormal: keep what they hold
        values, axes = np.linalg.eigh(gram)
        triangle = np.sqrt(values.clip(0))[:, None] * axes.T @ triangle
    _, deviations, axes = np.linalg.svd(triangle)
    variances = deviations**2 / n
    kept = min(components, int((deviations > 64 * size * small * deviations[0]).sum()))
    fit = Whitening(numbers, n, sums, axes[:kept].T / np.sqrt(variances[:kept]), variances[:kept] / variances.sum())
    check = _products(vectors, fit) / n
    covariance = check[:kept, :kept] - np.outer(check[kept, :kept], check[kept, :kept])
    return Whitening(numbers, n, sums, fit.weights, fit.explained, float(np.abs(covariance - np.eye(kept)).max()))


def _deviations(centred: np.ndarray) -> list[int] | np.ndarray:
    """Each row's sum of squares, exact."""
    if int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < EXACT:
        return (centred**2).sum(axis=1)
    sums = [sum(x * x for x in row) for row in centred.tolist()]
    return [x if x < 2**63 else None for x in sums]


def whiten(vectors: DataFrame, id_column: str, column: str, fit: Whitening) -> DataFrame:
    """``id_column, deviation, whitened`` for every usable vector.

    ``whitened`` holds one number for each component.  ``deviation`` is the
    squared distance from the mean times the square of ``fit.n``, exact, or
    null where it does not fit a long.
    """
    size, width = fit.weights.shape

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = usable_rows(batch.column(1), size, fit.numbers)
            centred = fit.n * rows - fit.sums
            ends = pa.array(np.arange(len(rows) + 1) * width, pa.int32())
            whitened = pa.ListArray.from_arrays(ends, pa.array((centred / fit.n @ fit.weights).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array(_deviations(centred), pa.int64()), whitened],
                [id_column, "deviation", "whitened"])

    chosen = vectors.select(id_column, column)
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(turn, f"`{id_column}` {kind}, deviation bigint, whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector of the embeddings table on its first 32 components."""
    table = spark.read.parquet(posixpath.join(data_dir, "embeddings.parquet"))
    fit = fit_whitening(table.select("embedding"))
    if fit is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    rows = whiten(table, "vec_id", "embedding", fit).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"),
                       "deviation", "whitened", F.get(F.lit(fit.explained.tolist()), "place").alias("explained"),
                       F.lit(fit.identity_error).alias("identity_error"))
