"""Whitening of embeddings: uncorrelated leading components of unit variance.

Vectors are put on a grid of whole numbers (``floor(SCALE * entry) +
OFFSET``).  Their sums, and the products of their entries after centring on
the rounded mean, are then exact and don't depend on how rows are spread over
tasks.  One matrix of the width of a vector comes back from the cluster.

Its leading eigenvectors are found by reflections to three diagonals,
bisection with counts of sign changes for the eigenvalues, and inverse
iteration for the vectors; those of eigenvalues that lie close together are
kept at right angles.  The components are then sent to all tasks, which
project the rows.

Vectors that are null, or hold entries that are null, not finite or 2^51 and
more, are left out; so are vectors of another length than most (if there are
several such lengths, the longest counts).  Components without variance can't
be scaled and are left out as well: equal vectors, a single vector or an empty
table give no rows.  Repeated rows count each time and are all returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.texts import read_documents

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# Entries from here on don't fit the grid.
MOST = 2.0**51
# Share of the total variance below which a component is rounding.
NO_VARIANCE = 1e-12


@dataclass
class Components:
    """``axes`` has one unit vector a row, widest first; ``variances`` belong to them, ``total`` to all dimensions."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``: usable vectors as whole numbers."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= MOST))
    rows = vectors.where(F.col("embedding").isNotNull() & ~odd & (F.size("embedding") > 0))
    return rows.select("vec_id", F.transform(entries, lambda c: F.floor(c * SCALE) + OFFSET).alias("x"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def whole(x: np.ndarray, reach: int) -> np.ndarray:
    """``x`` as Python's whole numbers if results of the size ``reach`` could pass 64 bits."""
    return x if reach < 2**62 else x.astype(object)


def largest(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def cell_sums(rows: DataFrame, products: Callable[[np.ndarray], np.ndarray], kind: str = "decimal(38, 0)") -> dict[int, int | float]:
    """Sum over all rows of what ``products`` makes of a matrix of them, cell by cell; each task sends one partial sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = None
        for batch in batches:
            if batch.num_rows:
                part = products(matrix(batch)).ravel().astype(object)
                done = part if done is None else done + part
        if done is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(done))), pa.array(map(str, done), pa.string())], names=["cell", "sum"])

    found = rows.select("x").mapInArrow(run, "cell long, sum string").groupBy("cell").agg(F.sum(F.col("sum").cast(kind)).alias("sum"))
    return {row.cell: row["sum"] if kind == "double" else int(row["sum"]) for row in found.collect()}


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, beside, q`` with ``q.T @ a @ q`` on three diagonals, by one reflection for each column."""
    a, n = a.copy(), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (length := np.linalg.norm(v)) > 0:
            v /= length
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each of ``x`` how many eigenvalues lie below it: the negative pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - x
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], beside, strict=True):
        pivot = d - x - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest, falling, by halving the interval of each until it can't get smaller."""
    reach = np.abs(diagonal) + np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    low, high = np.full(k, -reach.max()), np.full(k, reach.max())
    rank = len(diagonal) - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One unit vector a row for each of the falling eigenvalues ``values``."""
    n, found, start = len(diagonal), [], 0
    full = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = max(np.abs(full).max(), np.finfo(float).tiny)
    chance = np.random.default_rng(0)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            start = k
        # A little beside the eigenvalue and its equals, so that the matrix can be solved.
        shifted = full - (value + (k - start + 1) * 4 * np.finfo(float).eps * size) * np.eye(n)
        v = chance.normal(size=n)
        for _ in range(6):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                for other in found[start:k]:
                    v -= (v @ other) * other
        found.append(v / np.linalg.norm(v))
    return np.array(found).reshape(len(values), n)


def fit(rows: DataFrame, components: int = COMPONENTS) -> Components | None:
    """Leading components of the covariance of ``x`` over all ``rows``, which have equal lengths; None without rows."""
    sums = cell_sums(rows, lambda x: np.append(whole(x, largest(x) * len(x)).sum(axis=0), len(x)))
    if not sums:
        return None
    *sums, count = (sums[k] for k in range(len(sums)))
    size = len(sums)
    centre = [(2 * s + count) // (2 * count) for s in sums]

    def centred_products(x: np.ndarray) -> np.ndarray:
        apart = x - np.array(centre)
        apart = whole(apart, largest(apart) ** 2 * len(x))
        return apart.T @ apart

    products = cell_sums(rows, centred_products)
    # The mean lies a fraction beside the whole number that the products are centred on.
    rest = [s - count * c for s, c in zip(sums, centre, strict=True)]
    covariance = np.array([[(count * products[i * size + j] - rest[i] * rest[j]) / count**2 for j in range(size)] for i in range(size)])
    diagonal, beside, q = tridiagonal(covariance)
    total = float(np.trace(covariance))
    values = largest_eigenvalues(diagonal, beside, min(components, size))
    values = values[values > NO_VARIANCE * total]
    return Components(count, sums, eigenvectors(diagonal, beside, values) @ q.T, values, total)


def project(x: np.ndarray, found: Components) -> np.ndarray:
    mean = np.array([s / found.count for s in found.sums])
    return (x - mean) @ found.axes.T / np.sqrt(found.variances)


def deviations(x: np.ndarray, found: Components) -> list[Decimal | None]:
    """Sums of ``(n * x - S) ** 2`` over the dimensions; None where one has over 38 digits."""
    total = np.array(found.sums, object)
    reach = largest(x) * found.count + max(map(abs, found.sums))
    apart = whole(x, reach) * found.count - (total if reach >= 2**62 else total.astype(np.int64))
    squares = (whole(apart, largest(apart) ** 2 * len(total)) ** 2).sum(axis=1)
    return [Decimal(d) if d < 10**38 else None for d in squares.tolist()]


def identity_error(rows: DataFrame, found: Components) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        z = project(x, found)
        return z.T @ z

    sums = cell_sums(rows, products, "double")
    size = len(found.variances)
    covariance = np.array([sums[k] for k in range(size * size)]).reshape(size, size) / found.count
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable row of ``vectors`` (``vec_id``, ``embedding``) and component.

    ``deviation`` is the exact squared distance from the mean, times the
    square of the number of rows ``n`` (null with over 38 digits); ``whitened`` the place on the
    component, ``explained`` the component's share of the variance.
    """
    spark = vectors.sparkSession
    rows = on_grid(vectors)
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id long, component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double"
    rows = rows.where(F.size("x") == (sizes.size if sizes else 0))
    found = fit(rows, components)
    if found is None or not len(found.variances):
        return spark.createDataFrame([], schema)
    error = identity_error(rows, found)
    sent = spark.sparkContext.broadcast(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch)
                arrays = [batch.column("vec_id"), pa.array(deviations(x, sent.value), pa.decimal128(38, 0)), pa.array(list(project(x, sent.value)))]
                yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "deviation", "z"])

    placed = rows.mapInArrow(run, "vec_id long, deviation decimal(38, 0), z array<double>")
    share = F.split(F.lit(",".join(map(repr, (found.variances / found.total).tolist()))), ",").cast("array<double>")
    each = placed.select("vec_id", "deviation", F.posexplode("z").alias("k", "whitened"))
    return each.select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(found.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of all embeddings; a ``deviation`` beyond 64 bits is null."""
    return whiten(read_documents(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
