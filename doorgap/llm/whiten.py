"""Whitening of embeddings: leading principal components, scaled to unit variance.

Spark sums the vectors, then the products of their centred components, so only one sum
per pair of dimensions reaches the driver, whatever the number of rows. There the
covariance matrix becomes tridiagonal by Householder reflections; bisection over Sturm
counts finds its largest eigenvalues, and inverse iteration their vectors, each kept at
right angles to those with nearly the same eigenvalue. The small projection goes to all
tasks, which turn every vector into its components.

Vectors are whole numbers. They are centred by their mean rounded to a whole number, so
the sums are exact and the same for any partitioning; what rounding leaves is taken off
the finished sums.

Null vectors take no part, nor do vectors with a null component. Vectors of different
lengths are fitted apart. Repeated rows count, and come back, each time. Directions in
which the vectors don't vary have no unit variance and give no component; a single vector
thus gives no rows, and neither does an empty table. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.llm.common import table
from doorgap.sources.store import Store

COMPONENTS = 32
#: Whole numbers beyond this are held at it, so that differences stay in 64 bits.
LARGEST = 4 * 10**18

COLUMNS = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _matrices(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        if len(batch):
            yield batch["vec_id"], batch["vector"].flatten().to_numpy().reshape(-1, dim)


def _add(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[pa.RecordBatch]:
    """Per batch: rows and each dimension's sum, in two halves that can't overflow."""
    for _, x in _matrices(batches, dim):
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range(dim), pa.int32()), pa.array([len(x)] * dim, pa.int64()),
                pa.array((x >> 32).sum(axis=0)), pa.array((x & 0xFFFFFFFF).sum(axis=0)),
            ],
            ["place", "n", "high", "low"],
        )


def _multiply(
    batches: Iterator[pa.RecordBatch], middle: np.ndarray, rest: np.ndarray, projection: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Sums of the products of all pairs of centred values; a column of ones adds their plain sums."""
    total = 0
    for _, x in _matrices(batches, len(middle)):
        values = (x - middle).astype(float)
        if projection is not None:
            values = (values - rest) @ projection
        values = np.column_stack([values, np.ones(len(x))])
        total = total + values.T @ values
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["place", "products"]
        )


def covariance(
    vectors: DataFrame, middle: np.ndarray, rest: np.ndarray, projection: np.ndarray | None = None
) -> np.ndarray:
    """Covariance of the vectors, or of their projections, by the number of rows.

    ``middle`` and ``rest`` add up to the vectors' mean; ``middle`` is whole.
    """
    products = vectors.mapInArrow(
        partial(_multiply, middle=middle, rest=rest, projection=projection), "place int, products array<double>"
    )
    summed = (
        products.select("place", F.posexplode("products").alias("other", "product"))
        .groupBy("place", "other").agg(F.sum("product").alias("product"))
        .groupBy("place").agg(F.sort_array(F.collect_list(F.struct("other", "product"))).alias("row"))
        .orderBy("place").collect()
    )
    total = np.array([[cell["product"] for cell in r["row"]] for r in summed])
    mean = total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the similar tridiagonal matrix, and the reflections that lead there."""
    work, reflections = matrix.astype(float).copy(), []
    for k in range(len(work) - 2):
        column = work[k + 1 :, k].copy()
        length = -np.copysign(np.linalg.norm(column), column[0])
        column[0] -= length
        size = np.linalg.norm(column)
        mirror = column / size if size else column
        rest = work[k + 1 :, k + 1 :]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        work[k + 1, k] = length if size else 0.0
        reflections.append(mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value: signs of the Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = np.zeros(len(values), int), np.ones(len(values))
    for entry, link in zip(diagonal, np.concatenate([[0.0], off**2]), strict=True):
        pivot = entry - values - link / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection until no double lies between the bounds."""
    reach = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += np.spacing(np.abs(high)) + np.finfo(float).tiny
    smaller = len(diagonal) - np.arange(1, k + 1)  # eigenvalues below the one sought
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return low
        above = count_below(diagonal, off, middle) <= smaller
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix as columns, by inverse iteration."""
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = np.abs(matrix).sum(axis=0).max()
    start, found = np.random.default_rng(0), np.zeros((len(diagonal), len(values)))
    for k, value in enumerate(values):
        near = found[:, :k][:, np.abs(values[:k] - value) <= 1e-3 * norm]
        inverse = np.linalg.inv(matrix - (value + 4 * np.finfo(float).eps * norm) * np.eye(len(matrix)))
        vector = start.standard_normal(len(diagonal))
        for _ in range(5):
            vector = inverse @ (vector / np.linalg.norm(vector))
            for _ in range(2):  # a second pass takes off what rounding left
                vector = vector - near @ (near.T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    return found


def principal_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues of a covariance matrix that aren't zero, and their unit vectors as columns."""
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(k, len(matrix)))
    values = values[values > len(matrix) * np.finfo(float).eps * np.abs(matrix).max() * 8]
    vectors = eigenvectors(diagonal, off, values)
    for place in reversed(range(len(reflections))):
        mirror, rest = reflections[place], vectors[place + 1 :]
        rest -= 2 * np.outer(mirror, mirror @ rest)
    return values, vectors


def _deviations(x: np.ndarray, n: int, left: list[int]) -> list[int | None]:
    """Sum of (n x - S)^2 over dimensions, exactly; null beyond 64 bits. ``left`` is S where ``x`` is centred."""
    most = n * (int(np.abs(x).max()) + 1)
    if most**2 * len(left) < 2**63:
        return ((n * x - np.array(left, np.int64)) ** 2).sum(axis=1).tolist()
    exact = (sum((n * v - s) ** 2 for v, s in zip(row, left, strict=True)) for row in x.tolist())
    return [d if d < 2**63 else None for d in exact]


def _project(
    batches: Iterator[pa.RecordBatch], middle: np.ndarray, left: list[int], n: int, projection: np.ndarray
) -> Iterator[pa.RecordBatch]:
    rest = np.array([s / n for s in left])
    for ids, x in _matrices(batches, len(middle)):
        values = ((x - middle).astype(float) - rest) @ projection
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(_deviations(x - middle, n, left), pa.int64()), pa.array(list(values), pa.list_(pa.float64()))],
            ["vec_id", "deviation", "values"],
        )


def whiten(vectors: DataFrame, store: Store, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component (from 1, by falling variance).

    ``vectors`` has vec_id and vector, an array of whole numbers. ``whitened`` is the value,
    ``explained`` the component's share of all variance, ``deviation`` the vector's squared
    distance from the mean times n squared, and ``identity_error`` how far the whitened
    values' covariance is from the identity at most.
    """
    spark = vectors.sparkSession
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = store.write(vectors.select("vec_id", "vector").where(usable), "vectors")
    result = spark.createDataFrame([], COLUMNS)
    for (dim,) in vectors.select(F.size("vector").alias("dim")).distinct().where("dim > 0").orderBy("dim").collect():
        own = vectors.where(F.size("vector") == dim)
        halves = own.mapInArrow(partial(_add, dim=dim), "place int, n long, high long, low long")
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
        sums = halves.groupBy("place").agg(F.sum("n").alias("n"), *exact).orderBy("place").collect()
        n = sums[0]["n"]
        total = [(int(r["high"]) << 32) + int(r["low"]) for r in sums]
        middle = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
        left = [s - n * m for s, m in zip(total, middle.tolist(), strict=True)]
        rest = np.array([s / n for s in left])

        matrix = covariance(own, middle, rest)
        values, directions = principal_components(matrix, components)
        if not len(values):
            continue
        projection = directions / np.sqrt(values)
        error = float(np.abs(covariance(own, middle, rest, projection) - np.eye(len(values))).max())
        share = F.array(*map(F.lit, (values / np.trace(matrix)).tolist()))
        projected = own.mapInArrow(
            partial(_project, middle=middle, left=left, n=n, projection=projection),
            "vec_id long, deviation long, values array<double>",
        )
        result = result.unionByName(
            projected.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
                "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                "whitened", share[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
            )
        )
    return result


def whole_numbers(embedding: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Components as floor(scale x) + shift; null if a component is null or not finite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    bound = F.lit(float(LARGEST - shift))
    held = F.transform(embedding, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, bound), -bound)) + shift)
    return F.when(~bad, held)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Decorrelated embeddings for search and clustering, where no direction outweighs the others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return whiten(vectors, Store.fresh(spark, "whitening"))
