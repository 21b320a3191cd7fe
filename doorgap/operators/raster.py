"""Sparse rasters: binned counts, log, Gaussian smoothing and colouring.

A grid is a DataFrame ``(row, col, value)`` holding only non-zero cells,
plus its shape. Absent cells mean 0 until :func:`colorize_grid` expands the
grid to every pixel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Extent:
    """Bin edges per axis: e_k = lo + k * (hi - lo) / n."""

    min_x: float
    max_x: float
    min_y: float
    max_y: float

    @classmethod
    def of_points(cls, points: DataFrame, x: str, y: str) -> Extent | None:
        """The points' extent; a zero-width axis is widened by 0.5 each way.

        One aggregate row reaches the driver.
        """
        r = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
            F.min(x).alias("a"), F.max(x).alias("b"), F.min(y).alias("c"), F.max(y).alias("d")
        ).first()
        if r is None or r["a"] is None:
            return None
        a, b, c, d = r["a"], r["b"], r["c"], r["d"]
        if a == b:
            a, b = a - 0.5, b + 0.5
        if c == d:
            c, d = c - 0.5, d + 0.5
        return cls(a, b, c, d)


def bin_index(v: Column, lo: float, hi: float, n: int) -> Column:
    """Index k with e_k <= v < e_(k+1); the maximum falls in the last bin.

    A first guess from the scaled value is corrected against the edges
    themselves, so the result agrees with comparing to the edge list.
    """
    step = (hi - lo) / n
    k0 = F.floor((v - F.lit(lo)) / F.lit(step))
    down = F.when(F.lit(lo) + k0 * F.lit(step) > v, 1).otherwise(0)
    up = F.when(F.lit(lo) + (k0 + 1) * F.lit(step) <= v, 1).otherwise(0)
    k = k0 - down + up
    return F.least(F.greatest(k, F.lit(0)), F.lit(n - 1)).cast("int")


def density_grid(points: DataFrame, x: str, y: str, rows: int = 1000, cols: int = 1500,
                 extent: Extent | None = None) -> DataFrame:
    """2-D histogram over the points' extent: rows follow y, columns follow x."""
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    ext = extent or Extent.of_points(pts, x, y)
    if ext is None:
        return pts.sparkSession.createDataFrame([], "row int, col int, count long")
    return (
        pts.select(
            bin_index(F.col(y), ext.min_y, ext.max_y, rows).alias("row"),
            bin_index(F.col(x), ext.min_x, ext.max_x, cols).alias("col"),
        )
        .groupBy("row", "col")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def log_density(grid: DataFrame) -> DataFrame:
    """Natural log of counts; absent cells stay absent (meaning 0)."""
    return grid.select("row", "col", F.ln(F.col("count").cast("double")).alias("value"))


def gaussian_weights(sigma: float, truncate: float = 4.0) -> list[float]:
    """Normalised 1-D kernel for offsets -r..r, r = int(truncate * sigma + 0.5)."""
    radius = int(truncate * sigma + 0.5)
    w = [math.exp(-0.5 * (j / sigma) ** 2) for j in range(-radius, radius + 1)]
    total = sum(w)
    return [v / total for v in w]


def _smooth_axis(grid: DataFrame, axis: str, n: int, weights: list[float]) -> DataFrame:
    """One 1-D pass along ``axis`` with edge cells repeated outward.

    Border sources are first copied to the ``radius`` virtual cells beyond
    the edge, then every source scatters ``w_j * value`` to ``pos - j``;
    targets outside the grid are dropped. This equals a convolution with a
    clamped source index.
    """
    radius = (len(weights) - 1) // 2
    kernel = F.array(*[F.struct(F.lit(j - radius).alias("j"), F.lit(w).alias("w")) for j, w in enumerate(weights)])
    pos = F.col(axis)
    virtual = F.when(
        pos == 0, F.sequence(F.lit(-radius), F.lit(0))
    ).when(pos == n - 1, F.sequence(F.lit(n - 1), F.lit(n - 1 + radius))).otherwise(F.array(pos))
    scattered = (
        grid.withColumn("_v", F.explode(virtual))
        .withColumn("_k", F.explode(kernel))
        .withColumn("_t", F.col("_v") - F.col("_k.j"))
        .filter((F.col("_t") >= 0) & (F.col("_t") < n))
        .withColumn(axis, F.col("_t").cast("int"))
        .withColumn("value", F.col("value") * F.col("_k.w"))
    )
    return scattered.groupBy("row", "col").agg(F.sum("value").alias("value"))


def gaussian_smooth(grid: DataFrame, rows: int = 1000, cols: int = 1500, sigma: float = 1.5) -> DataFrame:
    """Separable Gaussian blur of a sparse grid; keeps cells with a value > 0."""
    weights = gaussian_weights(sigma)
    nonzero = grid.filter(F.col("value") != 0).select("row", "col", "value")
    by_rows = _smooth_axis(nonzero, "row", rows, weights)
    both = _smooth_axis(by_rows, "col", cols, weights)
    return both.filter(F.col("value") > 0)


# Anchors (position, value) of the 'jet' colour map per channel, linear between them.
JET_ANCHORS = {
    "r": [(0.0, 0.0), (0.35, 0.0), (0.66, 1.0), (0.89, 1.0), (1.0, 0.5)],
    "g": [(0.0, 0.0), (0.125, 0.0), (0.375, 1.0), (0.64, 1.0), (0.91, 0.0), (1.0, 0.0)],
    "b": [(0.0, 0.5), (0.11, 1.0), (0.34, 1.0), (0.65, 0.0), (1.0, 0.0)],
}


def _interp(t: Column, anchors: list[tuple[float, float]]) -> Column:
    out = F.lit(anchors[-1][1])
    for (x0, y0), (x1, y1) in reversed(list(zip(anchors, anchors[1:]))):
        seg = (t - F.lit(x0)) / F.lit(x1 - x0) * F.lit(y1 - y0) + F.lit(y0)
        out = F.when(t <= F.lit(x1), seg).otherwise(out)
    return F.when(t <= F.lit(anchors[0][0]), F.lit(anchors[0][1])).otherwise(out)


def colour_table(spark: SparkSession, n: int = 256) -> DataFrame:
    """The n-entry jet table: entry i sits at t = i / (n - 1)."""
    t = F.col("idx") * F.lit(1.0 / (n - 1))
    return spark.range(n).select(
        F.col("id").cast("int").alias("idx"),
    ).select(
        "idx",
        *[F.least(F.greatest(_interp(t, JET_ANCHORS[c]), F.lit(0.0)), F.lit(1.0)).alias(c) for c in "rgb"],
        F.lit(1.0).alias("a"),
    )


def colorize_grid(grid: DataFrame, rows: int = 1000, cols: int = 1500, normalize: bool = False,
                  n_colours: int = 256) -> DataFrame:
    """Every pixel of the grid with its jet RGBA colour; north row first.

    The full pixel set is generated with ``range`` (split across tasks), and
    the sparse values are joined in; the 256-row colour table is broadcast.
    """
    spark = grid.sparkSession
    values = grid.select("row", "col", F.col("value").cast("double").alias("value"))
    if normalize:
        mm = values.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
        lo = min(mm["lo"] if mm["lo"] is not None else 0.0, 0.0) if mm else 0.0
        hi = max(mm["hi"] if mm["hi"] is not None else 0.0, 0.0) if mm else 0.0
        span = hi - lo
        values = values.withColumn("value", (F.col("value") - F.lit(lo)) / F.lit(span) if span else F.lit(0.0))
        zero = (0.0 - lo) / span if span else 0.0
    else:
        zero = 0.0
    pixels = spark.range(rows * cols).select(
        (F.col("id") / cols).cast("int").alias("row"), (F.col("id") % cols).cast("int").alias("col")
    )
    v = F.coalesce(F.col("value"), F.lit(zero))
    idx = F.when(v < 0, 0).when(v >= 1, n_colours - 1).otherwise(F.floor(v * n_colours)).cast("int")
    table = F.broadcast(colour_table(spark, n_colours))
    return (
        pixels.join(values, ["row", "col"], "left")
        .withColumn("idx", idx)
        .join(table, "idx", "left")
        .select(
            (F.lit(rows - 1) - F.col("row")).cast("int").alias("pixel_row"),
            F.col("col").cast("int").alias("pixel_col"),
            "r", "g", "b", "a",
        )
    )
