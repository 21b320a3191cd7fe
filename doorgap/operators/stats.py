"""Cluster-label statistics: counts, sizes, summary and histogram."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_counts(labels: DataFrame, label: str = "label") -> DataFrame:
    """Distinct labels (noise -1 included), noise points and all points."""
    return labels.agg(
        F.count_distinct(label).alias("n_labels"),
        F.count_if(F.col(label) == -1).alias("n_noise"),
        F.count(F.lit(1)).alias("n_points"),
    )


def cluster_sizes(labels: DataFrame, label: str = "label") -> DataFrame:
    """Points per cluster, noise excluded."""
    return (
        labels.filter(F.col(label) > -1)
        .groupBy(F.col(label).cast("long").alias("label"))
        .agg(F.count(F.lit(1)).alias("size"))
    )


def cluster_size_stats(sizes: DataFrame, large: int = 80) -> DataFrame:
    """Largest size, clusters above ``large``, mean and population deviation."""
    return sizes.agg(
        F.max("size").cast("long").alias("max_size"),
        F.count_if(F.col("size") > large).alias("n_large"),
        F.avg("size").alias("mean_size"),
        F.stddev_pop("size").alias("std_size"),
    )


def cluster_size_histogram(sizes: DataFrame) -> DataFrame:
    """Equal-width histogram with the narrower of the Sturges and
    Freedman-Diaconis widths (Sturges when the IQR is 0).

    The bin layout comes from one aggregate row (n, min, max, quartiles);
    the binning itself is a grouped count.
    """
    s = sizes.select(F.col("size").cast("double").alias("v"))
    st = s.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.percentile("v", 0.25).alias("q1"),
        F.percentile("v", 0.75).alias("q3"),
    ).first()
    spark = sizes.sparkSession
    schema = "bin int, lower double, upper double, count long"
    if st is None or not st["n"]:
        return spark.createDataFrame([], schema)
    n, lo, hi = st["n"], st["lo"], st["hi"]
    span = hi - lo
    if span == 0:
        lo, hi, bins = lo - 0.5, hi + 0.5, 1
    else:
        sturges = span / (math.log2(n) + 1.0)
        iqr = st["q3"] - st["q1"]
        width = min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0)) if iqr > 0 else sturges
        bins = max(1, int(math.ceil(span / width)))
    from doorgap.operators.raster import bin_index

    counts = s.select(bin_index(F.col("v"), lo, hi, bins).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    step = (hi - lo) / bins
    b = F.col("id")
    frame = spark.range(bins).select(
        b.cast("int").alias("bin"),
        (F.lit(lo) + b * F.lit(step)).alias("lower"),
        F.when(b == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1) * F.lit(step)).alias("upper"),
    )
    return frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def postcode_labels(points: DataFrame, hash_col: str = "hash") -> DataFrame:
    """Planted labels for checking the statistics: one per distinct hash with a
    point; the postcode's integer value when it is five ASCII digits, else -1."""
    pc = F.col("postcode")
    return (
        points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .dropDuplicates([hash_col])
        .select(
            hash_col,
            F.when(pc.rlike(r"^[0-9]{5}\z"), pc.cast("long")).otherwise(F.lit(-1)).alias("label"),
        )
    )
