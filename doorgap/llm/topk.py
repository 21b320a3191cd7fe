"""Exact top-k search by distributed histogram selection.

Queries and candidates are packed into blocks, and every query block meets every
candidate block of the same vector length. The first scans count scores by bin and
narrow down, query by query, the bin that holds the k-th best score, until it is
known exactly. The last scan returns only scores that reach it, ties going to the
smaller id. A candidate block reports at most its own k best scores of a query;
no other score of that block can decide the k-th, so nothing is lost.

Components are turned into whole numbers, so sums are exact in any order. Vectors
that are null or hold a null or non-finite component take no part, nor do rows with
a null id. Vectors of other lengths are not compared. A query never finds rows with
its own id; it returns all candidates if there are fewer than k. Other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorgap.llm.common import table
from doorgap.sources.store import Store

QUERY_ROWS, CANDIDATE_ROWS = 256, 8192
#: Bins in which a scan looks for the k-th score.
BINS = 4096
#: Float products of whole numbers are exact up to here.
EXACT = 1 << 53
#: Scores stay below this; components so large that they could lead beyond it are held at the largest safe value.
LARGEST_SCORE = 1 << 62


def _pack(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["vec_id"].to_numpy(zero_copy_only=False)
        vectors = batch["vector"]
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        values, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
        for dim in np.unique(lengths):
            own = np.flatnonzero(lengths == dim)
            matrix = values[(ends[own] - dim)[:, None] + np.arange(dim)].astype(np.int64)
            for at in range(0, len(own), rows):
                part = own[at : at + rows]
                yield pa.RecordBatch.from_pydict(
                    {
                        "dim": pa.array([dim], pa.int32()),
                        "ids": [ids[part].astype(np.int64).tobytes()],
                        "vectors": [matrix[at : at + rows].tobytes()],
                    }
                )


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    return vectors.mapInArrow(partial(_pack, rows=rows), "dim int, ids binary, vectors binary")


def _scores(row: dict, exact: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the queries, ids of the candidates, and the matrix of scores; a query's own row scores below all."""
    kind = np.float64 if exact else np.int64
    q, c = (np.frombuffer(row[x], np.int64) for x in ("q_ids", "c_ids"))
    left = np.frombuffer(row["q_vectors"], np.int64).reshape(len(q), row["dim"]).astype(kind)
    right = np.frombuffer(row["c_vectors"], np.int64).reshape(len(c), row["dim"]).astype(kind)
    scores = left @ right.T
    scores[q[:, None] == c] = -np.inf if exact else np.iinfo(np.int64).min
    return q, c, scores


def _lowest(exact: bool) -> float:
    return -np.inf if exact else np.iinfo(np.int64).min


def _count(batches: Iterator[pa.RecordBatch], k: int, width: int, exact: bool) -> Iterator[pa.RecordBatch]:
    """How many of a block's k best scores of each query lie in each bin above the query's floor."""
    for batch in batches:
        for row in batch.to_pylist():
            q, c, scores = _scores(row, exact)
            best = np.partition(scores, -k, axis=1)[:, -k:] if len(c) > k else scores
            floor = np.array(row["floors"], np.int64)[:, None]
            query, at = np.nonzero((best > _lowest(exact)) & (best >= floor))
            bins = (best[query, at].astype(np.int64) - floor[query, 0]) // width
            found, n = np.unique(np.stack([query, bins]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([row["block"]] * len(n), pa.int64()),
                    "place": pa.array(found[0], pa.int32()),
                    "bin": pa.array(found[1], pa.int64()),
                    "n": pa.array(n, pa.int64()),
                }
            )


def _select(batches: Iterator[pa.RecordBatch], k: int, exact: bool) -> Iterator[pa.RecordBatch]:
    """Scores that reach the query's floor; of equal ones the k smallest ids."""
    for batch in batches:
        for row in batch.to_pylist():
            q, c, scores = _scores(row, exact)
            out = []
            for i, floor in enumerate(row["floors"]):
                s = scores[i]
                at = np.flatnonzero((s >= floor) & (s > _lowest(exact)))
                at = at[np.lexsort((c[at], -s[at]))[:k]]
                out.append((np.full(len(at), i), np.full(len(at), q[i]), c[at], s[at].astype(np.int64)))
            place, query, found, score = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array(np.full(len(place), row["block"]), pa.int64()),
                    "place": pa.array(place, pa.int32()),
                    "query_id": pa.array(query, pa.int64()),
                    "vec_id": pa.array(found, pa.int64()),
                    "score": pa.array(score, pa.int64()),
                }
            )


def top_k(vectors: DataFrame, is_query: Column, k: int, store: Store) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best inner products of each query.

    ``vectors`` has vec_id and vector, an array of whole numbers.
    """
    spark = vectors.sparkSession
    vectors = store.write(vectors.where("vec_id is not null and vector is not null"), "vectors")
    largest, dims = vectors.agg(
        F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))), F.max(F.size("vector"))
    ).first()
    most = isqrt(LARGEST_SCORE // max(int(dims or 0), 1))
    if int(largest or 0) > most:
        held = F.transform("vector", lambda x: F.greatest(F.least(x, F.lit(most)), F.lit(-most)))
        vectors, largest = store.write(vectors.withColumn("vector", held), "held-vectors"), most
    bound = int(largest or 0) ** 2 * int(dims or 0)
    exact = bound < EXACT

    groups = 2 * spark.sparkContext.defaultParallelism
    blocks = store.write(_blocks(vectors, CANDIDATE_ROWS), "candidates")
    candidates = blocks.select(
        "dim", F.col("ids").alias("c_ids"), F.col("vectors").alias("c_vectors"),
        F.pmod(F.xxhash64("ids"), F.lit(groups).cast("long")).alias("part"),
    )
    queries = store.write(
        _blocks(vectors.where(is_query), QUERY_ROWS).withColumn("block", F.monotonically_increasing_id()), "queries"
    )
    floors = queries.select("block", F.expr(f"array_repeat({-bound}L, int(octet_length(ids) / 8))").alias("floors"))

    def meet(floors: DataFrame) -> DataFrame:
        spread = queries.join(floors, "block").select(
            "block", "dim", "floors", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
            F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("part"),
        )
        return spread.join(candidates, ["dim", "part"])

    width, step = max(1, -(-2 * bound // BINS)), 0
    while True:
        counts = meet(floors).mapInArrow(
            partial(_count, k=k, width=width, exact=exact), "block long, place int, bin long, n long"
        )
        down = Window.partitionBy("block", "place").orderBy(F.desc("bin"))
        reached = (
            counts.groupBy("block", "place", "bin").agg(F.sum("n").alias("n"))
            .withColumn("above", F.sum("n").over(down))
            .where(f"above >= {k}")
            .groupBy("block", "place").agg(F.max("bin").alias("bin"))
            .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("place", "bin"))).alias("bins"))
        )
        raised = F.transform(
            "floors", lambda floor, i: floor + width * F.coalesce(F.try_element_at("bins", i.cast("int")), F.lit(0))
        )
        floors = store.write(floors.join(reached, "block", "left").select("block", raised.alias("floors")), f"floors{step}")
        if width == 1:
            break
        width, step = max(1, -(-width // BINS)), step + 1

    found = meet(floors).mapInArrow(
        partial(_select, k=k, exact=exact), "block long, place int, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
    )


def whole_numbers(embedding: Column) -> Column:
    """Components as floor(256 x); null if a component is null or not finite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    held = F.lit(float(LARGEST_SCORE))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(F.greatest(F.least(x.cast("double") * 256, held), -held))))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors of every fiftieth one, to judge approximate indexes against."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5, Store.fresh(spark, "nearest"))
