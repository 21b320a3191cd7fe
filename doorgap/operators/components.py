"""Connected components of a link table, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.sources.store import Store


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Point neighbours of each node at the smallest of them: larger ones (large star), or the smaller ones and itself."""
    both = links if small else links.union(links.select("b", "a"))
    both = both.toDF("node", "next")
    if small:  # a > b holds for all links, so each node sees its smaller neighbours
        both = both.union(both.select("node", F.col("node").alias("next")))
    least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
    out = both.join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b"), "node")
    return (out if small else out.where("a > node")).where("a > b").select("a", "b").distinct()


def components(links: DataFrame, store: Store, name: str) -> DataFrame:
    """node and component, the smallest node that links lead to, for every node with a link.

    ``links`` has two columns of node ids; direction, repeats and links to itself don't
    matter, and links with a null are left out. Each step is written, so a lost executor
    repeats one step.
    """
    a, b = links.columns
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    ordered = whole.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = store.write(ordered, f"{name}-0")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    before, step = mark(links), 0
    while before[0]:
        step += 1
        links = store.write(_star(_star(links, small=False), small=True), f"{name}-{step}")
        if (now := mark(links)) == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
