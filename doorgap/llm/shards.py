"""Shards that all hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash within each source. A row's place in its source,
as a fraction of the source's size, is its place in the whole: sorted by that
fraction, the sources interleave in proportion, and any run of rows holds the
mixture. Cutting the order into equal runs gives shards whose row counts differ by
one at most.

A null source is a source of its own; a null text counts as empty. Repeated rows
are rows of their own, and other columns are kept out. Row numbers come from range
partitions, so one source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.llm.common import table
from doorgap.operators.order import numbered
from doorgap.sources.store import Store


def interleaved_shards(docs: DataFrame, shards: int, seed: int, store: Store) -> DataFrame:
    """doc_id, source, size and text_crc32 of each row, with its shard and its slot there, both from 0."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    shuffled = numbered(rows, ["source", "_draw", "doc_id", "text_crc32", "size"], store, "within_source")
    sources = shuffled.groupBy(F.col("source").alias("_source")).agg(
        F.min("row_index").alias("_first"), F.count("*").alias("_rows")
    )
    placed = shuffled.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "text_crc32", "_draw",
        ((F.col("row_index") - F.col("_first") + 0.5) / F.col("_rows")).alias("_fraction"),
    )
    mixed = numbered(placed, ["_fraction", "source", "_draw", "doc_id", "text_crc32", "size"], store, "mixed")
    total = store.read("mixed").count()
    shard = F.expr(f"row_index * {shards} div {max(total, 1)}")
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return (
        mixed.withColumn("_shard", shard)
        .withColumn("slot", F.col("row_index") - first)
        .select("doc_id", "source", "size", "text_crc32", F.col("_shard").cast("int").alias("shard"), "slot")
    )


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of all documents, equal in rows and mixture, for loaders that each read one shard."""
    placed = interleaved_shards(table(spark, folder, "documents"), 16, 20, Store.fresh(spark, "shards"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
