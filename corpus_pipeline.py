"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes what the stage before kept and is written before the next one starts,
so a lost executor or a restart costs one stage at most. All stages but the last return
the columns of ``documents``.

Tables may be empty and may have further columns, which pass through, whatever their names.
A row whose text is null, empty or blank can't be judged or compared, so it stays; it ends
with no tokens. Repeated rows are copies of each other, and one of them stays. Rows that
share a doc_id, or have none, are told apart by their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.llm import bpe, decontaminate, lines, near, quality
from doorgap.llm.common import table
from doorgap.sources.store import Store


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go; those without words stay."""
    return quality.good_documents(docs, quality.fit_quality(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that the corpus already had go; every document keeps its row, if need be with an empty text."""
    return lines.without_repeated_lines(docs, Store.fresh(spark, "pipeline-lines")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays.

    A row whose id isn't its own (repeated or missing) gets one from its text first, and rows
    that still agree are repeats, of which one stays. Rows without words are linked with nothing.
    """
    store = Store.fresh(spark, "pipeline-near")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"), F.col("text").alias("content"))
    shared = store.write(docs.groupBy(F.col("doc_id").alias("shared")).count().where("count > 1 or shared is null"), "shared-ids")
    if not shared.isEmpty():
        hashed = F.xxhash64("own", "content")
        rows = (
            rows.join(shared, F.col("own").eqNullSafe(F.col("shared")), "left")
            .withColumn("repeated", F.col("count").isNotNull())
            .withColumn("own", F.when(F.col("repeated"), hashed).otherwise(F.col("own")))
        )
        rows = rows.where("not repeated").unionByName(rows.where("repeated").dropDuplicates(["own"]))
        rows = store.write(rows.select("row", "own", "content"), "rows")
    found = near.near_duplicates(rows.select(F.col("own").alias("doc_id"), F.col("content").alias("text")), store)
    gone = found.where("not kept").select(F.col("doc_id").alias("own"))
    return rows.join(gone, "own", "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark go."""
    matches = decontaminate.benchmark_matches(
        docs, table(spark, sf_dir, "benchmark"), decontaminate.WINDOW_WORDS, Store.fresh(spark, "pipeline-benchmark")
    )
    leaked = matches.where("n_hit > 0").select(F.col("doc_id").alias("leaked_id"), F.col("version").alias("leaked_text")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("leaked_id")) & (F.xxhash64("row.text") == F.col("leaked_text"))
    return rows.join(leaked, same, "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids of what is left; a text without characters has no ids."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the token ids of each document that stays."""
    store, docs = Store.fresh(spark, "pipeline"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
