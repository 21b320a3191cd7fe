"""Benchmark passages in training documents, found in a positional inverted index.

The index holds one posting (term, document, position) for each training word that
occurs in the benchmark, and one end posting per document. Postings stay with their
document's task, so a frequent word is spread over all tasks like the text itself.

A window is a run of consecutive words of a benchmark item. Its rarest terms, by
their counts in the corpus, are looked up first. Each posting, less the term's place
in the item, says where the item would start in the document; places where the lists
of a window's rarest terms agree are candidates, and their other words are compared
with the document. ``term_pairs`` answers proximity questions from the same postings.

Words are runs of digits, a-z and characters beyond ASCII, with A-Z in lower case. An
item with fewer words than a window is one window; an item or document without words,
or with a null text, has none. Rows that are equal in doc_id and text get equal
results, each in its own row. Null ids are kept. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorgap.llm.common import ascii_lower, table
from doorgap.sources.store import Store

WINDOW_WORDS = 10
#: Terms of each window that are looked up before documents are read again.
RARE_TERMS = 3
#: Term of the posting that stands behind a document's last word.
END = ""


def words(text: str) -> Column:
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def build_index(docs: DataFrame, terms: DataFrame, store: Store) -> DataFrame:
    """Postings (doc_id, version, pos, term) of the ``terms`` that are asked for, and the end postings."""
    asked = terms.select("term").union(terms.sparkSession.createDataFrame([(END,)], "term string")).distinct()
    asked = store.write(asked.coalesce(1), "terms")
    tokens = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.array_append(words("text"), F.lit(END))).alias("pos", "term")
    )
    return store.write(tokens.join(asked, "term"), "postings")


def term_pairs(postings: DataFrame, pairs: DataFrame, distance: int) -> DataFrame:
    """Where terms ``a`` and ``b`` of ``pairs`` stand at most ``distance`` words apart: a, b, doc_id, version, pos_a, pos_b."""
    at = F.col("pos").cast("int")
    block = F.floor(at / (distance + 1)).alias("block")
    a = postings.select(F.col("term").alias("a"), "doc_id", "version", at.alias("pos_a"), block).join(pairs, "a")
    b = postings.select(
        F.col("term").alias("b"), F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), at.alias("pos_b"),
        F.explode(F.array(block - 1, block, block + 1)).alias("_block"),
    )
    same = a["doc_id"].eqNullSafe(b["_doc"]) & (a["version"] == b["_version"]) & (a["block"] == b["_block"]) & (a["b"] == b["b"])
    return (
        a.join(b, same).where(F.abs(F.col("pos_a") - F.col("pos_b")) <= distance)
        .select("a", a["b"], "doc_id", "version", "pos_a", "pos_b")
    )


def _rare_cells(items: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """The places (item, start, place, term, needed) of each window's rarest terms. Windows with an unknown term can't occur."""
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    cells = (
        items.select("item", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))).alias("start"))
        .select("item", "start", F.posexplode(F.slice("words", F.col("start") + 1, window)).alias("offset", "term"))
        .join(counts, "term", "left")
    )
    whole = Window.partitionBy("item", "start")
    rare = (
        cells.withColumn("known", F.min(F.coalesce("n", F.lit(0))).over(whole))
        .withColumn("rank", F.row_number().over(whole.orderBy("n", "offset")))
        .where(f"known > 0 and rank <= {RARE_TERMS}")
    )
    return rare.select("item", "start", (F.col("start") + F.col("offset")).alias("place"), "term")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int, store: Store) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit (words inside a benchmark window) and items (ids, as sorted text)."""
    docs = docs.select("doc_id", "text")
    items = store.write(
        benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string"), words("text").alias("words"))
        .where(F.size("words") > 0),
        "items",
    )
    postings = build_index(docs, items.select(F.explode("words").alias("term")), store)
    windows = store.write(_rare_cells(items, postings, window).coalesce(1), "windows")

    cells = windows.select("item", "place", "term").distinct()
    placed = (
        postings.join(cells, "term")
        .select("doc_id", "version", "item", (F.col("pos") - F.col("place")).alias("shift"), "place")
        .groupBy("doc_id", "version", "item", "shift")
        .agg(F.collect_set("place").alias("found"))
    )
    needed = windows.groupBy("item", "start").agg(F.collect_set("place").alias("places"))
    needed = needed.groupBy("item").agg(
        F.collect_list(F.struct("start", "places")).alias("windows"), F.min(F.size("places")).alias("fewest")
    )
    agreed = "transform(filter(windows, w -> size(array_except(w.places, found)) = 0), w -> w.start)"
    candidates = (
        placed.join(needed, "item")
        .where("size(found) >= fewest")
        .withColumn("starts", F.expr(agreed))
        .where("size(starts) > 0")
        .join(items, "item")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("item_id", "shift", "starts", F.col("words").alias("item_words"))).alias("candidates"))
        .withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    )

    read = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).distinct()
    same = read["doc_id"].eqNullSafe(candidates["_doc_id"]) & (read["version"] == candidates["_version"])
    equal = f"slice(words, c.shift + s + 1, least({window}, size(c.item_words))) = slice(c.item_words, s + 1, {window})"
    hits = (
        read.join(candidates, same)
        .withColumn("words", words("text"))
        .select(
            "_doc_id", "_version",
            F.expr(
                f"""filter(transform(candidates, c -> struct(c.item_id as item_id, size(c.item_words) as n, c.shift as shift,
                filter(c.starts, s -> c.shift + s >= 0 and {equal}) as starts)), c -> size(c.starts) > 0)"""
            ).alias("hits"),
        )
        .select(
            "_doc_id", "_version",
            F.expr("array_sort(array_distinct(transform(hits, h -> h.item_id)))").alias("items"),
            F.expr(
                f"""size(array_distinct(flatten(transform(hits, h -> flatten(transform(h.starts,
                s -> sequence(h.shift + s, h.shift + s + least({window}, h.n) - 1)))))))"""
            ).alias("n_hit"),
        )
    )
    lengths = postings.where(F.col("term") == END).select("doc_id", "version", F.col("pos").cast("long").alias("n_words"))
    own = lengths["doc_id"].eqNullSafe(hits["_doc_id"]) & (lengths["version"] == hits["_version"])
    return lengths.join(hits, own, "left").select(
        "doc_id", "version", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document holds benchmark passages, and of which items, so that scores on them stay honest."""
    matches = benchmark_matches(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), WINDOW_WORDS, Store.fresh(spark, "benchmark")
    )
    return matches.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
