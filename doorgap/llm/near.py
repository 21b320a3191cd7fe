"""Near-duplicate documents: MinHash signatures under a multi-index Hamming join.

A document's set holds its distinct five-word shingles (with fewer words, the whole
sequence as one). Two documents are linked if their sets overlap by 75 % or more of
their union. Each set gets a signature of 64 minimum hashes, 16 bits of each. Sets
that similar differ in 16 of the 64 places on average and in more than 31 about once
in a hundred thousand pairs, so 31 is the signature threshold.

The index guarantees every pair under that threshold. The signature is cut into 16
chunks of four places; 31 differences over 16 chunks leave some chunk with one at
most. So each chunk is indexed four times, leaving out one place each time, and such
a pair meets in at least one entry.

Copies are merged first: one document stands for all with the same set. In an index
entry each document is first compared with the smallest one; that links a group of
near copies without comparing all of them with each other. Entries whose documents are
still in different components are merged by that smallest document into neighbourhoods.
Their full sets are packed in blocks of bounded size, and each two blocks of one
neighbourhood meet in one task, which returns only links that join components. Every
link is confirmed on full sets.

Documents without words are linked with nothing, and so are rows without a doc_id,
whose component is null. Rows that share a doc_id count as one document. Other
columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.llm.common import bounded_batches, table
from doorgap.operators.components import components
from doorgap.llm.words import WordHashes
from doorgap.sources.store import Store

SHINGLE_WORDS = 5
PLACES, CHUNK_PLACES, MOST_DIFFERENT = 64, 4, 31
#: Shingles that a block of a neighbourhood holds, about; a document counts as 128 more than it has.
BLOCK_SHINGLES = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(64).integers(0, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a word sequence, given as hashes."""
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return words
    joined = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        joined = (joined ^ words[i : len(words) - n + 1 + i]) * _MIX
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def signature(shingles: np.ndarray) -> bytes:
    """16 bits of the minimum hash at each place."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (_FACTORS[:, None] * shingles[at : at + 4096]).min(axis=1), out=least)
    return ((least ^ (least >> np.uint64(31))) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch["text"]:
            own = shingle_set(hashes.of(text.as_py()))
            sizes.append(len(own))
            digests.append(xxhash.xxh3_128_digest(own) if len(own) else None)
            signatures.append(signature(own) if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_hash", "signature"],
        )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """64 entries of a document: chunk and place left out in the high bits, the other three places below."""
    for batch in batches:
        if not len(batch):
            continue
        signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2").reshape(len(batch), PLACES).astype(np.int64)
        for at in range(0, PLACES, CHUNK_PLACES):
            for out in range(CHUNK_PLACES):
                key = np.full(len(batch), at + out, np.int64)
                for i in range(CHUNK_PLACES):
                    if i != out:
                        key = key << 16 | signs[:, at + i]
                yield pa.RecordBatch.from_arrays([pa.array(key), batch["doc"]], ["entry", "doc"])


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch[x].to_pylist()), "<u2").reshape(-1, PLACES) for x in ("sa", "sb"))
            near = pa.array((a != b).sum(axis=1) <= MOST_DIFFERENT)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(near), batch["b"].filter(near)], ["a", "b"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for sa, sb in zip(batch["sa"], batch["sb"], strict=True):
            a, b = (np.frombuffer(s.as_py(), np.uint64) for s in (sa, sb))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * shared >= 75 * (len(a) + len(b) - shared))
        keep = pa.array(linked, pa.bool_())
        yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])


def _star_links(pairs: DataFrame, classes: DataFrame, sets: DataFrame, store: Store) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose full sets are similar enough."""
    signs = classes.select("doc", "signature")
    near = store.write(
        pairs.distinct()
        .join(signs.toDF("a", "sa"), "a")
        .join(signs.toDF("b", "sb"), "b")
        .mapInArrow(_close, "a long, b long"),
        "stars-near",
    )
    return store.write(
        near.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b").mapInArrow(_confirm, "a long, b long"),
        "stars-links",
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingle_set(hashes.of(t.as_py())).tobytes() for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc", "shingles"])


def joining_links(docs: np.ndarray, component: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between ``docs`` that join two components, each of which counts as one from then on.

    A document is compared with those that have as many shingles or up to a third more;
    others can't be similar enough.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    docs, component, sizes = docs[order], component[order].copy(), np.array([len(sets[i]) for i in order])
    names, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts, own = np.concatenate([[0], np.cumsum(sizes)]), np.zeros(len(names), np.uint8)
    for i, end in enumerate(np.searchsorted(sizes, sizes * 4 // 3, "right")):
        others = np.flatnonzero(component[i + 1 : end] != component[i])
        if not len(others):
            continue
        first, end = i + 1 + others[0], i + 2 + others[-1]
        mine = codes[starts[i] : starts[i + 1]]
        own[mine] = 1
        shared = np.add.reduceat(own[codes[starts[first] : starts[end]]], starts[first:end] - starts[first], dtype=np.int64)
        own[mine] = 0
        for j in first + np.flatnonzero(100 * shared >= 75 * (sizes[i] + sizes[first:end] - shared)):
            if component[j] != component[i]:
                yield docs[i], docs[j]
                component[component == component[j]] = component[i]


def _join_blocks(group: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
    links = list(joining_links(group["doc"].to_numpy(), group["component"].to_numpy(), sets))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _neighbour_links(members: DataFrame, sets: DataFrame, store: Store, block: int) -> DataFrame:
    """Links between the components of each neighbourhood; ``members`` has first, doc and component."""
    sizes = sets.select("doc", F.expr("length(shingles) div 8 + 128").alias("size"))
    blocks = members.join(sizes, "doc").groupBy("first").agg(F.ceil(F.sum("size") / block).alias("blocks"))
    dealt = (
        members.join(blocks, "first")
        .withColumn("own", F.expr("pmod(xxhash64(doc), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .where("own != other or blocks = 1")
        .select("first", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "doc", "component")
    )
    met = dealt.join(sets, "doc").groupBy("first", "x", "y").applyInArrow(_join_blocks, "a long, b long")
    return store.write(met, "neighbour-links")


def near_duplicates(docs: DataFrame, store: Store, block: int = BLOCK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id that links lead to) and kept (it is that document)."""
    with bounded_batches(docs.sparkSession):
        return _near_duplicates(docs, store, block)


def _near_duplicates(docs: DataFrame, store: Store, block: int) -> DataFrame:
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = store.write(
        texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_hash binary, signature binary"), "signed"
    )
    classes = store.write(
        signed.where("set_hash is not null and doc_id is not null")
        .groupBy("set_hash", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc")),
        "classes",
    )
    index = classes.select("doc", "signature").mapInArrow(_index, "entry long, doc long")
    first = index.groupBy("entry").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    shared = store.write(index.join(first.select("entry", "first"), "entry"), "shared-entries")

    met = shared.select(F.col("doc").alias("doc_id")).distinct()
    sets = texts.join(met, "doc_id", "left_semi").mapInArrow(_sets, "doc long, shingles binary")
    sets = store.write(sets.where("length(shingles) > 0").distinct(), "sets")

    stars = _star_links(
        shared.where("doc > first").select(F.col("first").alias("a"), F.col("doc").alias("b")), classes, sets, store
    )
    joined = components(stars, store, "star-components")
    placed = shared.join(joined, shared.doc == joined.node, "left").select(
        "entry", "first", "doc", F.coalesce("component", "doc").alias("component")
    )
    mixed = placed.groupBy("entry").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    members = placed.join(mixed.select("entry"), "entry", "left_semi").select("first", "doc", "component").distinct()
    links = stars.union(_neighbour_links(store.write(members, "neighbourhoods"), sets, store, block))
    whole = components(links, store, "components")

    members = classes.join(whole, classes.doc == whole.node, "left").select(
        "set_hash", F.coalesce("component", "doc").alias("component")
    )
    found = signed.join(members, "set_hash", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    )
    return found.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group that a training set keeps."""
    return near_duplicates(table(spark, folder, "documents"), Store.fresh(spark, "near"))
