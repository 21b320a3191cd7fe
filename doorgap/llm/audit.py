"""How filters interact: what each one removes alone, after others, and on average over all orders.

A document's failures are a mask with one bit per filter. Spark counts the documents of
each mask, so a corpus of any size becomes at most 2^n cells a part. A walk through all
subsets of filters in Gray-code order then switches one filter at a time: each cell keeps
a count of active filters that it fails, and its documents leave the running survivors
when the count rises from zero, and return when it falls to zero. Whatever happens at a
step of an order of filters is the difference of two stored states.

Five filters are built in: few words, few distinct words, many capitals, markup signs,
and copies of a document with a smaller id. Texts are compared by their SHA-256 digest.

A null text counts as empty, a null source as the part ''. Rows that repeat an id and its
text count as equals, so none of them is the other's copy; a row without an id is a copy
if any row with an id has its text. Documents without a label are neither good nor toxic;
of several labels of one document, the highest count. Other columns are not read. An
empty table has no parts and gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.llm.common import table
from doorgap.sources.store import Store

#: Few words, few distinct words, many capitals, markup signs, copies.
FILTERS = "ABCDE"
LEAST_WORDS = 200
#: Least distinct words in 100 words, and most capitals in 100 characters.
DISTINCT_WORDS, CAPITALS = 50, 2
MARKUP = b"#$%&*|"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LATER_BYTES = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: bytes) -> int:
    """Bits of the filters A to D that a UTF-8 text fails, A's lowest."""
    words = text.split()
    characters = len(text.translate(None, _LATER_BYTES))
    failed = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < DISTINCT_WORDS * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > CAPITALS * characters,
        len(text.translate(None, MARKUP)) < len(text),
    )
    return sum(bit << place for place, bit in enumerate(failed))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, digests = [], []
        for text in batch["text"]:
            raw = text.as_py() or b""
            masks.append(text_failures(raw))
            digests.append(hashlib.sha256(raw).digest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
            ["doc_id", "part", "mask", "digest"],
        )


def document_failures(docs: DataFrame, store: Store) -> DataFrame:
    """doc_id, part (the source) and mask (a bit for each of ``FILTERS`` that the document fails)."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    seen = store.write(
        texts.mapInArrow(_measure, "doc_id long, part string, mask int, digest binary"), "text-failures"
    )
    # the join key holds the id as well, so a text with many copies is spread over all tasks
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    own, other = seen.alias("own"), first.alias("other")
    same = (F.col("own.digest") == F.col("other.digest")) & F.col("own.doc_id").eqNullSafe(F.col("other.doc_id"))
    copy = F.when(F.col("first"), 0).otherwise(1 << FILTERS.index("E"))
    return own.join(other, same, "left").select("own.doc_id", "part", F.col("mask").bitwiseOR(copy).alias("mask"))


def survivors(masks: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """What each subset of ``n`` active filters leaves of ``counts`` (one row per mask), by subset as bits."""
    active, failed, running = 0, np.zeros(len(masks), int), counts.sum(axis=0)
    states = np.empty((1 << n, counts.shape[1]), np.int64)
    states[0] = running
    for step in range(1, 1 << n):
        toggled = step & -step
        active ^= toggled
        hit = (masks & toggled) > 0
        if active & toggled:
            running = running - counts[hit & (failed == 0)].sum(axis=0)
            failed[hit] += 1
        else:
            failed[hit] -= 1
            running = running + counts[hit & (failed == 0)].sum(axis=0)
        states[active] = running
    return states


def order_steps(states: np.ndarray, filters: str) -> list[tuple]:
    """Every step of every order: filter_order, step, kept, removed, redundant, unique fails, good and toxic lost, Shapley sum."""
    everything, rows, total = len(states) - 1, [], dict.fromkeys(filters, 0)
    for order in permutations(range(len(filters))):
        active, name = 0, "".join(filters[f] for f in order)
        for step, f in enumerate(order, 1):
            before, after = states[active], states[active | 1 << f]
            removed, good, toxic = (before - after).tolist()
            failing = int(states[0][0] - states[1 << f][0])
            unique = int(states[everything ^ 1 << f][0] - states[everything][0])
            total[filters[f]] += removed
            rows.append((name, step, int(after[0]), removed, failing - removed, unique, good, toxic))
            active |= 1 << f
    return [(*row, total[row[0][row[1] - 1]]) for row in rows]


def _walk(batches: Iterator[pa.RecordBatch], filters: str) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in STEPS.split(", ")]
    for batch in batches:
        for part in batch.to_pylist():
            cells = np.array([[c["mask"], c["docs"], c["good"], c["toxic"]] for c in part["cells"]], np.int64)
            rows = order_steps(survivors(cells[:, 0], cells[:, 1:], len(filters)), filters)
            order, step, *counts = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part["part"]] * len(rows), pa.string()), pa.array(order), pa.array(step, pa.int32()),
                    *(pa.array(c, pa.int64()) for c in counts),
                ],
                names,
            )


def filter_interactions(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of filters and step, with what that filter does there.

    ``failures`` has doc_id, part and mask, where bit i stands for the i-th letter of
    ``filters``; ``labels`` has doc_id, quality and toxic. Besides what a step keeps and
    removes, a row tells how many failing documents were removed earlier, how many fail no
    other filter, how many good and toxic ones are lost, and the sum of what this filter
    removes over all orders (divided by their number, its Shapley value).
    """
    if math.factorial(len(filters)) > 5040:
        raise ValueError("all orders of more than 7 filters are too many to list")
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cells = (
        failures.join(marks, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(partial(_walk, filters=filters), STEPS)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which filters a corpus needs, and in which order they lose the least good text, by source."""
    failures = document_failures(table(spark, folder, "documents"), Store.fresh(spark, "filter-audit"))
    return filter_interactions(failures, table(spark, folder, "labels"))
