"""Document quality from weak labels: heuristic labellers, their accuracies, and a hashed linear scorer.

Seven simple labellers vote poor, fine or nothing on each document; they overlap, and
none is right alone. Expectation-maximisation over the counts of all vote patterns in
the corpus estimates how often each labeller says what of poor and of fine documents.
That gives every pattern a probability of being poor. A linear scorer on hashed words
and word shapes learns these probabilities and then judges every document, also where
labellers had nothing to say.

Vote counts cover all documents. The scorer is fitted on ``TRAINING_DOCUMENTS`` of them at
most, drawn by a hash of their id and text; that bounds what passes through the driver.

A document without words, or with a null text, can't be judged: its score is null and
it is kept. Repeated rows get equal scores, and so do equal texts whose ids are missing or
differ. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.llm.common import table

TRAINING_DOCUMENTS = 6000
BUCKETS = 1 << 15
#: Features besides words: how many repeat the word before, and how many occurred before at all.
REPEAT, SAME = BUCKETS, BUCKETS + 1
WEIGHTS = BUCKETS + 3  # the last one is the bias
#: Words whose weights a task remembers.
KNOWN_WORDS = 300_000

POOR, FINE, NOTHING = 0, 1, 2

#: Labellers: name, share of words at or below which a document is fine, and from which on it is poor.
LABELLERS = (
    ("symbols", 0.10, 0.30),  # words with signs in or after them that prose doesn't have
    ("doubled marks", 0.05, 0.30),  # words that end in the same mark twice or more
    ("capitals", 0.15, 0.50),  # words all in capitals
    ("separators", 0.05, 0.20),  # marks that stand alone
    ("repeats", 0.05, 0.25),  # words equal to the one before
    ("long words", 0.75, 0.93),  # words of more than three letters; prose needs short ones
    ("sameness", 0.70, 0.85),  # words that occurred before, within parts of about BLOCK_WORDS words
)
#: Most of the fine documents that a labeller may call poor. Without it, a fault that only one
#: labeller sees would be taken for a habit of fine documents.
FALSE_ALARMS = 0.002
#: Each labeller looks for one fault, so at least this share of poor documents may look fine to it.
OTHER_FAULTS = 0.8
#: Ordinary words that each document is taken to have besides its own, so that two or three words decide little.
USUAL_WORDS = 2
#: Sameness is measured in parts of equal length, since any long text repeats most of its words.
BLOCK_WORDS = 200

_PLAIN = re.compile(r"[\"'(\[«„“¿¡]*[^\W_]+(?:[-'’.,:/@][^\W_]+)*[\"')\]»“”]*[.,;:!?…]?[\"')\]»“”]*")
_DOUBLED = re.compile(r"([^\w\s])\1$")


def sameness(words: list[str]) -> int:
    """Words that occurred before in their part of the text."""
    parts = -(-len(words) // BLOCK_WORDS)
    ends = [len(words) * i // parts for i in range(parts + 1)]
    return len(words) - sum(len(set(words[start:end])) for start, end in zip(ends, ends[1:]))


def shares(words: list[str]) -> list[float]:
    """What each labeller measures, in their order."""
    n, seen = len(words) + USUAL_WORDS, {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1

    def share(test) -> float:
        return sum(k for w, k in seen.items() if test(w)) / n

    return [
        share(lambda w: not _PLAIN.fullmatch(w)),
        share(_DOUBLED.search),
        share(lambda w: len(w) > 2 and w.isupper()),
        share(lambda w: not any(map(str.isalnum, w))),
        sum(map(eq, words, words[1:])) / n,
        share(lambda w: len(w) > 3),
        sameness(words) / n,
    ]


def votes(text: str | None) -> int:
    """The labellers' votes as digits of a base-3 number, the first labeller's lowest."""
    words = (text or "").split()
    pattern = 0
    measured = shares(words) if words else None
    for i in reversed(range(len(LABELLERS))):
        _, fine, poor = LABELLERS[i]
        vote = NOTHING if not measured else POOR if measured[i] >= poor else FINE if measured[i] <= fine else NOTHING
        pattern = 3 * pattern + vote
    return pattern


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, n = np.unique([votes(t.as_py()) for t in batch["text"]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n, pa.int64())], ["pattern", "n"])


def label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each pattern is poor, and each labeller's votes by class (labeller, class, vote).

    Classes are named by their start: a document is first taken as poor if anyone says so.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    said = np.stack([digits == v for v in range(3)], axis=2).astype(float)  # pattern, labeller, vote
    poor = np.where((digits == POOR).any(axis=1), 0.9, 0.05)
    rates = np.full((len(LABELLERS), 2, 3), 1 / 3)
    for _ in range(steps):
        weight = np.stack([poor, 1 - poor]) * counts
        rates = np.einsum("cp,plv->lcv", weight, said) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        rates[:, 1, POOR] = np.minimum(rates[:, 1, POOR], FALSE_ALARMS)
        rates[:, 0, FINE] = np.maximum(rates[:, 0, FINE], OTHER_FAULTS)
        # a poor document is called poor once on average, or in a clean corpus the class would come to mean nothing
        called = rates[:, 0, POOR] / min(1.0, rates[:, 0, POOR].sum())
        rates[:, 0, POOR], rates[:, 0, FINE] = called, np.minimum(rates[:, 0, FINE], 1.001 - called)
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        # what a labeller leaves open says nothing about the class
        likely = np.log(share) + np.einsum("plv,lcv->pc", said[:, :, :NOTHING], np.log(rates[:, :, :NOTHING]))
        poor = 1 / (1 + np.exp(np.clip(likely[:, 1] - likely[:, 0], -50, 50)))
    return poor, rates


def shape(word: str) -> str:
    """Kinds of characters in a word, each run once: ``Half-way,`` is ``Aa-a,``."""
    kinds = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return "".join(kind for kind, _ in groupby(kinds))


def features(word: str) -> tuple[int, int]:
    return zlib.crc32(word.lower().encode()) % BUCKETS, zlib.crc32(b"shape " + shape(word).encode()) % BUCKETS


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        patterns, places, values = [], [], []
        for text in batch["text"]:
            words = (text.as_py() or "").split()
            if words:
                found = [f for w in words for f in features(w)] + [REPEAT] * sum(map(eq, words, words[1:])) + [SAME] * sameness(words)
                place, n = np.unique(found, return_counts=True)
                patterns.append(votes(text.as_py()))
                places.append(place.astype(np.int32).tobytes())
                values.append((n / len(words)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(patterns, pa.int32()), pa.array(places, pa.binary()), pa.array(values, pa.binary())],
            ["pattern", "places", "shares"],
        )


def fit_scorer(places: list[np.ndarray], values: list[np.ndarray], poor: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights of a logistic scorer, the bias last, fitted to soft labels."""
    row = np.repeat(np.arange(len(places)), [len(p) for p in places])
    place, value = np.concatenate(places), np.concatenate(values).astype(float)
    weights, first, second = (np.zeros(WEIGHTS) for _ in range(3))
    for step in range(1, steps + 1):
        score = np.bincount(row, value * weights[place], len(poor)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - poor) / len(poor)
        slope = np.bincount(place, value * error[row], WEIGHTS) + 1e-6 * weights
        slope[-1] = error.sum()
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


class _Weights(dict):
    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = float(sum(self.weights[f] for f in features(word)))
        return found


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    known = _Weights(weights)
    for batch in batches:
        out: list[float | None] = []
        for text in batch["text"]:
            if words := (text.as_py() or "").split():
                total = sum(map(known.__getitem__, words)) + weights[SAME] * sameness(words)
                total += weights[REPEAT] * sum(map(eq, words, words[1:]))
                out.append(float(1 / (1 + np.exp(-np.clip(total / len(words) + weights[-1], -50, 50)))))
            else:
                out.append(None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.float64())], [*batch.schema.names[:-1], "poor"])


def fit_quality(docs: DataFrame) -> np.ndarray:
    """Weights of the scorer, from the labellers' votes on ``docs``."""
    docs = docs.select("doc_id", "text")
    seen = docs.select("text").mapInArrow(_vote, "pattern int, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    if not seen:
        return np.zeros(WEIGHTS)
    patterns, counts = np.array([r["pattern"] for r in seen]), np.array([r["n"] for r in seen], float)
    poor, _ = label_model(patterns, counts)
    aim = TRAINING_DOCUMENTS - 5 * TRAINING_DOCUMENTS**0.5  # so that the limit only meets rows with equal hashes
    share = min(1.0, aim / counts.sum())
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < int(share * (1 << 40)))
    examples = drawn.select("text").mapInArrow(_examples, "pattern int, places binary, shares binary").limit(TRAINING_DOCUMENTS).collect()
    if not examples:
        return np.zeros(WEIGHTS)
    known = dict(zip(patterns.tolist(), poor, strict=True))
    return fit_scorer(
        [np.frombuffer(r["places"], np.int32) for r in examples],
        [np.frombuffer(r["shares"], np.float32) for r in examples],
        np.array([known[r["pattern"]] for r in examples]),
    )


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, poor (probability that the document is poor) and kept."""
    scored = docs.select("doc_id", "text").mapInArrow(partial(_score, weights=weights), "doc_id long, poor double")
    return scored.withColumn("kept", F.coalesce(F.col("poor") < 0.5, F.lit(True)))


def _keep(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (scored,) = _score([batch.select(["doc_id", "text"])], weights)
        yield batch.filter(pc.fill_null(pc.less(scored["poor"], 0.5), True))


def good_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs``, all columns, without the documents that the scorer takes for poor."""
    return docs.mapInArrow(partial(_keep, weights=weights), docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is junk (symbol noise, shouting, menus, loops), and whether to train on it."""
    docs = table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs))
