"""Katz backoff language model: discounted word-pair counts, stored in partitioned tables.

Counts of words and word pairs come from all training documents. Pairs seen up to five
times are discounted by Good-Turing estimates; what they give up goes to the words not
seen after that word, in proportion to their own probability. The backoff weight of
each word is computed from all pairs it starts, so the probabilities of what may follow
it add up to one.

Every word of the corpus has pairs and a probability of its own, and unseen words share
one probability. Words are numbered from the most frequent on, so a number tells how
frequent its word is, and takes few bytes. Pairs are told apart by a 64-bit hash of both.

Every task knows the most frequent words with their backoff weights. Their pairs are dealt
out one by one, as a single task couldn't hold all pairs of a very common word. All pairs
that start with another, rarer word are in one bucket, where its weight is computed.

Documents are read in slices. Each slice asks for the numbers of its rare words, then turns
into requests (which pair, how often, by which document), packed as numpy arrays and dealt
out by bucket. There they meet the counts, partial sums go back to the documents, and no
pair needs more than one entry for each document that has it.

Tokens are words between ASCII white space, with A-Z in lower case, and an end after the
last word. A null text counts as empty and has the end alone. Repeated rows are scored
and counted like others. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.llm.common import bounded_batches, table
from doorgap.llm.words import WordHashes
from doorgap.operators.order import numbered
from doorgap.sources.store import Store

#: Codes of text start and text end; words follow, the most frequent first, and last any unseen word.
START, END, FIRST_WORD = 0, 1, 2
#: Words at most that every task knows. Scores don't depend on it.
FREQUENT = 1 << 16
#: Counts above this are taken as they are.
DISCOUNTED = 5
#: Training tokens for which there is one bucket of the pair tables, and the fewest buckets.
BUCKET_TOKENS, LEAST_BUCKETS = 2_000_000, 96

#: Bytes of text whose requests go together.
SLICE_BYTES = 8_000_000

PACKED = "bucket int, kind int, batch long, a binary, b binary, c binary"


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _pack_codes(codes: np.ndarray) -> bytes:
    """Byte by byte, as the upper bytes of most codes are zero."""
    return _pack(codes.astype("<u8").view(np.uint8).reshape(-1, 8).T)


def _unpack_codes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(_unpack(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "kind", "batch", "a", "b", "c"]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        words, n = np.unique(np.concatenate([np.empty(0, np.uint64), *(hashes.of(t.as_py()) for t in batch["text"])]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


class Vocabulary:
    """The most frequent words in order, and how frequent the word of each code is."""

    def __init__(self, frequent: np.ndarray, by_times: list[tuple[int, int]], ends: int) -> None:
        """``by_times``: how many words were seen how often, as (times, words) from the highest count down."""
        times, words = np.array(by_times, np.int64).reshape(-1, 2).T
        self.order = np.argsort(frequent)
        self.words, self.shared = frequent[self.order], FIRST_WORD + len(frequent)
        self.tokens, self.unseen, self.seen_end = int((times * words).sum()) + ends, FIRST_WORD + int(words.sum()), ends > 0
        total = self.tokens + 0.5 * (words.sum() + self.seen_end + 1)  # and one unseen word
        self.starts = np.r_[START, END, FIRST_WORD, FIRST_WORD + np.cumsum(words)].astype(np.uint64)
        self.level = np.r_[0, (np.r_[ends, times, 0] + 0.5) / total]

    def single(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each code on its own."""
        return self.level[np.searchsorted(self.starts, codes, "right") - 1]

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Codes of frequent words, and 0 for others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.order[at] + FIRST_WORD, 0)


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % buckets


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash of both codes."""
    x = (first + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = ((x ^ (x >> np.uint64(31))) + second) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _by_bucket(bucket: np.ndarray) -> list[np.ndarray]:
    """Places of each bucket's values, in order."""
    order = np.argsort(bucket, kind="stable")
    return [p for p in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(p)]


def _grouped(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and distinct (key, document) in order of key with their number."""
    _, at, place = np.unique(keys, return_index=True, return_inverse=True)
    both, n = np.unique(place << 32 | docs, return_counts=True)
    return at, both >> 32, both & 0xFFFFFFFF, n


#: Kinds of packed rows, in the order in which a task needs those of one bucket or batch.
WORD_CODES, WORD_REQUESTS = range(2)
PAIR_COUNTS, PAIR_REQUESTS = range(2)
DOCUMENTS, CODES, SUMS = range(3)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[bool], list[bytes]]]:
    ids, held_out, texts, size = [], [], [], 0
    for batch in batches:
        for doc_id, held, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"], strict=True):
            ids.append(doc_id)
            held_out.append(held)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield ids, held_out, texts
                ids, held_out, texts, size = [], [], [], 0
    if ids:
        yield ids, held_out, texts


def _read(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, buckets: int) -> Iterator[pa.RecordBatch]:
    """Slices of documents as codes, and the rare words whose codes they lack.

    Until those are known, the slice's rare words are numbered from the last frequent word on.
    """
    hashes = WordHashes()
    for number, (ids, held, texts) in enumerate(_slices(batches)):
        at = TaskContext.get().partitionId() << 32 | number
        found = [hashes.of(t) for t in texts]
        lengths = np.array([len(t) + 1 for t in found], np.int64)
        words = np.concatenate(found)
        inside = np.ones(lengths.sum(), bool)
        inside[np.cumsum(lengths) - 1] = False
        own = vocabulary.codes(words)
        rare, place = np.unique(words[own == 0], return_inverse=True)
        own[own == 0] = place + vocabulary.shared
        codes = np.full(len(inside), END, np.uint64)
        codes[inside] = own
        about = np.array([[i or 0 for i in ids], [i is not None for i in ids], held, lengths], np.int64)
        bucket = _buckets(rare, buckets)
        yield _packed(
            [(-1, DOCUMENTS, at, _pack_codes(codes), _pack(about), None)]
            + [(int(bucket[p[0]]), WORD_REQUESTS, at, _pack(rare[p]), _pack(p), None) for p in _by_bucket(bucket)]
        )


def _find_codes(batches: Iterator[pa.RecordBatch], unseen: int) -> Iterator[pa.RecordBatch]:
    """Codes of the rare words that slices ask for; those of one bucket come first."""
    bucket, parts, known = None, [], None
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            if r["bucket"] != bucket:
                bucket, parts, known = r["bucket"], [], None
            if r["kind"] == WORD_CODES:
                parts.append((_unpack(r["a"], np.uint64), _unpack(r["b"], np.int64)))
                continue
            if known is None:
                words, codes = (np.concatenate(x) for x in zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *parts, strict=True))
                order = np.argsort(words)
                known = words[order], codes[order]
            codes = _values_of(_unpack(r["a"], np.uint64), *known, unseen).astype(np.uint64)
            rows.append((-1, CODES, r["batch"], _pack_codes(codes), r["b"], None))
        yield _packed(rows)


def _request(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, buckets: int) -> Iterator[pa.RecordBatch]:
    """Requests of each slice for its pairs (which, by which document, how often), and the slice itself without its words.

    A document's number there is doubled, and odd if the document trains.
    """
    at, codes, about, found = None, None, None, []

    def done() -> pa.RecordBatch:
        own, shared = codes.copy(), vocabulary.shared
        rare = own >= shared
        if found:
            full = np.empty(sum(len(p) for _, p in found), np.uint64)
            for c, p in found:
                full[p] = c
            own[rare] = full[(own[rare] - np.uint64(shared)).astype(np.int64)]
        lengths = about[3]
        doc = np.repeat(np.arange(len(lengths)), lengths)
        before = np.roll(own, 1)
        before[np.cumsum(lengths) - lengths] = START
        at_pair, place, docs, n = _grouped(_pair_keys(before, own), doc << 1 | (about[2] == 0)[doc])
        first, second = before[at_pair], own[at_pair]
        bucket = _buckets(np.where(first < shared, _pair_keys(first, second), first), buckets)[place]
        rows = []
        for p in _by_bucket(bucket):
            pairs, runs = np.unique(place[p], return_counts=True)
            both = _pack_codes(np.concatenate([first[pairs], second[pairs]]))
            rows.append((int(bucket[p[0]]), PAIR_REQUESTS, at, both, _pack(np.stack([docs[p], n[p]]).astype("<u4")), _pack(runs.astype("<u4"))))
        base = np.bincount(doc, np.log10(vocabulary.single(own)), len(lengths))
        seen = np.bincount(doc[(own < vocabulary.unseen) & ((own != END) | vocabulary.seen_end)], minlength=len(lengths))
        return _packed([*rows, (-1, DOCUMENTS, at, _pack(np.stack([base, seen])), _pack(about), None)])

    for batch in batches:
        for r in batch.to_pylist():
            if r["kind"] == DOCUMENTS:
                if at is not None:
                    yield done()
                at, codes, about, found = r["batch"], _unpack_codes(r["a"]), _unpack(r["b"], np.int64).reshape(4, -1), []
            else:
                found.append((_unpack_codes(r["a"]), _unpack(r["b"], np.int64)))
    if at is not None:
        yield done()


def _training_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs in one batch's training documents."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            (first, second), (marked, n) = _unpack_codes(r["a"]).reshape(2, -1), _unpack(r["b"], np.uint32).reshape(2, -1)
            place = np.repeat(np.arange(len(first)), _unpack(r["c"], np.uint32))
            n = np.bincount(place, n * (marked & 1), len(first)).astype(np.int64)
            rows.append((r["bucket"], PAIR_COUNTS, 0, _pack_codes(np.concatenate([first[n > 0], second[n > 0]])), _pack(n[n > 0]), None))
        yield _packed(rows)


def _pairs_of(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First codes, second codes and counts."""
    return *_unpack_codes(row["a"]).reshape(2, -1), _unpack(row["b"], np.int64)


def _merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket from its parts, which come together; pairs are in order of their keys."""
    bucket, held, size = None, [], 0

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, second, n = (np.concatenate(x) for x in zip(*held, strict=True))
        _, at, place = np.unique(_pair_keys(first, second), return_index=True, return_inverse=True)
        return first[at], second[at], np.bincount(place, n, len(at)).astype(np.int64)

    def row() -> pa.RecordBatch:
        first, second, n = merged()
        return _packed([(bucket, PAIR_COUNTS, 0, _pack_codes(np.concatenate([first, second])), _pack(n), None)])

    for batch in batches:
        for r in batch.to_pylist():
            if r["bucket"] != bucket:
                if held:
                    yield row()
                bucket, held, size = r["bucket"], [], 0
            held.append(_pairs_of(r))
            size += len(held[-1][0])
            if size > 4_000_000 and len(held) > 8:
                held = [merged()]
                size = len(held[0][0])
    if held:
        yield row()


def _by_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            found = np.bincount(np.minimum(_unpack(r["b"], np.int64), DISCOUNTED + 2), minlength=DISCOUNTED + 3)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["times", "n"])


def discounts(pairs_seen: dict[int, int]) -> np.ndarray:
    """Share that a count of 0 to 5 keeps, and last that of any higher one, from how many pairs were seen once, twice, ..."""
    n = [pairs_seen.get(r, 0) for r in range(DISCOUNTED + 2)]
    keep = np.ones(DISCOUNTED + 2)
    beyond = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond < 1 else 0
        keep[r] = turing if 0 < turing < 1 else (r - 0.5) / r  # too few pairs for an estimate
    return keep


def _sums_by_first(
    first: np.ndarray, second: np.ndarray, n: np.ndarray, keep: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Of each first word: its pairs' counts, what they keep of them, and the single probabilities of the words seen."""
    firsts, place = np.unique(first, return_inverse=True)
    sums = (n, n * keep[np.minimum(n, DISCOUNTED + 1)], vocabulary.single(second))
    return firsts, [np.bincount(place, x, len(firsts)) for x in sums]


def _contexts(batches: Iterator[pa.RecordBatch], keep: np.ndarray, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """One bucket's sums for frequent first words."""
    for batch in batches:
        for r in batch.to_pylist():
            first, second, n = _pairs_of(r)
            own = first < vocabulary.shared
            firsts, sums = _sums_by_first(first[own], second[own], n[own], keep, vocabulary)
            yield pa.RecordBatch.from_arrays(
                [pa.array(firsts.view(np.int64)), *(pa.array(x.astype(float)) for x in sums)], ["first", "total", "kept", "seen"]
            )


def normalised(total: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divisor of each first word's counts, and its backoff weight; both make its probabilities add up to one."""
    divisor = np.where(kept >= total * (1 - 1e-12), total + 1, total)  # nothing was given up: unseen words get one count
    closed = 1 - seen < 1e-12  # every word was seen after it
    divisor = np.where(closed, kept, divisor)
    with np.errstate(divide="ignore", invalid="ignore"):
        weight = np.where(closed, 0, (1 - kept / divisor) / (1 - seen))
    return np.where(total > 0, divisor, 1), np.where(total > 0, weight, 1)


class Model:
    """What every task needs besides its buckets; bounded by the number of frequent words."""

    def __init__(self, keep: np.ndarray, divisor: np.ndarray, weight: np.ndarray, vocabulary: Vocabulary) -> None:
        self.keep, self.divisor, self.weight = keep, divisor, weight
        self.vocabulary = vocabulary


def _values_of(keys: np.ndarray, known: np.ndarray, values: np.ndarray, other: float = 0) -> np.ndarray:
    """Value of each key by the sorted keys ``known``."""
    if not len(known):
        return np.full(len(keys), other, values.dtype)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], other)


class Bucket:
    """Pairs of one bucket, and the weights of the rare words that start some of them."""

    def __init__(self, model: Model, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> None:
        self.model, self.keys, self.n = model, _pair_keys(first, second), n
        own = first >= model.vocabulary.shared
        self.firsts, sums = _sums_by_first(first[own], second[own], n[own], model.keep, model.vocabulary)
        self.divisor, self.weight = normalised(*sums)

    def probability(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Of ``second`` after ``first``; pairs without a count back off."""
        model, n = self.model, _values_of(_pair_keys(first, second), self.keys, self.n)
        rare = first >= model.vocabulary.shared
        frequent = np.where(rare, 0, first).astype(np.int64)
        divisor = np.where(rare, _values_of(first, self.firsts, self.divisor, 1), model.divisor[frequent])
        weight = np.where(rare, _values_of(first, self.firsts, self.weight, 1), model.weight[frequent])
        seen = n * model.keep[np.minimum(n, DISCOUNTED + 1)] / divisor
        return np.where(n > 0, seen, weight * model.vocabulary.single(second))


def _answer(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Partial sums of a batch's documents from one bucket, whose counts come before its requests."""
    bucket, pairs = None, None
    none = (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            if r["bucket"] != bucket:
                bucket, pairs = r["bucket"], Bucket(model, *(_pairs_of(r) if r["kind"] == PAIR_COUNTS else none))
            if r["kind"] == PAIR_REQUESTS:
                (first, second), (docs, n) = _unpack_codes(r["a"]).reshape(2, -1), _unpack(r["b"], np.uint32).reshape(2, -1)
                score = np.repeat(np.log10(pairs.probability(first, second)), _unpack(r["c"], np.uint32))
                own, place = np.unique(docs >> 1, return_inverse=True)
                rows.append((bucket, SUMS, r["batch"], _pack(own.astype("<u4")), _pack(np.bincount(place, n * score, len(own))), None))
        yield _packed(rows)


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over all buckets, a row per document; rows of one slice come together, the slice itself first."""
    at, sums, about = None, None, None

    def done() -> pa.RecordBatch:
        ids, known, held, lengths = about
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array(ids, mask=known == 0), "held_out": pa.array(held == 1), "n_tokens": pa.array(lengths),
                "n_known": pa.array(sums[2].round().astype(np.int64)), "base_score": pa.array(sums[1]), "score": pa.array(sums[0]),
            }
        )

    for batch in batches:
        for r in batch.to_pylist():
            if r["kind"] == DOCUMENTS:
                if at is not None:
                    yield done()
                at, about = r["batch"], _unpack(r["b"], np.int64).reshape(4, -1)
                own = _unpack(r["a"], np.float64).reshape(2, -1)
                sums = np.stack([np.zeros(own.shape[1]), *own])
            else:
                sums[0, _unpack(r["a"], np.uint32)] += _unpack(r["b"], np.float64)
    if at is not None:
        yield done()


def _pack_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, codes = batch["word"].to_numpy().view(np.uint64), batch["code"].to_numpy()
        bucket = _buckets(words, buckets)
        yield _packed([(int(bucket[p[0]]), WORD_CODES, 0, _pack(words[p]), _pack(codes[p]), None) for p in _by_bucket(bucket)])


def _together(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """Packed rows with those of one ``key`` in one task, in order of kind."""
    return df.repartition(tasks, key).sortWithinPartitions(key, "kind")


def score_documents(docs: DataFrame, held_out: Column, store: Store, most_frequent: int = FREQUENT) -> DataFrame:
    """Learn from the rows that aren't ``held_out`` and score all of them.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 by single-word counts) and score (log10 by the model). Without
    training documents nothing is known and both scores are no guide. ``most_frequent``
    bounds the words that every task holds in memory; it doesn't change the scores.
    """
    with bounded_batches(docs.sparkSession):
        return _score_documents(docs, held_out, store, most_frequent)


def _score_documents(docs: DataFrame, held_out: Column, store: Store, most_frequent: int) -> DataFrame:
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out").select("text")
    counts = store.write(
        training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg((-F.sum("n")).alias("rarity")), "words"
    )
    by_times = sorted(((-r["rarity"], r["count"]) for r in counts.groupBy("rarity").count().collect()), reverse=True)
    words = numbered(counts, ["rarity", "word"], store, "numbered-words").select("word", (F.col("row_index") + FIRST_WORD).alias("code"))
    shared = F.col("code") < FIRST_WORD + most_frequent
    frequent = [r["word"] for r in sorted(words.where(shared).collect(), key=lambda r: r["code"])]
    vocabulary = Vocabulary(np.array(frequent, np.int64).view(np.uint64), by_times, training.count())

    buckets = max(LEAST_BUCKETS, vocabulary.tokens // BUCKET_TOKENS)
    read = store.write(docs.mapInArrow(partial(_read, vocabulary=vocabulary, buckets=buckets), PACKED), "slices")
    rare = words.where(~shared).mapInArrow(partial(_pack_words, buckets=buckets), PACKED)
    codes = _together(rare.union(read.where("bucket >= 0")), "bucket", buckets).mapInArrow(partial(_find_codes, unseen=vocabulary.unseen), PACKED)
    requests = store.write(
        _together(read.where("bucket < 0").union(codes), "batch", buckets)
        .mapInArrow(partial(_request, vocabulary=vocabulary, buckets=buckets), PACKED),
        "requests",
    )
    del read, codes, rare
    store.release("slices", "words", "numbered-words")
    counted = requests.where("bucket >= 0").mapInArrow(_training_pairs, PACKED)
    pairs = store.write(_together(counted, "bucket", buckets).mapInArrow(_merge_pairs, PACKED), "pairs")
    store.release()

    seen = pairs.mapInArrow(_by_count, "times long, n long").groupBy("times").agg(F.sum("n").alias("n")).collect()
    keep = discounts({r["times"]: r["n"] for r in seen})
    firsts = (
        pairs.mapInArrow(partial(_contexts, keep=keep, vocabulary=vocabulary), "first long, total double, kept double, seen double")
        .groupBy("first").agg(F.sum("total"), F.sum("kept"), F.sum("seen")).collect()
    )
    sums = np.zeros((3, vocabulary.shared))
    for first, *own in firsts:
        sums[:, first] = own
    model = Model(keep, *normalised(*sums), vocabulary)

    answers = _together(pairs.union(requests.where("bucket >= 0")), "bucket", buckets).mapInArrow(partial(_answer, model=model), PACKED)
    slices = requests.where("bucket < 0").union(answers)
    tasks = max(buckets // 4, 1)
    return (
        _together(slices, "batch", tasks)
        .mapInArrow(_collect, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
        .withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long"))
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the others; a fifth of them is held out to judge the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(table(spark, folder, "documents"), held_out, Store.fresh(spark, "backoff"))
