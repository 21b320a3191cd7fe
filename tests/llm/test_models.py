"""Language model and vector search."""

import math
from collections import Counter

import numpy as np
from doorgap.llm import backoff, topk
from pyspark.sql import functions as F


def test_probabilities_add_up():
    """Over all words and one unseen word, after frequent, rare and unseen first words."""
    rng = np.random.default_rng(3)
    vocabulary = backoff.Vocabulary(np.arange(8, dtype=np.uint64), [(40, 3), (25, 5), (7, 4), (1, 8)], 10)
    codes = np.arange(1, vocabulary.unseen + 1, dtype=np.uint64)
    assert vocabulary.unseen == 22 and math.isclose(vocabulary.single(codes).sum(), 1)
    pairs = {(f, s): int(rng.integers(1, 9)) for f in range(16) for s in range(1, 22) if f not in (1, 8) and (rng.random() < 0.4 or f in (5, 12))}
    pairs |= {(8, 1): 9, (17, 1): 9}  # only counts that keep everything
    keep = backoff.discounts({1: 60, 2: 22, 3: 12, 4: 8, 5: 6, 6: 4})
    sums = np.zeros((3, vocabulary.shared))
    for (f, s), n in pairs.items():
        if f < vocabulary.shared:
            sums[:, f] += n, n * keep[min(n, backoff.DISCOUNTED + 1)], vocabulary.single(np.uint64(s))
    model = backoff.Model(keep, *backoff.normalised(*sums), vocabulary)
    first, second = np.array(list(pairs), np.uint64).T
    order = np.argsort(backoff._pair_keys(first, second))
    bucket = backoff.Bucket(model, first[order], second[order], np.array(list(pairs.values()))[order])
    for f in range(vocabulary.unseen + 1):
        assert math.isclose(bucket.probability(np.full(len(codes), f, np.uint64), codes).sum(), 1, rel_tol=1e-9)


def plain_scores(tokens, held_out):
    """Backoff scores from plain dictionaries; ``tokens`` end with None."""
    pairs, single = Counter(), Counter()
    for i, t in tokens.items():
        if i not in held_out:
            single.update(t)
            pairs.update(zip(["start", *t], t, strict=False))
    keep = backoff.discounts(Counter(pairs.values()))
    total = sum(single.values()) + 0.5 * (len(single) + 1)
    after = {}
    for (f, s), n in pairs.items():
        after.setdefault(f, []).append((n, n * keep[min(n, backoff.DISCOUNTED + 1)], (single[s] + 0.5) / total))
    after = {f: [float(x) for x in backoff.normalised(*np.array(x).sum(0))] for f, x in after.items()}

    def score(f, s):
        n, (divisor, weight) = pairs[f, s], after.get(f, (1, 1))
        return math.log10(n * keep[min(n, backoff.DISCOUNTED + 1)] / divisor if n else weight * (single[s] + 0.5) / total)

    return {i: sum(score(f, s) for f, s in zip(["start", *t], t, strict=False)) for i, t in tokens.items()}


def test_rare_words_have_pairs_of_their_own(spark, store):
    rng = np.random.default_rng(11)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.4, 60) if x < 2000) for _ in range(60)]
    tokens = {i: [*t.split(), None] for i, t in enumerate(texts)}
    want = plain_scores(tokens, {i for i in tokens if i % 5 == 0})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frequent in (0, 12):
        found = {r["doc_id"]: r["score"] for r in backoff.score_documents(docs, F.col("doc_id") % 5 == 0, store, frequent).collect()}
        assert found.keys() == want.keys() and all(math.isclose(found[i], want[i], rel_tol=1e-9) for i in want)


def test_scores(spark, odd_docs, no_docs, store, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = backoff.score_documents(docs, F.col("doc_id") % 5 == 0, store).collect()
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    assert len(rows) == len(tokens)
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    odd = backoff.score_documents(odd_docs, F.col("doc_id") == 7, store).collect()
    assert len(odd) == odd_docs.count() and all(math.isfinite(r["score"]) for r in odd)
    assert backoff.score_documents(no_docs, F.lit(False), store).count() == 0


def test_top_k(spark, store):
    rng = np.random.default_rng(7)
    vectors = [rng.normal(size=6).round(2).tolist() for _ in range(120)] + [[0.5] * 6] * 60  # ties
    rows = [(i, v) for i, v in enumerate(vectors)] + [(500, None), (501, [1.0, None]), (502, [math.nan] * 6), (None, [1.0] * 6), (550, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    scores = whole @ whole.T
    want = {}
    for q in range(0, 180, 50):
        best = sorted((-scores[q, c], c) for c in range(180) if c != q)[:5]
        want |= {(q, r + 1): (c, -s) for r, (s, c) in enumerate(best)}
    vectors = df.select("vec_id", topk.whole_numbers(F.col("embedding")).alias("vector"))
    found = topk.top_k(vectors, F.col("vec_id") % 50 == 0, 5, store).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == want
    assert topk.top_k(vectors.limit(0), F.col("vec_id") % 50 == 0, 5, store).count() == 0


def test_top_k_of_very_large_components(spark, store):
    rows = [(0, [1e20, 1.0]), (1, [1e20, 0.0]), (2, [-1e20, 0.0]), (3, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = df.select("vec_id", topk.whole_numbers(F.col("embedding")).alias("vector"))
    found = topk.top_k(vectors, F.col("vec_id") == 0, 5, store).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 3, 2]
