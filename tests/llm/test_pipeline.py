"""The corpus pipeline on odd rows and on an empty corpus."""

import random

import corpus_pipeline
import pytest
from doorgap.sources.store import Store


@pytest.fixture
def folder(spark):
    """A delivery with a benchmark of one item."""
    store = Store.fresh(spark, "test-corpus")
    item = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(store.path("benchmark.parquet"))
    return store.root


def through(spark, docs, folder):
    """Each stage's rows, in order."""
    store, out = Store.fresh(spark, "test-stages"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = store.write(stage(spark, docs, folder), f"stage-{number}")
        out.append(docs)
    return out


def test_odd_rows(spark, odd_docs, folder):
    rng = random.Random(8)

    def prose(n=80):
        """Made-up words of the lengths that prose has."""
        return " ".join("".join(rng.choices("aeilnorst", k=rng.choice((2, 3, 3, 5, 6, 8)))) for _ in range(n))

    own, other, third = prose(), prose(), prose()
    leaked = f"{prose()} " + " ".join(f"item{i}" for i in range(12))
    rows = [(3, own), (20, leaked), (21, other), (21, other), (22, third), *((100 + i, prose()) for i in range(40))]
    more = spark.createDataFrame(rows, "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    *kept, tokens = through(spark, docs, folder)
    assert all(k.columns == docs.columns for k in kept)
    good, cut, single, clean = ([(r["doc_id"], r["text"]) for r in k.collect()] for k in kept)
    assert len(cut) == len(good)
    # a text that shares its id with a copy of another document stays, and repeated rows become one
    assert (3, own) in clean and (20, leaked) in single and (20, leaked) not in clean
    assert sum(i == 21 and bool(t) for i, t in clean) == 1
    assert {own, other, third} <= {t for _, t in clean}
    assert tokens.count() == len(clean) and tokens.columns == ["doc_id", "token_ids"]


def test_empty_corpus(spark, no_docs, folder):
    assert [k.count() for k in through(spark, no_docs, folder)] == [0] * 5
