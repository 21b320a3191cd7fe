"""The filter audit against a plain walk through every order."""

import re
from itertools import permutations

import numpy as np
from doorgap.llm import audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs, labels):
    """Every order applied to the documents one filter after another."""
    good = {r["doc_id"] for r in labels if r["quality"] == 1}
    toxic = {r["doc_id"] for r in labels if r["toxic"] == 1}
    rows = [(r["doc_id"], r["source"] or "", r["text"] or "") for r in docs]
    fails = []
    for doc_id, _, text in rows:
        words = WORD.findall(text)
        own = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words)}
        own["C"] = 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)
        own["D"] = bool(re.search(r"[#$%&*|]", text))
        own["E"] = any(t == text and i is not None and (doc_id is None or i < doc_id) for i, _, t in rows)
        fails.append({f for f, failed in own.items() if failed})
    out, shapley = {}, {}
    for part in {r[1] for r in rows}:
        inside = [i for i, r in enumerate(rows) if r[1] == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(inside)
            for step, f in enumerate(order, 1):
                failing = {i for i in inside if f in fails[i]}
                gone = left & failing
                left = left - gone
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(failing - gone), sum(fails[i] == {f} for i in inside),
                    sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone),
                ]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_equal_to_every_order_applied(spark, odd_docs, no_docs, store):
    labels = spark.createDataFrame(
        [(1, 1, 0), (2, 1, 1), (3, None, 1), (10, 0, 1), (12, 1, None), (12, 1, 0), (99, 1, 1)],
        "doc_id long, quality int, toxic int",
    )
    long = [(20 + i, " ".join(f"{'W' if i % 2 else 'w'}{j}" for j in range(250)) + "#" * (i > 2), "s") for i in range(5)]
    docs = odd_docs.unionByName(spark.createDataFrame(long, "doc_id long, text string, source string"), True)
    got = audit.filter_interactions(audit.document_failures(docs, store), labels).collect()
    want = plain(docs.collect(), labels.collect())
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
    assert len(got) == len(want)
    assert audit.filter_interactions(audit.document_failures(no_docs, store), labels).count() == 0


def test_walk_equals_direct_sums():
    rng = np.random.default_rng(2)
    masks, counts = np.arange(16), rng.integers(0, 9, (16, 3))
    states = audit.survivors(masks, counts, 4)
    for active in range(16):
        assert (states[active] == counts[(masks & active) == 0].sum(axis=0)).all()
