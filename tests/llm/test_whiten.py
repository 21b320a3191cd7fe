"""Whitening against numpy's dense eigenvalues."""

import numpy as np
import pytest
from doorgap.llm import whiten
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int, component int, n long"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 1, 2) for i, v in vectors], SCHEMA).select(
        "vec_id", whiten.whole_numbers(F.col("embedding")).alias("vector"), "component", "n"
    )


@pytest.mark.parametrize("kind", ["spread", "equal values", "decoupled", "flat"])
def test_eigenvectors(kind):
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    values = {
        "spread": np.geomspace(1e6, 1e-3, 40), "equal values": np.repeat([9.0, 4.0, 4.0 - 1e-12, 1.0], 10),
        "decoupled": np.arange(40.0, 0, -1), "flat": np.r_[np.full(3, 7.0), np.zeros(37)],
    }[kind]
    matrix = np.diag(values) if kind == "decoupled" else turn @ np.diag(values) @ turn.T
    found, vectors = whiten.principal_components((matrix + matrix.T) / 2, 32)
    want = np.linalg.eigvalsh(matrix)[::-1][: len(found)]
    assert len(found) == (3 if kind == "flat" else 32)
    assert np.allclose(found, want, rtol=0, atol=1e-13 * values[0])
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-11


def test_whitened_vectors(spark, store):
    rng = np.random.default_rng(4)
    data = (rng.standard_normal((300, 8)) * np.geomspace(10, 0.5, 8)).astype(np.float32)
    data[7] = data[6]
    vectors = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [float("-inf")] * 8), (904, [])]
    rows = whiten.whiten(frame(spark, vectors + odd + [vectors[0]]), store, 5).collect()
    x = np.floor(np.vstack([data, data[:1]]).astype(float) * 64).astype(int) + 1_000_000
    n = len(x)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(rows) == n * 5 and {r["n"] for r in rows} == {n}
    assert max(r["identity_error"] for r in rows) < 1e-9
    for place in range(5):
        own = {r["vec_id"]: r for r in rows if r["component"] == place + 1}
        want = (x - x.mean(axis=0)) @ directions[:, -1 - place] / np.sqrt(values[-1 - place])
        got = np.array([own[i]["whitened"] for i in range(300)])
        assert min(np.abs(got - want[:300]).max(), np.abs(got + want[:300]).max()) < 1e-8
        assert own[5]["explained"] == pytest.approx(values[-1 - place] / values.sum(), rel=1e-9)
        assert all(own[i]["deviation"] == sum((n * v - s) ** 2 for v, s in zip(x[i].tolist(), x.sum(axis=0).tolist())) for i in own)


def test_few_long_and_mixed_vectors(spark, store):
    assert whiten.whiten(frame(spark, []), store).count() == 0
    assert whiten.whiten(frame(spark, [(1, [1.0, 2.0])]), store).count() == 0
    rows = whiten.whiten(frame(spark, [(1, [1e20, 2.0]), (2, [-1e20, 2.0]), (3, [1.0]), (4, [3.0]), (None, [5.0])]), store).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"]) for r in rows) == [(0, 1, 3), (1, 1, 2), (2, 1, 2), (3, 1, 3), (4, 1, 3)]
    assert {r["deviation"] for r in rows if r["n"] == 2} == {None}
