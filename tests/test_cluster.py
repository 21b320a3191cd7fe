"""Density clustering: spanning tree against Prim's algorithm, labels on
planted groups."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from doorgap.operators import cluster, hierarchy, spatial
from doorgap.sources.store import Store


def _brute(points, k):
    X = np.array([(x, y) for _, x, y in points])
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    core = np.sort(D, axis=1)[:, k - 1]
    W = np.maximum(np.maximum(core[:, None], core[None, :]), D)
    n = len(X)
    in_tree = np.zeros(n, bool)
    in_tree[0] = True
    best = W[0].copy()
    total = 0.0
    for _ in range(n - 1):
        best[in_tree] = np.inf
        j = int(np.argmin(best))
        total += best[j]
        in_tree[j] = True
        best = np.minimum(best, W[j])
    return core, total


def _groups(seed=5):
    rnd = random.Random(seed)
    pts = []
    for gx, gy in [(0.0, 0.0), (10.0, 0.0), (0.0, 10.0)]:
        for _ in range(15):
            pts.append((len(pts), gx + rnd.random() * 0.3, gy + rnd.random() * 0.3))
    for _ in range(9):
        pts.append((len(pts), rnd.random() * 30 - 10, rnd.random() * 30 + 15))
    pts.append((len(pts), 0.1, 0.1))
    pts.append((len(pts), 0.1, 0.1))
    return pts


def _spark_tree(spark, pts, k, block=10_000):
    df = spark.createDataFrame(pts, "id long, x double, y double")
    store = Store.fresh(spark, "test-mst")
    cores = spatial.kth_nearest_distance(df, "id", "x", "y", df, "x", "y", k=k)
    p = df.join(cores.withColumnRenamed("distance", "core"), "id")
    return p, cluster.mutual_reachability_mst(p, store, block=block), store


@pytest.mark.parametrize("block", [30, 10_000])
def test_tree_weight_equals_prim(spark, block):
    pts = _groups()
    p, edges, _ = _spark_tree(spark, pts, 5, block)
    core, total = _brute(pts, 5)
    got = dict((r.id, r.core) for r in p.collect())
    assert all(got[i] == pytest.approx(core[i]) for i, _, _ in pts)
    rows = edges.collect()
    assert len(rows) == len(pts) - 1
    assert sum(r.w for r in rows) == pytest.approx(total)


def test_borders_are_found_by_cells(spark):
    cells = spark.createDataFrame([(0, 0, 1, 1), (1, 1, 1, 1), (2, 2, 1, 2), (9, 9, 3, 3)], "cx long, cy long, lo long, hi long")
    mixed = {tuple(r) for r in cluster.mixed_neighbourhoods(cells).collect()}
    assert mixed == {(x, y) for x in (1, 2, 3) for y in (1, 2, 3)}


def test_labels_three_groups(spark):
    pts = _groups()[:45]
    p, edges, store = _spark_tree(spark, pts, 10)
    labels = dict((r.id, r.label) for r in hierarchy.tree_clusters(p, edges, store, 10).collect())
    groups = [set(labels[i] for i in range(g * 15, g * 15 + 15)) for g in range(3)]
    assert all(len(g) == 1 and -1 not in g for g in groups)
    # named for the smallest member id
    assert [next(iter(g)) for g in groups] == [0, 15, 30]


def test_lonely_points_are_noise_in_spark(spark):
    pts = _groups()[45:54]
    p, edges, store = _spark_tree(spark, pts, 3)
    labels = [r.label for r in hierarchy.tree_clusters(p, edges, store, 10).collect()]
    assert len(labels) == 9 and set(labels) == {-1}


def _lengths(points, k):
    """Length of the link between any two points: their distance, or the larger distance to a k-th neighbour."""
    xy = np.array(points, float)
    d = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(-1))
    core = np.sort(d, axis=1)[:, k - 1]
    return np.maximum(d, np.maximum(core[:, None], core[None]))


def _tree(lengths):
    """Edges of a spanning tree, by Prim's algorithm."""
    inside, best = [0], lengths[0].copy()
    near, edges = np.zeros(len(lengths), int), []
    best[0] = np.inf
    while len(inside) < len(lengths):
        j = int(np.argmin(best))
        edges.append((int(near[j]), j, float(best[j])))
        inside.append(j)
        shorter = lengths[j] < best
        shorter[inside] = False
        near[shorter], best[shorter] = j, lengths[j][shorter]
        best[inside] = np.inf
    return edges


def _plain_labels(lengths, least):
    """Clusters straight from their definition: take links away from the longest on and watch groups break."""
    steps = np.unique(lengths[~np.eye(len(lengths), dtype=bool)])[::-1]

    def parts(nodes, length):
        left, out = set(nodes), []
        while left:
            part, open_ = set(), [left.pop()]
            while open_:
                i = open_.pop()
                part.add(i)
                near = [j for j in left if lengths[i, j] < length]
                left.difference_update(near)
                open_ += near
            out.append(sorted(part))
        return out

    def follow(nodes, start):
        """Stability of the group that ``nodes`` start, and the best choice of clusters in it."""
        rest, gained, inside = nodes, 0.0, []
        for length in (d for d in steps if start is None or d < start):
            own = parts(rest, length)
            large = [p for p in own if len(p) >= least]
            stays = large[0] if len(large) == 1 else []
            gained += (len(rest) - len(stays)) / max(length, 1e-9)
            rest = stays
            if len(large) > 1:
                inside = [follow(p, length) for p in large]
            if not rest:
                break
        stability = gained - (len(nodes) / max(start, 1e-9) if start is not None else 0)
        best = sum(b for b, _ in inside)
        if start is not None and stability >= best * (1 - 1e-9):
            return stability, [nodes]
        return best, [c for _, chosen in inside for c in chosen]

    labels = [-1] * len(lengths)
    for chosen in follow(list(range(len(lengths))), None)[1]:
        for i in chosen:
            labels[i] = min(chosen)
    return labels


def _cases():
    rng = np.random.default_rng(11)
    nested = np.concatenate([rng.normal(c, s, (n, 2)) for c, s, n in [((0, 0), 1, 12), ((4, 0), 1, 11), ((60, 0), 3, 14), ((62, 3), 9, 6)]])
    close = np.concatenate([rng.normal(0, 1, (40, 2)), rng.normal(80, 1, (20, 2))])
    lattice = [(x, y) for x in range(7) for y in range(4)] + [(x + 20, y) for x in range(4) for y in range(4)] + [(40, 40)]
    apart = [(10 * g + i % 2, i // 2) for g in range(4) for i in range(8)]  # four groups of 8, none large enough alone
    same = [(0, 0)] * 12 + [(5, 0)] * 11 + [(5, 1)] * 3 + [(9, 9)] * 2
    return {"nested": nested, "close": close, "lattice": lattice, "apart": apart, "same": same}


def _one_piece(lengths, least):
    nodes = pd.DataFrame({"node": range(len(lengths)), "size": 1, "leave": 0.0, "best": 0.0})
    pieces = hierarchy._Pieces(nodes, least)
    u, v, w = (np.array(c) for c in zip(*_tree(lengths), strict=True))
    pieces.run(u, v, w)
    tops = pieces.solved("t").groupby("top")["node"].min()
    return [int(tops[t]) if t else -1 for t in pieces.solved("t")["top"]]


@pytest.mark.parametrize("name", list(_cases()))
def test_clusters_follow_their_definition(name):
    lengths = _lengths(_cases()[name], 10 if name != "apart" else 5)
    assert _one_piece(lengths, 10) == _plain_labels(lengths, 10)


def test_random_points_follow_the_definition():
    rng = np.random.default_rng(12)
    for _ in range(60):
        points = rng.integers(0, rng.integers(3, 40), (rng.integers(12, 50), 2))
        k, least = int(rng.integers(1, 6)), int(rng.integers(2, 7))
        lengths = _lengths(points, k)
        assert _one_piece(lengths, least) == _plain_labels(lengths, least)


@pytest.mark.parametrize(("name", "piece"), [("nested", 12), ("lattice", 6), ("same", 5)])
def test_labels_do_not_depend_on_piece_size(spark, name, piece):
    lengths = _lengths(_cases()[name], 10)
    points = spark.range(len(lengths))
    edges = spark.createDataFrame(_tree(lengths), "u long, v long, w double")
    rows = hierarchy.tree_clusters(points, edges, Store.fresh(spark, "test-pieces"), 10, piece).collect()
    assert [r.label for r in sorted(rows)] == _plain_labels(lengths, 10)
