"""Spanning forest inside square blocks, each small enough for one task.

Blocks are squares that are cut again wherever points are dense. Inside a block the
lightest links that join all its points are found directly. Such a link belongs to the
spanning tree of all points if one of the two parts it joins has no point nearer to the
block's edge than the link is long: whatever lies beyond is farther away.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.sources.store import Store

#: Points of a block at most. A task's work grows with the square of it, its memory does not.
BLOCK_POINTS = 10_000
#: A crowded block is cut into this many columns and rows.
CUTS = 8

FOREST = "id long, comp long, u long, v long, w double"


def blocks(points: DataFrame, store: Store, most: int = BLOCK_POINTS) -> DataFrame:
    """``points`` (x, y, no two at one place) with the block each lies in, and ``room``, its distance to that block's edge.

    An edge beyond which there are no points is no edge; with a single block ``room`` is infinite.
    """
    ends = points.agg(*(f(c).alias(f"{n}{c}") for c in "xy" for n, f in (("low", F.min), ("high", F.max)))).first()
    side = max(ends["highx"] - ends["lowx"], ends["highy"] - ends["lowy"], 0.0) * (1 + 1e-9) or 1.0
    open_, done, step = points, None, 0
    while True:
        at = {c: F.floor((F.col(c) - ends[f"low{c}"]) / side) for c in "xy"}
        rooms = []
        for c in "xy":
            start = at[c] * side + ends[f"low{c}"]
            rooms += [
                F.when(start > ends[f"low{c}"], F.col(c) - start), F.when(start + side <= ends[f"high{c}"], start + side - F.col(c)),
            ]
        room = F.greatest(F.coalesce(F.least(*rooms), F.lit(float("inf"))), F.lit(0.0))
        placed = open_.withColumns({"_cx": at["x"], "_cy": at["y"], "room": room})
        sizes = placed.groupBy("_cx", "_cy").agg((F.count(F.lit(1)) > most).alias("_full"))
        placed = store.write(placed.join(sizes, ["_cx", "_cy"]), f"blocks-{step}")
        named = placed.where("not _full").select(*points.columns, F.struct(F.lit(step).alias("cut"), "_cx", "_cy").alias("block"), "room")
        done = named if done is None else done.unionByName(named)
        open_ = placed.where("_full").select(*points.columns)
        if open_.isEmpty():
            return done
        side, step = side / CUTS, step + 1


def lightest_links(x: np.ndarray, y: np.ndarray, core: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (from, to, length) that join all points, by growing a tree from the first one."""
    left, near = np.arange(1, len(x)), np.zeros(len(x) - 1, int)
    length = np.full(len(left), np.inf)
    links, at = [], 0
    while len(left):
        d = np.maximum(np.maximum(np.hypot(x[left] - x[at], y[left] - y[at]), core[left]), core[at])
        shorter = d < length
        length[shorter], near[shorter] = d[shorter], at
        best = int(np.argmin(length))
        at = int(left[best])
        links.append((int(near[best]), at, float(length[best])))
        last = len(left) - 1
        for values in (left, near, length):
            values[best] = values[last]
        left, near, length = left[:last], near[:last], length[:last]
    u, v, w = zip(*links, strict=True) if links else ((), (), ())
    return np.array(u, int), np.array(v, int), np.array(w, float)


def _forest(block: pd.DataFrame) -> pd.DataFrame:
    ids, room = block["id"].to_numpy(), block["room"].tolist()
    parent = list(range(len(ids)))
    kept_parent = list(range(len(ids)))

    def find(parents: list[int], node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    links = lightest_links(*(block[c].to_numpy() for c in ("x", "y", "core")))
    kept = []
    for i in np.argsort(links[2], kind="stable").tolist():
        u, v, w = (side[i].item() for side in links)
        a, b = find(parent, u), find(parent, v)
        if w <= max(room[a], room[b]):
            kept.append((ids[u], ids[v], w))
            kept_parent[find(kept_parent, u)] = find(kept_parent, v)
        parent[b], room[a] = a, min(room[a], room[b])
    roots = np.array([find(kept_parent, i) for i in range(len(ids))])
    least = pd.Series(ids).groupby(roots).transform("min")
    out = pd.DataFrame({"id": ids, "comp": least})
    edges = pd.DataFrame(kept, columns=["u", "v", "w"]).astype({"u": "Int64", "v": "Int64", "w": float})
    return pd.concat([out, edges], axis=1)


def block_forest(points: DataFrame, store: Store, most: int = BLOCK_POINTS) -> DataFrame:
    """Links of the spanning tree that single blocks can tell, and the part of it each point is in.

    ``points`` has id, x, y and core. Rows have id and comp (the smallest id in its part), and
    some of them a link (u, v, w) besides.
    """
    placed = blocks(points.select("id", "x", "y", "core"), store, most)
    return store.write(placed.groupBy("block").applyInPandas(_forest, FOREST), "block-forest")
