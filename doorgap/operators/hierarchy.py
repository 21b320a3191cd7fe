"""Clusters of a spanning tree: the HDBSCAN hierarchy, built from the shortest links up in bounded pieces.

Points joined by links up to some length form a component, whatever longer links do. So
components are solved apart, in tasks of bounded size, and each then counts as a single
node that carries a summary: how many points it has and, once it is large enough to be a
group, at which lengths its points left it and how stable the groups inside it are. The
tree of summaries goes through the same step with longer links, until one piece holds
what is left. A component too large for a task waits for a smaller length; links of one
length that join more nodes than a task may hold are merged by plain aggregation, since
equal links break together and need no order.

Groups, seen from the longest link down: when a group breaks, parts below the least size
leave it. If one larger part is left, the group goes on there; if there are several, all
points leave and each such part starts a group. A group's stability sums 1/length over
its points, at leaving less at its start. The chosen clusters are the groups without
overlap that have the greatest total stability, the larger one if equal; never all points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.operators.components import components
from doorgap.sources.store import Store

#: Nodes of a piece, about; a task takes several times this many bytes times a hundred.
PIECE_NODES = 200_000
#: Shorter links count as this long, so that coincident points have a finite density.
SHORTEST = 1e-9
#: Stabilities closer than this share are equal: they are sums whose last bits depend on their order.
EQUAL = 1e-9

NODE = "node long, size long, leave double, best double"
SOLVED = "node long, root long, top string, size long, leave double, best double"


class _Pieces:
    """Merges the nodes of some components link by link and remembers who joined whom."""

    def __init__(self, nodes: pd.DataFrame, least: int) -> None:
        self.ids, self.least = nodes["node"].to_numpy(), least
        self.size, self.leave, self.best = (nodes[c].tolist() for c in ("size", "leave", "best"))
        self.parent = list(range(len(nodes)))
        self.holder = list(range(len(nodes)))  # where a component's members are: a node, or a group made here
        self.joined: list[tuple[int, int]] = []
        self.chosen: set[int] = set()
        self.holders = len(nodes)

    def find(self, node: int) -> int:
        parent = self.parent
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    def merge(self, parts: list[int], length: float) -> None:
        """Join components by links of equal length; the first (of the smallest id) stands for all."""
        density, size, first = 1 / max(length, SHORTEST), self.size, min(parts)
        total, large = sum(size[p] for p in parts), [p for p in parts if size[p] >= self.least]
        if len(large) == 1:
            (one,) = large
            holder, best, leave = self.holder[one], self.best[one], self.leave[one] + (total - size[one]) * density
        else:
            holder, best, leave = self.holders, 0.0, total * density if total >= self.least else 0.0
            self.holders += 1
            for p in large:
                stability = self.leave[p] - size[p] * density
                if stability >= self.best[p] * (1 - EQUAL):
                    self.chosen.add(self.holder[p])
                    best += stability
                else:
                    best += self.best[p]
        for p in parts:
            if self.holder[p] != holder:
                self.joined.append((self.holder[p], holder))
            self.parent[p] = first
        self.holder[first], size[first], self.leave[first], self.best[first] = holder, total, leave, best

    def run(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> None:
        order = np.argsort(w, kind="stable")
        u, v = (np.searchsorted(self.ids, x[order]).tolist() for x in (u, v))
        w = w[order]
        starts = np.flatnonzero(np.r_[True, w[1:] != w[:-1]]).tolist() if len(w) else []
        for start, end in zip(starts, [*starts[1:], len(w)]):
            if end == start + 1:
                self.merge([self.find(u[start]), self.find(v[start])], w[start])
                continue
            ends = [(self.find(a), self.find(b)) for a, b in zip(u[start:end], v[start:end])]
            for parts in _connected(ends):
                self.merge(parts, w[start])

    def solved(self, name: str) -> pd.DataFrame:
        """Each node with what now stands for it, and the outermost chosen group around it so far."""
        top: dict[int, int] = {}
        for holder, around in reversed(self.joined):  # what a holder joined was itself joined later
            if around in top:
                top[holder] = top[around]
            elif holder in self.chosen:
                top[holder] = holder
        roots = [self.find(i) for i in range(len(self.ids))]
        ids = self.ids.tolist()
        return pd.DataFrame({
            "node": self.ids, "root": self.ids[roots],
            "top": [f"{name}-{ids[r]}-{top[i]}" if i in top else None for i, r in enumerate(roots)],
            "size": self.size, "leave": self.leave, "best": self.best,
        })


def _connected(links: list[tuple[int, int]]) -> list[list[int]]:
    """Nodes that links lead to from each other."""
    near: dict[int, list[int]] = {}
    for a, b in links:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    groups = []
    while near:
        node, others = near.popitem()
        group, open_ = {node}, others
        while open_:
            if (other := open_.pop()) not in group:
                group.add(other)
                open_ += near.pop(other)
        groups.append(list(group))
    return groups


def _solve(rows: pd.DataFrame, name: str, least: int) -> pd.DataFrame:
    links = rows["other"].notna()
    pieces = _Pieces(rows[~links].sort_values("node"), least)
    pieces.run(*(rows.loc[links, c].to_numpy(t) for c, t in (("node", np.int64), ("other", np.int64), ("w", float))))
    return pieces.solved(name)


def _solve_apart(nodes: DataFrame, links: DataFrame, placed: DataFrame, tasks: int, name: str, least: int) -> DataFrame:
    """Solve components in ``tasks`` tasks. ``placed`` has the component of each node that takes part."""
    task = placed.select("node", F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("task"))
    rows = nodes.join(task, "node").select(
        "task", "node", F.lit(None).cast("long").alias("other"), F.lit(None).cast("double").alias("w"), "size", "leave", "best"
    ).unionByName(
        links.join(task, links.u == task.node).select("task", "node", F.col("v").alias("other"), "w"), allowMissingColumns=True
    )
    return rows.groupBy("task").applyInPandas(lambda part: _solve(part, name, least), SOLVED)


def _solve_equal(nodes: DataFrame, placed: DataFrame, length: float, name: str, least: int) -> DataFrame:
    """The same for components joined by links of one length, of any number."""
    density, large = 1 / max(length, SHORTEST), F.col("size") >= least
    stability = F.col("leave") - F.col("size") * density
    parts = nodes.join(placed, "node").withColumn("chosen", large & (stability >= F.col("best") * (1 - EQUAL)))
    whole = parts.groupBy("component").agg(
        F.sum("size").alias("total"), F.count_if(large).alias("large"),
        *(F.sum(F.when(large, F.col(c))).alias(f"large_{c}") for c in ("size", "leave", "best")),
        F.sum(F.when(F.col("chosen"), stability).when(large, F.col("best")).otherwise(0.0)).alias("inside"),
    )
    one, group = F.col("large") == 1, F.col("total") >= least
    return parts.join(whole, "component").select(
        "node", F.col("component").alias("root"),
        F.when((F.col("large") > 1) & F.col("chosen"), F.concat_ws("-", F.lit(name), "component", "node")).alias("top"),
        F.col("total").alias("size"),
        F.when(one, F.col("large_leave") + (F.col("total") - F.col("large_size")) * density)
        .when(group, F.col("total") * density).otherwise(0.0).alias("leave"),
        F.when(one, F.col("large_best")).otherwise(F.col("inside")).alias("best"),
    )


def tree_clusters(points: DataFrame, edges: DataFrame, store: Store, least: int = 10, piece: int = PIECE_NODES) -> DataFrame:
    """id and label of each point: the smallest id in its cluster, or -1 for noise.

    ``points`` has id; ``edges`` (u, v, w) are a spanning tree of them. ``least`` is the size of
    the smallest group, ``piece`` the number of nodes that a task may solve. The labels don't depend
    on ``piece``.
    """
    nodes = points.select(
        F.col("id").alias("node"), F.lit(1).cast("long").alias("size"), F.lit(0.0).alias("leave"), F.lit(0.0).alias("best")
    )
    edges, solved, share, step = edges.select("u", "v", "w"), [], 0.5, 0
    while count := edges.count():
        step += 1
        name = f"hierarchy-{step}"
        if count < piece:
            placed, tasks = nodes.select("node", F.lit(0).alias("component")), 1
            now = _solve_apart(nodes, edges, placed, tasks, str(step), least)
        else:
            (length,) = edges.approxQuantile("w", [share], share / 4)
            now = None
            for number, short in enumerate((edges.w <= length, edges.w < length)):
                links = edges.where(short)
                placed = components(links.select("u", "v"), store, f"{name}-{number}")
                fit = placed.groupBy("component").count().where(F.col("count") <= piece)
                held = fit.agg(F.sum("count")).first()[0]
                if held:
                    placed = store.write(placed.join(fit.select("component"), "component", "left_semi"), f"{name}-placed")
                    now = _solve_apart(nodes, links, placed, -(-2 * held // piece), str(step), least)
                    share = 0.5 if held > count / 10 else share / 4
                    break
                if share * count > piece / 2:
                    share /= 4
                    break
            else:  # equal links join more nodes than a task may hold
                (length,) = edges.agg(F.min("w")).first()
                placed = components(edges.where(edges.w == length).select("u", "v"), store, f"{name}-equal")
                now = _solve_equal(nodes, placed, length, str(step), least)
            if now is None:
                continue
        now = store.write(now, f"{name}-solved")
        solved.append(now)
        merged = now.where("node = root").select("node", "size", "leave", "best")
        nodes = store.write(nodes.join(now, "node", "left_anti").unionByName(merged), f"{name}-nodes")
        for end in ("u", "v"):
            root = now.select(F.col("node").alias(end), "root")
            edges = edges.join(root, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        edges = store.write(edges.where("u != v"), f"{name}-links")

    # from the last step back, each node takes the group around what stood for it, if one was chosen
    tops = nodes.select("node", F.lit(None).cast("string").alias("top"))
    for number, now in enumerate(reversed(solved)):
        around = tops.select(F.col("node").alias("root"), F.col("top").alias("around"))
        inside = now.join(around, "root", "left").select("node", F.coalesce("around", "top").alias("top"))
        tops = store.write(tops.join(now, "node", "left_anti").unionByName(inside), f"hierarchy-tops-{number}")
    labels = tops.where("top is not null").groupBy("top").agg(F.min("node").alias("label"))
    return store.write(
        tops.join(labels, "top", "left").select(F.col("node").alias("id"), F.coalesce("label", F.lit(-1)).alias("label")),
        "hierarchy-labels",
    )
