"""Hierarchical density clustering (HDBSCAN) as Spark jobs.

1. Core distance: the k-th nearest distance of each point, itself included
   (:func:`doorgap.operators.spatial.kth_nearest_distance`).
2. Minimum spanning tree of the mutual reachability graph,
   ``w(a, b) = max(core(a), core(b), d(a, b))``. Points at one place are linked
   first, then points inside blocks (:mod:`doorgap.operators.blocks`). What
   the blocks leave apart is joined by Borůvka rounds. In each
   round every component finds its lightest outgoing edge with a grid search
   of doubling cell size s: at size s the edges with weight <= s are exactly
   the pairs with both cores <= s and distance <= s, all of which lie in
   neighbouring cells. A component whose lightest edge shows up at size s is
   settled; the others go on to 2s. Only points whose neighbourhood holds
   another component take part in the pair join, so the insides of large
   components stay out of it. Components then merge by pointer jumping.
   Edges are ordered by (weight, smaller id, larger id), so ties never form
   cycles.

:mod:`doorgap.operators.hierarchy` finds the clusters of that tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.operators.blocks import BLOCK_POINTS, block_forest
from doorgap.operators.spatial import neighbours
from doorgap.sources.store import Store


def _edge_key(u, v, w):
    return F.struct(w.alias("w"), F.least(u, v).alias("a"), F.greatest(u, v).alias("b"))


def resolve_roots(parent: DataFrame, store: Store, name: str) -> DataFrame:
    """Pointer jumping on (node, parent) until every node points at its root."""
    step = 0
    cur = store.write(parent.select("node", "parent"), f"{name}_jump{step}")
    while True:
        nxt = cur.alias("c").join(cur.alias("p"), F.col("c.parent") == F.col("p.node"), "left").select(
            F.col("c.node").alias("node"), F.coalesce(F.col("p.parent"), F.col("c.parent")).alias("parent")
        )
        step += 1
        nxt = store.write(nxt, f"{name}_jump{step}")
        changed = nxt.alias("n").join(cur.alias("c"), "node").filter(F.col("n.parent") != F.col("c.parent"))
        if changed.isEmpty():
            return nxt
        cur = nxt


def mixed_neighbourhoods(cells: DataFrame) -> DataFrame:
    """Cells (cx, cy) with more than one component in the 3 x 3 block around them.

    ``cells`` has the least and greatest component of each cell, ``lo`` and ``hi``. Only cells are
    copied to their neighbours, which are far fewer than points where these are dense.
    """
    around = cells.select("lo", "hi", F.explode(neighbours(F.col("cx"), F.col("cy"))).alias("n"))
    return around.groupBy("n.cx", "n.cy").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where("lo != hi").select("cx", "cy")


def mutual_reachability_mst(points: DataFrame, store: Store, id_col: str = "id", x: str = "x", y: str = "y",
                            core: str = "core", growth: float = 4.0, block: int = BLOCK_POINTS) -> DataFrame:
    """Edges (u, v, w) of a minimum spanning tree under mutual reachability.

    No edge is lighter than the smallest core distance, nor (after a round)
    than the lightest edge chosen in the previous round, so each round's
    search starts there and grows the cell size by ``growth``.
    """
    every = points.select(F.col(id_col).cast("long").alias("id"), F.col(x).alias("x"), F.col(y).alias("y"),
                          F.col(core).alias("core"))
    pts = store.write(every.groupBy("x", "y").agg(F.min("id").alias("id"), F.min("core").alias("core")), "mst_points")
    # no link of a point is lighter than its core distance, which all points at its place share
    twins = store.write(
        every.join(pts.select("x", "y", F.col("id").alias("u")), ["x", "y"]).where("id != u")
        .select("u", F.col("id").alias("v"), F.col("core").alias("w")),
        "mst_twins",
    )
    st = pts.agg(
        F.count(F.lit(1)).alias("n"), F.min("core").alias("c0"), F.max("core").alias("c1"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
    ).first()
    if st["n"] < 2:
        return twins
    span = max(st["x1"] - st["x0"], st["y1"] - st["y0"], 0.0)
    tiny = span * 2.0**-30 if span > 0 else 1e-12
    lowest = max(st["c0"], tiny)
    if st["c0"] == 0:
        positive = pts.filter(F.col("core") > 0).agg(F.min("core")).first()[0]
        lowest = max(min(positive or tiny, span / 1024.0 or tiny), tiny)
    top = max(span, st["c1"], tiny) * 2.0

    forest = block_forest(pts, store, block)
    comp = forest.select("id", "comp")
    n_comp = comp.select("comp").distinct().count()
    rounds = [twins, forest.where("u is not null").select("u", "v", "w")]
    r = 0
    while n_comp > 1:
        r += 1
        P = store.write(pts.join(comp, "id"), f"mst_p_r{r}")
        comps = P.select("comp").distinct()
        unresolved = comps
        found = []
        settled = 0
        s = lowest
        level = 0
        while True:
            level += 1
            last = s >= top
            Q = P.filter(F.col("core") <= F.lit(s)).withColumn("cx", F.floor(F.col("x") / s)).withColumn(
                "cy", F.floor(F.col("y") / s)
            )
            cells = Q.groupBy("cx", "cy").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi"))
            B = Q.join(mixed_neighbourhoods(cells), ["cx", "cy"], "left_semi")
            left = B.join(unresolved, "comp", "left_semi").select(
                F.col("id").alias("u"), F.col("comp").alias("cu"), F.col("x").alias("ux"), F.col("y").alias("uy"),
                F.col("core").alias("ku"), F.explode(neighbours(F.col("cx"), F.col("cy"))).alias("n"),
            ).select("u", "cu", "ux", "uy", "ku", F.col("n.cx").alias("cx"), F.col("n.cy").alias("cy"))
            right = B.select(F.col("id").alias("v"), F.col("comp").alias("cv"), F.col("x").alias("vx"),
                             F.col("y").alias("vy"), F.col("core").alias("kv"), "cx", "cy")
            d = F.sqrt((F.col("ux") - F.col("vx")) ** 2 + (F.col("uy") - F.col("vy")) ** 2)
            pairs = (
                left.join(right, ["cx", "cy"])
                .filter(F.col("cu") != F.col("cv"))
                .withColumn("d", d)
                .filter(F.col("d") <= F.lit(s))
                .withColumn("w", F.greatest("ku", "kv", "d"))
            )
            best = pairs.groupBy(F.col("cu").alias("comp")).agg(
                F.min(_edge_key(F.col("u"), F.col("v"), F.col("w"))).alias("e")
            )
            best = best.select("comp", F.col("e.a").alias("a"), F.col("e.b").alias("b"), F.col("e.w").alias("w"))
            best = store.write(best, f"mst_best_r{r}_l{level}")
            found.append(best)
            settled += best.count()
            if settled >= n_comp or last:
                break
            unresolved = unresolved.join(best.select("comp"), "comp", "left_anti")
            s *= growth
        chosen = found[0]
        for f in found[1:]:
            chosen = chosen.unionByName(f)
        chosen = store.write(chosen, f"mst_chosen_r{r}")
        rounds.append(chosen.select(F.col("a").alias("u"), F.col("b").alias("v"), "w").distinct())
        # each component points at the component across its chosen edge
        ca = comp.select(F.col("id").alias("a"), F.col("comp").alias("ca"))
        cb = comp.select(F.col("id").alias("b"), F.col("comp").alias("cb"))
        target = chosen.join(ca, "a").join(cb, "b").select(
            "comp", F.when(F.col("ca") == F.col("comp"), F.col("cb")).otherwise(F.col("ca")).alias("to")
        )
        back = target.select(F.col("comp").alias("to"), F.col("to").alias("back"))
        parent = target.join(back, "to", "left").select(
            F.col("comp").alias("node"),
            F.when((F.col("back") == F.col("comp")) & (F.col("comp") < F.col("to")), F.col("comp"))
            .otherwise(F.col("to"))
            .alias("parent"),
        )
        roots = resolve_roots(parent, store, f"mst_roots_r{r}")
        comp = store.write(
            comp.join(roots.select(F.col("node").alias("comp"), F.col("parent").alias("root")), "comp", "left")
            .select("id", F.coalesce("root", "comp").alias("comp")),
            f"mst_comp_r{r}",
        )
        n_comp = comp.select("comp").distinct().count()
        lowest = max(chosen.agg(F.min("w")).first()[0], tiny)
    out = rounds[0]
    for e in rounds[1:]:
        out = out.unionByName(e)
    return store.write(out.distinct(), "mst_edges")
