"""Areas on the map: walking areas of bounded size, and outlines of clusters."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.operators.order import ranked
from doorgap.sources.store import Store

#: Points that a task puts into one hull, about.
HULL_POINTS = 50_000


def walking_areas(homes: DataFrame, store: Store, most: int = 50, area: str = "cntyvtd", name: str = "oa_street_address",
                  x: str = "x_3081", y: str = "y_3081") -> DataFrame:
    """``homes`` with turf and n_homes: areas cut in two until none has more than ``most`` homes.

    A cut goes across the axis on which the homes of an area spread more (x if equal), so
    areas stay compact. The first half, rounded up, is part 'a', the other 'b'; a turf is
    named for its area and the cuts that led to it. Each round of cuts ranks the homes of all
    large areas at once, over all tasks.
    """
    open_, done, step = homes.withColumn("turf", F.concat(F.col(area), F.lit("-"))), None, 0
    while True:
        sizes = open_.groupBy("turf").agg(
            F.count(F.lit(1)).alias("n_homes"), (F.max(x) - F.min(x)).alias("_wide"), (F.max(y) - F.min(y)).alias("_high")
        )
        sized = store.write(open_.join(sizes, "turf"), f"turfs-{step}")
        small = sized.where(F.col("n_homes") <= most).drop("_wide", "_high")
        done = small if done is None else done.unionByName(small)
        large = sized.where(F.col("n_homes") > most)
        if large.isEmpty():
            return done
        along = F.when(F.col("_wide") >= F.col("_high"), F.col(x)).otherwise(F.col(y))
        placed = ranked(large.withColumn("_along", along), "turf", ["_along", name], store, f"turf-ranks-{step}")
        part = F.when(F.col("rank") < F.ceil(F.col("n_homes") / 2), "a").otherwise("b")
        open_ = placed.withColumn("turf", F.concat("turf", part)).select(*homes.columns, "turf")
        step += 1


def hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Corners of the convex hull, counter-clockwise from the leftmost; points on a side are no corners."""

    def chain(ordered: list) -> list:
        out: list = []
        for px, py in ordered:
            while len(out) > 1:
                (ax, ay), (bx, by) = out[-2:]
                if (bx - ax) * (py - ay) - (by - ay) * (px - ax) > 0:
                    break
                out.pop()
            out.append((px, py))
        return out

    ordered = sorted(set(points))
    if len(ordered) < 3:
        return ordered
    return chain(ordered)[:-1] + chain(ordered[::-1])[:-1]


def _corners(part: pd.DataFrame) -> pd.DataFrame:
    corners = hull(list(zip(part["x"].tolist(), part["y"].tolist(), strict=True)))
    return pd.DataFrame({"label": part["label"].iloc[0], "x": [c[0] for c in corners], "y": [c[1] for c in corners]})


def _ring(part: pd.DataFrame) -> pd.DataFrame:
    corners = hull(list(zip(part["x"].tolist(), part["y"].tolist(), strict=True)))
    ring = [{"x": x, "y": y} for x, y in [*corners, corners[0]]]
    return pd.DataFrame({"label": [part["label"].iloc[0]], "outline": [[[ring]]]})


def outlines(points: DataFrame, store: Store, most: int = HULL_POINTS) -> DataFrame:
    """label and outline, the convex hull of each label's points (label, x, y) as one closed ring.

    The hull of parts' hulls is the hull of all points. So the points of a large label are
    dealt over tasks first, and only the corners of each part go on. Points that all lie on a
    line, or on each other, give a ring without area.
    """
    points = points.select("label", "x", "y")
    parts = points.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / most).alias("parts"))
    dealt = points.join(parts, "label").withColumn("part", F.pmod(F.xxhash64("x", "y"), "parts"))
    corners = store.write(dealt.groupBy("label", "part").applyInPandas(_corners, "label long, x double, y double"), "hull-corners")
    return corners.groupBy("label").applyInPandas(
        _ring, "label long, outline array<array<array<struct<x:double,y:double>>>>"
    )
