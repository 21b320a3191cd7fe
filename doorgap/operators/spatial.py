"""Spatial joins without a spatial engine.

Point-in-polygon (intersects, within) is an equi-join on grid cells followed
by an exact ray-crossing test, and distance joins are equi-joins on cells of
the search radius. Catalyst would plan a bare geometric predicate as a nested
loop; the cell keys turn it into a hash join.

Polygon index
-------------
Each polygon part is cut into horizontal bands. A band row keeps only the
part's edges whose y-range reaches the band, and, per column cell, only the
edges that reach that column or lie to its east (a ray cast towards +x never
meets edges to the west). Cells are computed with the same float formula on
both sides, so the pruning is exact. A point then tests only the edges of its
own cell:

* inside a part: an odd number of edges cross the ray to +x, with the
  half-open rule ``(y1 > y) != (y2 > y)`` -- holes are rings of the part,
  so they flip the parity;
* on an edge: zero cross product inside the edge's bounding box.

Intersects is inside or on an edge; within is inside and on no edge.

Cells that no edge passes through are classified once, at index time, by
testing their centre; points falling there need no edge test at all, so the
per-point work concentrates on the thin band of boundary cells.

The polygon side is small for boundary layers (it does not grow with the
points). The built index is measured with one aggregate row before the join;
under ``broadcast_limit`` bytes it is broadcast, so the points never
shuffle. Above it both sides shuffle on the cell key, where adaptive
execution splits hot cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgap.functions import geometry
from doorgap.functions.text import col_

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def _cell(v: Column, origin: float, size: float) -> Column:
    return F.floor((v - F.lit(origin)) / F.lit(size)).cast("long")


def _edges(part: Column) -> Column:
    """Edges of all rings of one part as struct<x1,y1,x2,y2>."""
    def ring_edges(ring):
        return F.when(
            F.size(ring) >= 2,
            F.transform(
                F.sequence(F.lit(0), F.size(ring) - 2),
                lambda i: F.struct(
                    ring[i]["x"].alias("x1"),
                    ring[i]["y"].alias("y1"),
                    ring[i + 1]["x"].alias("x2"),
                    ring[i + 1]["y"].alias("y2"),
                ),
            ),
        ).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))

    return F.flatten(F.transform(part, ring_edges))


@dataclass
class PolygonIndex:
    """A gridded edge index over one polygon layer.

    ``cells`` holds one row per grid cell touched by a part's bounding box:
    ``parts`` lists, for that cell, each part that either covers the whole
    cell (``interior``; no edge passes through it, so every point there is
    inside without a test) or has edges through it (the band's edges that
    reach the cell or lie east of it). Cells wholly outside a part omit it.
    """

    cells: DataFrame
    x0: float
    y0: float
    sx: float
    sy: float
    broadcast: bool
    srid: int

    PART_TYPE = (
        "array<struct<key:string,interior:boolean,minx:double,maxx:double,miny:double,maxy:double,"
        "edges:array<struct<x1:double,y1:double,x2:double,y2:double>>>>"
    )

    @classmethod
    def build(
        cls,
        polygons: DataFrame,
        key: str,
        geom: str = "geom",
        srid: int = 4326,
        bands: int | None = None,
        cells_per_part: int = 256,
        max_cells: int = 2_000_000,
        broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    ) -> PolygonIndex:
        parts = (
            polygons.select(F.col(key).cast("string").alias("key"), F.posexplode(geom).alias("part_id", "part"))
            .select("key", "part_id", _edges(F.col("part")).alias("edges"))
            .filter(F.size("edges") > 0)
        )
        v = F.col("edges")
        parts = parts.select(
            "key",
            "part_id",
            "edges",
            F.array_min(F.transform(v, lambda e: F.least(e["x1"], e["x2"]))).alias("minx"),
            F.array_max(F.transform(v, lambda e: F.greatest(e["x1"], e["x2"]))).alias("maxx"),
            F.array_min(F.transform(v, lambda e: F.least(e["y1"], e["y2"]))).alias("miny"),
            F.array_max(F.transform(v, lambda e: F.greatest(e["y1"], e["y2"]))).alias("maxy"),
        )
        # One aggregate row sizes the grid.
        stats = parts.agg(
            F.min("minx").alias("x0"),
            F.max("maxx").alias("x1"),
            F.min("miny").alias("y0"),
            F.max("maxy").alias("y1"),
            F.count(F.lit(1)).alias("n_parts"),
        ).first()
        spark = polygons.sparkSession
        if stats is None or not stats["n_parts"]:
            empty = spark.createDataFrame([], f"cx long, cy long, parts {cls.PART_TYPE}")
            return cls(empty, 0.0, 0.0, 1.0, 1.0, True, srid)
        width = max(stats["x1"] - stats["x0"], 1e-12)
        height = max(stats["y1"] - stats["y0"], 1e-12)
        if bands is None:
            target = min(max_cells, cells_per_part * int(stats["n_parts"]))
            side = math.sqrt(width * height / max(target, 1))
            bands = max(1, min(int(math.ceil(height / side)), 8192))
        sy = height / bands
        sx = sy if width / sy <= 65536 else width / 65536
        x0, y0 = stats["x0"], stats["y0"]
        margin = 1e-9 * max(sx, sy)

        def band(c: Column) -> Column:
            return _cell(c, y0, sy)

        def column(c: Column) -> Column:
            return _cell(c, x0, sx)

        by_band = parts.select(
            "key", "minx", "maxx", "miny", "maxy", "edges",
            F.explode(F.sequence(band(F.col("miny")), band(F.col("maxy")))).alias("cy"),
        ).withColumn(
            "edges",
            F.filter(
                "edges",
                lambda e: (band(F.least(e["y1"], e["y2"])) <= F.col("cy"))
                & (band(F.greatest(e["y1"], e["y2"])) >= F.col("cy")),
            ),
        )
        by_cell = by_band.select(
            "*", F.explode(F.sequence(column(F.col("minx")), column(F.col("maxx")))).alias("cx")
        ).withColumn(
            "edges", F.filter("edges", lambda e: column(F.greatest(e["x1"], e["x2"])) >= F.col("cx"))
        )
        bx0 = F.lit(x0) + F.col("cx") * F.lit(sx) - F.lit(margin)
        bx1 = F.lit(x0) + (F.col("cx") + 1) * F.lit(sx) + F.lit(margin)
        by0 = F.lit(y0) + F.col("cy") * F.lit(sy) - F.lit(margin)
        by1 = F.lit(y0) + (F.col("cy") + 1) * F.lit(sy) + F.lit(margin)
        touches = F.exists(
            "edges",
            lambda e: (F.greatest(e["x1"], e["x2"]) >= bx0) & (F.least(e["x1"], e["x2"]) <= bx1)
            & (F.greatest(e["y1"], e["y2"]) >= by0) & (F.least(e["y1"], e["y2"]) <= by1),
        )
        cx_mid = F.lit(x0) + (F.col("cx") + 0.5) * F.lit(sx)
        cy_mid = F.lit(y0) + (F.col("cy") + 0.5) * F.lit(sy)
        centre_inside = F.size(F.filter("edges", lambda e: _crosses(e, cx_mid, cy_mid))) % 2 == 1
        classified = by_cell.withColumn("_boundary", touches).withColumn("_inside", centre_inside).filter(
            F.col("_boundary") | F.col("_inside")
        )
        entry = F.struct(
            "key",
            (~F.col("_boundary")).alias("interior"),
            "minx", "maxx", "miny", "maxy",
            F.when(F.col("_boundary"), F.col("edges"))
            .otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))
            .alias("edges"),
        )
        cells = classified.groupBy("cx", "cy").agg(F.collect_list(entry).alias("parts")).persist()
        size = cells.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.aggregate("parts", F.lit(0), lambda acc, p: acc + F.size(p["edges"]))).alias("e"),
        ).first()
        est_bytes = 64 * int(size["n"] or 0) + 48 * int(size["e"] or 0)
        return cls(cells, x0, y0, sx, sy, est_bytes <= broadcast_limit, srid)

    def cell_of(self, x: Column, y: Column) -> tuple[Column, Column]:
        return _cell(x, self.x0, self.sx), _cell(y, self.y0, self.sy)

    def locate(self, points: DataFrame, x: str, y: str, out: str = "hits") -> DataFrame:
        """Add ``out``: array<struct<key, inside, on_edge>> of parts the point touches.

        One row per input row (a point falls in exactly one cell); points
        outside every polygon, or with a null coordinate, get an empty array.
        """
        px, py = F.col(x), F.col(y)
        cx, cy = self.cell_of(px, py)
        left = points.withColumn("_cx", cx).withColumn("_cy", cy)
        right = self.cells.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy")
        if self.broadcast:
            right = F.broadcast(right)
        joined = left.join(right, ["_cx", "_cy"], "left")

        def on_edge(e):
            cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
            return (
                (cross == 0)
                & (px >= F.least(e["x1"], e["x2"]))
                & (px <= F.greatest(e["x1"], e["x2"]))
                & (py >= F.least(e["y1"], e["y2"]))
                & (py <= F.greatest(e["y1"], e["y2"]))
            )

        near = F.filter(
            F.coalesce(F.col("parts"), F.array().cast(self.PART_TYPE)),
            lambda p: p["interior"]
            | ((px >= p["minx"]) & (px <= p["maxx"]) & (py >= p["miny"]) & (py <= p["maxy"])),
        )
        tested = F.transform(
            near,
            lambda p: F.struct(
                p["key"].alias("key"),
                (p["interior"] | (F.size(F.filter(p["edges"], lambda e: _crosses(e, px, py))) % 2 == 1)).alias("inside"),
                (~p["interior"] & F.exists(p["edges"], on_edge)).alias("on_edge"),
            ),
        )
        hits = F.filter(tested, lambda h: h["inside"] | h["on_edge"])
        return joined.withColumn(out, hits).drop("_cx", "_cy", "parts")


def _crosses(e, px: Column, py: Column) -> Column:
    """The edge crosses the ray from (px, py) towards +x (half-open in y)."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return straddles & ((cross > 0) == (e["y2"] > e["y1"]))


def intersecting_keys(hits: Column | str) -> Column:
    """Distinct keys of polygons the point intersects (edges included)."""
    return F.array_distinct(F.transform(col_(hits), lambda h: h["key"]))


def within_keys(hits: Column | str) -> Column:
    """Keys of polygons strictly containing the point (on no edge of them)."""
    h = col_(hits)
    inside = F.transform(F.filter(h, lambda t: t["inside"] & ~t["on_edge"]), lambda t: t["key"])
    touching = F.transform(F.filter(h, lambda t: t["on_edge"]), lambda t: t["key"])
    return F.array_except(inside, touching)


def project_points(df: DataFrame, x: str, y: str, out_x: str, out_y: str, src: int = 4326, dst: int = 3081) -> DataFrame:
    """Add projected coordinates; a null coordinate gives nulls."""
    from doorgap.functions.projection import project_xy

    nx, ny = project_xy(F.col(x), F.col(y), src, dst)
    ok = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.withColumn(out_x, F.when(ok, nx)).withColumn(out_y, F.when(ok, ny))


def neighbours(cx: Column, cy: Column) -> Column:
    """The 3 x 3 block of cells around (cx, cy) as array<struct<cx, cy>>."""
    offs = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    return F.array(*[F.struct((cx + i).alias("cx"), (cy + j).alias("cy")) for i, j in offs])


def within_distance_flag(
    points: DataFrame,
    others: DataFrame,
    x: str,
    y: str,
    ox: str,
    oy: str,
    radius: float,
    out: str = "flag",
) -> DataFrame:
    """Add ``out`` = 1 when some ``others`` point lies within ``radius`` (inclusive), else 0.

    Cells have the side of the radius; the other side is reduced to distinct
    points (coincident points shuffle once), replicated to its 3 x 3 block,
    and semi-joined on the cell key. The distance join runs once, on distinct
    places; rows then take the flag of their place.
    """
    r = float(radius)
    o = (
        others.select(F.col(ox).alias("_ox"), F.col(oy).alias("_oy"))
        .filter(F.col("_ox").isNotNull() & F.col("_oy").isNotNull())
        .distinct()
    )
    o = o.select(
        "_ox",
        "_oy",
        F.explode(neighbours(F.floor(F.col("_ox") / r), F.floor(F.col("_oy") / r))).alias("_c"),
    ).select("_ox", "_oy", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy"))
    p = (
        points.select(F.col(x).alias("_px"), F.col(y).alias("_py"))
        .distinct()
        .withColumn("_cx", F.floor(F.col("_px") / r))
        .withColumn("_cy", F.floor(F.col("_py") / r))
    )
    dx, dy = F.col("_px") - F.col("_ox"), F.col("_py") - F.col("_oy")
    near = (p["_cx"] == o["_cx"]) & (p["_cy"] == o["_cy"]) & (dx * dx + dy * dy <= F.lit(r * r))
    hit = p.join(o.hint("merge"), near, "left_semi").select("_px", "_py", F.lit(1).alias(out))
    at = (points[x] == hit["_px"]) & (points[y] == hit["_py"])
    return points.join(hit.hint("merge"), at, "left").drop("_px", "_py").withColumn(out, F.coalesce(F.col(out), F.lit(0)))


def _extent_span(*frames: tuple[DataFrame, str, str]) -> float | None:
    spans = []
    for df, x, y in frames:
        r = df.agg(F.min(x).alias("a"), F.max(x).alias("b"), F.min(y).alias("c"), F.max(y).alias("d")).first()
        if r is None or r["a"] is None:
            return None
        spans.append((r["a"], r["b"], r["c"], r["d"]))
    lo_x = min(s[0] for s in spans)
    hi_x = max(s[1] for s in spans)
    lo_y = min(s[2] for s in spans)
    hi_y = max(s[3] for s in spans)
    return max(hi_x - lo_x, hi_y - lo_y)


def kth_nearest_distance(
    points: DataFrame,
    key: str,
    x: str,
    y: str,
    others: DataFrame,
    ox: str,
    oy: str,
    k: int = 1,
    start_cell: float | None = None,
    store=None,
    out: str = "distance",
) -> DataFrame:
    """Exact distance from each point to its k-th nearest ``others`` point.

    Coincident ``others`` points are merged into one location with a count,
    so a pile of identical points costs one candidate. The search runs on
    grids of doubling cell size: at cell size s the 3 x 3 block around a
    point holds every location within s, so a k-th distance <= s is final.
    Unresolved points move to the next, coarser grid; once s spans the whole
    extent the block holds everything and the rest resolve. Each level's
    results are written to ``store`` (or checkpointed when no store is given)
    so the plan does not grow with the number of levels.

    Returns ``key`` and ``out`` for every input point (null when fewer than k
    others exist or the point has a null coordinate).
    """
    pts = points.select(F.col(key).alias("_key"), F.col(x).alias("_x"), F.col(y).alias("_y"))
    valid = pts.filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    locs = (
        others.select(F.col(ox).alias("_ox"), F.col(oy).alias("_oy"))
        .filter(F.col("_ox").isNotNull() & F.col("_oy").isNotNull())
        .groupBy("_ox", "_oy")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    if store is not None:
        locs = store.write(locs, f"knn_locations_{out}")
        valid = store.write(valid, f"knn_points_{out}")
    span = _extent_span((valid, "_x", "_y"), (locs, "_ox", "_oy"))
    results: list[DataFrame] = []
    if span is not None:
        total = locs.agg(F.sum("_n")).first()[0] or 0
        if total >= k:
            cell = start_cell or max(span / 1024.0, 1e-9)
            pending = valid
            level = 0
            while True:
                last = cell >= span
                cx = F.floor(F.col("_ox") / cell)
                cy = F.floor(F.col("_oy") / cell)
                grid = locs.select("_ox", "_oy", "_n", cx.alias("_cx"), cy.alias("_cy"))
                probe = pending.select(
                    "_key", "_x", "_y",
                    F.explode(neighbours(F.floor(F.col("_x") / cell), F.floor(F.col("_y") / cell))).alias("_c"),
                ).select("_key", "_x", "_y", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy"))
                pairs = probe.join(grid, ["_cx", "_cy"], "inner").select(
                    "_key", "_n",
                    F.sqrt((F.col("_x") - F.col("_ox")) ** 2 + (F.col("_y") - F.col("_oy")) ** 2).alias("_d"),
                )
                if k == 1:
                    per = pairs.groupBy("_key").agg(F.min("_d").alias("_d"))
                else:
                    per = pairs.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("_d", "_n"))).alias("_c"))
                    acc = F.aggregate(
                        "_c",
                        F.struct(F.lit(0).cast("long").alias("s"), F.lit(None).cast("double").alias("d")),
                        lambda a, e: F.struct(
                            (a["s"] + e["_n"]).alias("s"),
                            F.when(a["d"].isNull() & (a["s"] + e["_n"] >= k), e["_d"]).otherwise(a["d"]).alias("d"),
                        ),
                    )
                    per = per.select("_key", acc["d"].alias("_d"))
                done = per.filter(F.col("_d").isNotNull() & ((F.col("_d") <= F.lit(cell)) | F.lit(last)))
                done = store.write(done, f"knn_{out}_level{level}") if store is not None else done.checkpoint()
                results.append(done)
                if last:
                    break
                pending = pending.join(done.select("_key"), "_key", "left_anti")
                pending = (
                    store.write(pending, f"knn_{out}_pending{level}") if store is not None else pending.checkpoint()
                )
                if pending.isEmpty():
                    break
                cell *= 2.0
                level += 1
    found = results[0] if results else pts.select("_key", F.lit(None).cast("double").alias("_d")).filter(F.lit(False))
    for r in results[1:]:
        found = found.unionByName(r)
    return pts.join(found, "_key", "left").select(F.col("_key").alias(key), F.col("_d").alias(out))
