"""Geometry columns.

A point is ``struct<x:double,y:double>``; a polygon or multipolygon is
``array<array<array<struct<x,y>>>>`` (parts, then rings with the shell
first, then vertices with the first repeated last). The SRID travels beside
the geometry as a plain integer argument.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorgap.functions import projection
from doorgap.functions.text import col_

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"
POINT_TYPE = "struct<x:double,y:double>"


def make_point(x: Column | str, y: Column | str) -> Column:
    """A point when both coordinates are non-null, else a null struct."""
    x, y = col_(x), col_(y)
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def map_vertices(geom: Column | str, fn: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Apply ``fn(x, y) -> (x', y')`` to every vertex, keeping the structure."""
    def vertex(v):
        nx, ny = fn(v["x"], v["y"])
        return F.struct(nx.alias("x"), ny.alias("y"))

    return F.transform(
        col_(geom),
        lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)),
    )


def project_geometry(geom: Column | str, src: int, dst: int) -> Column:
    """Reproject each vertex; vertex count and order are unchanged."""
    if src == dst:
        return col_(geom)
    return map_vertices(geom, lambda x, y: projection.project_xy(x, y, src, dst))


def vertices(geom: Column | str) -> Column:
    """All vertices of all rings of all parts, holes included."""
    return F.flatten(F.flatten(col_(geom)))


def bounds(geom: Column | str) -> tuple[Column, Column, Column, Column]:
    """(min_x, min_y, max_x, max_y) over every vertex."""
    v = vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def plain_number(v: Column) -> Column:
    """Decimal text without exponent that parses back to the same double."""
    s = v.cast("string")
    return (
        F.when(~F.instr(s, "E").cast("boolean"), s)
        .when(F.abs(v) >= 1, F.format_string("%.17f", v))
        .otherwise(F.format_string("%.40f", v))
    )


def _wkt_ring(ring: Column) -> Column:
    pts = F.transform(ring, lambda p: F.concat(plain_number(p["x"]), F.lit(" "), plain_number(p["y"])))
    return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))


def _wkt_part(part: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(part, _wkt_ring), ", "), F.lit(")"))


def to_wkt(geom: Column | str, srid: int | None = None) -> Column:
    """EWKT text: POLYGON for one part, MULTIPOLYGON for more."""
    g = col_(geom)
    poly = F.concat(F.lit("POLYGON "), _wkt_part(g[0]))
    multi = F.concat(
        F.lit("MULTIPOLYGON ("), F.array_join(F.transform(g, _wkt_part), ", "), F.lit(")")
    )
    body = F.when(F.size(g) == 1, poly).otherwise(multi)
    if srid is None:
        return body
    return F.concat(F.lit(f"SRID={srid};"), body)


def _xy_arrays(geom: Column) -> Column:
    return F.transform(
        geom,
        lambda part: F.transform(
            part, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))
        ),
    )


def to_geojson_geometry(geom: Column | str) -> Column:
    """GeoJSON geometry object as text: Polygon for one part, else MultiPolygon."""
    coords = _xy_arrays(col_(geom))
    poly = F.concat(F.lit('{"type":"Polygon","coordinates":'), F.to_json(coords[0]), F.lit("}"))
    multi = F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), F.to_json(coords), F.lit("}"))
    return F.when(F.size(col_(geom)) == 1, poly).otherwise(multi)


def to_geojson_feature(geom: Column | str, properties: Column) -> Column:
    """A GeoJSON Feature as text with the given properties struct."""
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(properties, {"ignoreNullFields": "false"}),
        F.lit(',"geometry":'),
        to_geojson_geometry(geom),
        F.lit("}"),
    )
