"""Shapefiles built here byte by byte (made-up areas)."""

import struct

import pytest

from doorgap.sources import shapefiles
from doorgap.sources.shapefiles import parse_shapefiles
from doorgap.sources.store import Store

SQUARE = [(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0), (0.0, 0.0)]  # clockwise
HOLE = [(2.0, 2.0), (8.0, 2.0), (8.0, 8.0), (2.0, 8.0), (2.0, 2.0)]
ISLAND = HOLE[::-1]
FAR = [(x + 20, y) for x, y in SQUARE]


def polygon(rings):
    if rings is None:
        return struct.pack("<i", 0)
    starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
    points = [v for ring in rings for p in ring for v in p]
    head = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(points) // 2)
    return head + struct.pack(f"<{len(starts)}i", *starts) + struct.pack(f"<{len(points)}d", *points)


def shapefile(name, shapes, values, prj="GEOGCS[]"):
    head = struct.pack(">i", 9994) + bytes(96)
    shp, shx = head, head
    for number, content in enumerate(map(polygon, shapes), 1):
        shx += struct.pack(">ii", len(shp) // 2, len(content) // 2)
        shp += struct.pack(">ii", number, len(content) // 2) + content
    field = b"NAME".ljust(11, b"\0") + b"C" + bytes(4) + bytes([8]) + bytes(15)
    dbf = struct.pack("<4xIHH20x", len(values), 65, 9) + field + b"\r"
    dbf += b"".join(b" " + v.encode() + b" " * (8 - len(v.encode())) for v in values)
    return name, shp, shx, dbf, prj.encode()


@pytest.fixture(scope="module")
def parsed(spark):
    good = shapefile("areas", [[HOLE, SQUARE, FAR, ISLAND], None], ["PEÑA", ""])
    metres = shapefile("metres", [[[(1216100.531, 900783.749)] * 4]], ["a"], "PROJCS[]")
    short = shapefile("short", [[SQUARE], [FAR]], ["a", "b"])
    uneven = shapefile("uneven", [[SQUARE]], ["a", "b"])
    files = [good, metres, (short[0], short[1][:-9], *short[2:]), uneven, ("empty", None, b"", None, None)]
    df = spark.createDataFrame(files, "layer_file string, shp binary, shx binary, dbf binary, prj binary")
    return parse_shapefiles(df, Store.fresh(spark, "test-shapes")).collect()


def test_holes_follow_their_shell_and_islands_are_parts(parsed):
    area, null = sorted((r for r in parsed if r.layer_file == "areas"), key=lambda r: r.record)
    assert [[[tuple(v) for v in ring] for ring in part] for part in area.geom] == [[SQUARE, HOLE], [FAR], [ISLAND]]
    assert [tuple(a) for a in area.attributes] == [("name", "PEÑA")]
    assert null.record == 2 and null.geom is None and null.attributes[0].value == ""


def test_projected_layers_come_back_in_degrees(parsed):
    vertex = next(r for r in parsed if r.layer_file == "metres").geom[0][0][0]
    assert tuple(vertex) == pytest.approx((-97.75, 30.25), abs=1e-8)


def test_unreadable_files_give_one_problem_each(parsed):
    problems = sorted(r.layer_file for r in parsed if r.problem is not None)
    assert problems == ["empty", "short", "uneven"]
    assert all(r.record is None for r in parsed if r.problem is not None) and len(parsed) == 6


def test_a_large_layer_is_decoded_in_ranges():
    squares = [[[(x + i, y) for x, y in SQUARE]] if i % 9 else None for i in range(1203)]
    _, shp, shx, dbf, _ = shapefile("large", squares, [f"n{i}" for i in range(1203)])
    ranges = list(shapefiles.record_ranges(shp, shx, dbf))
    assert [r["first"] for r in ranges] == [1, 501, 1001]
    fields, width = shapefiles.attribute_fields(ranges[2]["head"])
    assert width == 9 and ranges[2]["rows"][:9].split() == [b"n1000"]
    shapes = [shapefiles.read_shape(record, r["first"] + i) for r in ranges for i, record in enumerate(r["records"])]
    assert [s and s[0][0][0, 0] for s in shapes] == [i if i % 9 else None for i in range(1203)]
