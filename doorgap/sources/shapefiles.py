"""Polygon shapefiles, delivered as the bytes of their ``.shp``, ``.shx``, ``.dbf`` and ``.prj`` files.

The index file tells where records stand, so a task only cuts a shapefile into ranges of
records; the ranges are dealt over the cluster and decoded there. Rings come in any
order: a clockwise ring is a shell and starts a part, a counter-clockwise one is a hole of
the smallest shell around it. A hole without a shell around it becomes a part of its own,
after the others. A null shape keeps its row, with a null geometry.

A file with bytes that cannot be read gives no shapes, only one row with the problem.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.functions.geometry import GEOMETRY_TYPE, project_geometry
from doorgap.sources.store import Store

FILE_CODE = 9994
NULL_SHAPE = 0
#: Polygon, and polygon with heights or measures, which follow the part that is read here.
POLYGONS = (5, 15, 25)
#: Records, and about how many bytes of them, that are decoded together.
RANGE_RECORDS, RANGE_BYTES = 500, 1 << 20

_VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_OUTPUT = pa.schema(
    [
        ("layer_file", pa.string()),
        ("record", pa.int64()),
        ("attributes", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
        ("projected", pa.bool_()),
        ("geom", pa.list_(pa.list_(pa.list_(_VERTEX)))),
        ("problem", pa.string()),
    ]
)
_OUTPUT_TYPE = (
    "layer_file string, record long, attributes array<struct<name:string,value:string>>, projected boolean, "
    f"geom {GEOMETRY_TYPE}, problem string"
)


def signed_area(ring: np.ndarray) -> float:
    """Area of a closed ring, negative if it runs clockwise."""
    x, y = (ring - ring[0]).T
    return float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1])) / 2


def _crossings(ring: np.ndarray, y: float) -> np.ndarray:
    """Where the ring's edges cross the horizontal line at ``y``, from west to east."""
    a, b = ring[:-1], ring[1:]
    a, b = (end[(a[:, 1] > y) != (b[:, 1] > y)] for end in (a, b))
    return np.sort(a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1]))


def _inner_point(ring: np.ndarray) -> tuple[float, float]:
    """A point strictly inside a ring, so that shared edges can't mislead."""
    low = np.unique(ring[:, 1])[:2]
    y = float(low.mean())
    across = _crossings(ring, y)
    return (float(across[:2].mean()) if len(across) else float(ring[0, 0])), y


def arrange_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Parts in the order of their shells, each with its holes in file order."""
    areas = [signed_area(r) for r in rings]
    shells = [i for i, area in enumerate(areas) if area <= 0]
    parts, alone = {i: [rings[i]] for i in shells}, []
    for ring, area in zip(rings, areas, strict=True):
        if area <= 0:
            continue
        x, y = _inner_point(ring)
        # an island that fills the hole also holds the point, but isn't larger than the hole
        around = [
            i for i in shells if -areas[i] > area * (1 + 1e-9) and np.count_nonzero(_crossings(rings[i], y) < x) % 2
        ]
        if around:
            parts[min(around, key=lambda i: -areas[i])].append(ring)
        else:
            alone.append([ring])
    return [*parts.values(), *alone]


def read_shape(record: bytes, number: int) -> list[list[np.ndarray]] | None:
    """The parts of a record, None for a null shape. ``record`` begins with its number and length."""
    if len(record) < 12 or struct.unpack_from(">ii", record) != (number, (len(record) - 8) // 2):
        raise ValueError(f"record {number} is not where the index says")
    kind = struct.unpack_from("<i", record, 8)[0]
    if kind == NULL_SHAPE:
        return None
    if kind not in POLYGONS:
        raise ValueError(f"record {number} is no polygon")
    n_rings, n_points = struct.unpack_from("<ii", record, 44)
    starts = np.frombuffer(record, "<i4", n_rings, 52)
    points = np.frombuffer(record, "<f8", 2 * n_points, 52 + 4 * n_rings).reshape(-1, 2)
    ends = np.append(starts[1:], n_points)
    if n_rings and (starts[0] != 0 or (ends - starts < 1).any()):
        raise ValueError(f"record {number} has broken rings")
    return arrange_rings([points[a:b] for a, b in zip(starts, ends, strict=True)])


def attribute_fields(head: bytes) -> tuple[list[tuple[str, int, int]], int]:
    """Name and place in a row of each field, and the width of a row, from the head of an attribute table."""
    width, fields, at = struct.unpack_from("<H", head, 10)[0], [], 1
    for field in range(32, len(head) - 1, 32):
        if head[field] == 0x0D:
            break
        name = head[field : field + 11].split(b"\0")[0].decode().strip().lower()
        fields.append((name, at, at + head[field + 16]))
        at += head[field + 16]
    if at != width:
        raise ValueError("the attribute table is cut short")
    return fields, width


def record_ranges(shp: bytes, shx: bytes, dbf: bytes) -> Iterator[dict]:
    """A shapefile's records as ranges: number of the first one, their bytes, and their rows of attributes."""
    if struct.unpack_from(">i", shp)[0] != FILE_CODE or struct.unpack_from(">i", shx)[0] != FILE_CODE:
        raise ValueError("not a shapefile")
    if (len(shx) - 100) % 8:
        raise ValueError("the index is cut short")
    n_rows, first = struct.unpack_from("<IH", dbf, 4)
    head = dbf[:first]
    _, width = attribute_fields(head)
    if len(dbf) < first + n_rows * width:
        raise ValueError("the attribute table is cut short")
    places = [(2 * at, 2 * (at + words) + 8) for at, words in struct.iter_unpack(">ii", shx[100:])]
    if len(places) != n_rows:
        raise ValueError(f"{len(places)} shapes, but {n_rows} rows of attributes")
    start = size = 0
    for i, (at, end) in enumerate(places, 1):
        size += end - at
        if i == n_rows or i - start == RANGE_RECORDS or size >= RANGE_BYTES:
            yield {
                "first": start + 1, "records": [shp[a:b] for a, b in places[start:i]],
                "head": head, "rows": dbf[first + start * width : first + i * width],
            }
            start, size = i, 0


_RANGE = pa.schema(
    [
        ("layer_file", pa.string()), ("first", pa.int64()), ("projected", pa.bool_()), ("records", pa.list_(pa.binary())),
        ("head", pa.binary()), ("rows", pa.binary()), ("problem", pa.string()),
    ]
)
_RANGE_TYPE = "layer_file string, first long, projected boolean, records array<binary>, head binary, rows binary, problem string"
_BROKEN = (ValueError, IndexError, struct.error)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            name, shp, shx, dbf, prj = (batch[c][at].as_py() for c in ("layer_file", "shp", "shx", "dbf", "prj"))
            try:
                projected = (prj or b"").decode("utf-8-sig").lstrip().upper().startswith("PROJ")
                for part in record_ranges(shp or b"", shx or b"", dbf or b""):
                    yield pa.RecordBatch.from_pylist([part | {"layer_file": name, "projected": projected}], _RANGE)
            except _BROKEN as error:
                yield pa.RecordBatch.from_pylist([{"layer_file": name, "problem": str(error)}], _RANGE)


def _vertices(parts: list[list[np.ndarray]] | None) -> list | None:
    return parts and [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in part] for part in parts]


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            part = {c: batch[c][at].as_py() for c in batch.schema.names}
            about, rows = {"layer_file": part["layer_file"], "projected": part["projected"]}, []
            try:
                if part["problem"]:
                    raise ValueError(part["problem"])
                fields, width = attribute_fields(part["head"])
                for i, record in enumerate(part["records"]):
                    row = part["rows"][i * width : (i + 1) * width]
                    values = [{"name": name, "value": row[a:b].decode().strip(" \0")} for name, a, b in fields]
                    geom = _vertices(read_shape(record, part["first"] + i))
                    rows.append(about | {"record": part["first"] + i, "attributes": values, "geom": geom})
            except _BROKEN as error:
                rows = [{"layer_file": part["layer_file"], "problem": str(error)}]
            yield pa.RecordBatch.from_pylist(rows, _OUTPUT)


def parse_shapefiles(files: DataFrame, store: Store) -> DataFrame:
    """One row per record with its geometry in EPSG:4326; unreadable files have one row with ``problem`` set.

    Coordinates are in EPSG:3081 metres if the ``.prj`` file describes a projection, else in degrees.
    """
    ranges = files.select("layer_file", "shp", "shx", "dbf", "prj").mapInArrow(_cut, _RANGE_TYPE)
    read = store.write(ranges.repartition("layer_file", "first").mapInArrow(_decode, _OUTPUT_TYPE), "shapefile-records")
    broken = read.where("problem is not null").groupBy("layer_file").agg(F.min("problem").alias("why"))
    degrees = F.when(F.col("projected"), project_geometry("geom", 3081, 4326)).otherwise(F.col("geom"))
    shapes = read.join(broken, "layer_file", "left_anti").select(
        "layer_file", "record", "attributes", F.lit(4326).alias("srid"), degrees.alias("geom"), "problem"
    )
    return shapes.unionByName(broken.select("layer_file", F.col("why").alias("problem")), allowMissingColumns=True)
