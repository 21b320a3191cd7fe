"""Walking areas and outlines on small made-up points, and the comparison of two deliveries."""

import json
import math
import random
from collections import Counter

from doorgap.operators import areas
from doorgap.plans import jobs, reports
from doorgap.plans.deliveries import EarlierTables, coverage_change
from doorgap.plans.linkage import LinkageJob
from doorgap.sources.store import Store
from doorgap.sources.tables import Tables


def _cut(homes, turf, most):
    """Plain version: (address, x, y) rows of one area, cut in two as long as they are too many."""
    if len(homes) <= most:
        return {h[0]: (turf, len(homes)) for h in homes}
    wide, high = (max(h[i] for h in homes) - min(h[i] for h in homes) for i in (1, 2))
    ordered = sorted(homes, key=lambda h: (h[1] if wide >= high else h[2], h[0]))
    half = -(-len(homes) // 2)
    return _cut(ordered[:half], turf + "a", most) | _cut(ordered[half:], turf + "b", most)


def test_walking_areas(spark):
    rng = random.Random(3)
    homes = {p: [(f"{i} {p} ST", float(rng.randrange(9)), float(rng.randrange(30))) for i in range(n)] for p, n in
             {"1001": 61, "1002": 5, "1003": 6, "É4": 23}.items()}
    rows = [(a, p, x, y) for p, own in homes.items() for a, x, y in own]
    df = spark.createDataFrame(rows, "oa_street_address string, cntyvtd string, x_3081 double, y_3081 double")
    got = areas.walking_areas(df, Store.fresh(spark, "test-turfs"), 5).collect()
    want = {}
    for p, own in homes.items():
        want |= _cut(own, f"{p}-", 5)
    assert {r.oa_street_address: (r.turf, r.n_homes) for r in got} == want and len(got) == len(rows)
    assert areas.walking_areas(df.limit(0), Store.fresh(spark, "test-turfs"), 5).count() == 0


def test_outlines_merge_partial_hulls(spark):
    rng = random.Random(4)
    points = {1: [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(200)], 2: [(0.0, float(i)) for i in range(30)],
              3: [(2.0, 2.0)] * 12, 4: [(float(x), float(y)) for x in range(5) for y in range(5)]}
    df = spark.createDataFrame([(k, x, y) for k, own in points.items() for x, y in own], "label long, x double, y double")
    rings = {r.label: [(p.x, p.y) for p in r.outline[0][0]] for r in areas.outlines(df, Store.fresh(spark, "test-hulls"), 20).collect()}
    assert rings[2] == [(0.0, 0.0), (0.0, 29.0), (0.0, 0.0)] and rings[3] == [(2.0, 2.0)] * 2
    assert rings[4] == [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    ring = rings[1]
    assert ring[0] == ring[-1] and set(ring) <= set(points[1])
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):  # every point lies on one side of every edge
        assert all((bx - ax) * (y - ay) - (by - ay) * (x - ax) >= -1e-12 for x, y in points[1])


def test_coverage_change(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = LinkageJob(EarlierTables(spark, folder, "2026-02-15 00:00:00+00:00", "roll_cd25.tsv"), Store.fresh(spark, "before"))
    after = LinkageJob(Tables(spark, folder), Store.fresh(spark, "after"), earlier=before)
    rows = coverage_change(before, after).collect()
    old, new = ({r.oa_street_address: r.cntyvtd for r in job.run().collect()} for job in (before, after))
    removed, added = ({r.oa_street_address: r.cntyvtd for r in rows if r.change == c} for c in ("removed", "added"))
    assert len(rows) == len(removed) + len(added) and added
    assert removed == {a: p for a, p in old.items() if a not in new}
    assert {a: p for a, p in old.items() if a not in removed} | added == new
    assert {r.found_by for r in rows if r.change == "removed"} <= {"exact", "fuzzy", "nearby", None}
    assert not [r for r in rows if r.change == "added" and r.found_by]
    # what the first run looked up comes from the cache in the second
    asked = before.validation.where("source = 'lookup'").select("oa_street_address")
    assert after.validation.join(asked, "oa_street_address").where("source != 'cache'").isEmpty()
    # and its results equal a run of its own
    alone = jobs.homes_without_voters(spark, folder).select("oa_street_address", "cntyvtd").collect()
    assert {r.oa_street_address: r.cntyvtd for r in alone} == new


def test_maps(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    job = LinkageJob(tables, Store.fresh(spark, "test-maps"))
    homes = job.run().select("cntyvtd", "oa_lon", "oa_lat").collect()
    rows = reports.precinct_coverage_map(job).collect()
    assert len(rows) == tables.precincts().count() and sum(r.n_homes for r in rows) == len(homes)
    for r in rows:
        assert r.n_homes == sum(h.cntyvtd == r.cntyvtd for h in homes) <= r.n_addresses
        assert r.share == (r.n_homes / r.n_addresses if r.n_addresses else None)
        feature = json.loads(r.feature)
        assert feature["properties"] == {"cntyvtd": r.cntyvtd, "n_addresses": r.n_addresses, "n_homes": r.n_homes, "share": r.share}
        x, y = feature["geometry"]["coordinates"][0][0] if feature["geometry"]["type"] == "Polygon" else (-98, 30)
        assert -107 < x < -93 and 25 < y < 37

    want = Counter()
    for h in homes:
        for zoom in range(7, 17):
            cells, lat = 2 ** (zoom + 3), math.radians(h.oa_lat)
            x = math.floor(cells * (h.oa_lon + 180) / 360)
            y = math.floor(cells * (1 - math.log(math.tan(lat) + 1 / math.cos(lat)) / math.pi) / 2)
            want[zoom, x, y, x // 8, y // 8] += 1
    markers = reports.map_tiles(job).collect()
    assert {tuple(m)[:5]: m.n_homes for m in markers} == want
    one = next(m for m in markers if m.zoom == 7)
    tile = spark.read.text(job.store.path(f"map_tiles/zoom=7/tile_x={one.tile_x}/tile_y={one.tile_y}")).collect()
    assert len(tile) == sum((m.zoom, m.tile_x, m.tile_y) == (7, one.tile_x, one.tile_y) for m in markers)
