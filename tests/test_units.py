"""Single-operator cases on small rows built here, including odd ones."""

import math
import random

import pytest
from pyspark.sql import functions as F

from doorgap.functions import fuzzy, geometry, projection
from doorgap.functions.text import address_key, pad_precinct, standardize, street_line, zip_part
from doorgap.operators import clean, raster, spatial, stats
from doorgap.operators.linkage import keep_eligible_homes, split_by_score


def one(df):
    return [tuple(r) for r in df.collect()]


def test_standardize_rules_and_spaces(spark):
    df = spark.createDataFrame([("1 gmc dr",), ("1 OAK   ST",), ("9 county road 12",), ("5 Mc  Kinney",)], "s string")
    got = [r[0] for r in df.select(standardize("s")).collect()]
    # the rules run before squeezing, so "MC  K" keeps one space
    assert got == ["1 GMCDR", "1 OAK ST", "9 CR 12", "5 MC KINNEY"]


def test_address_key_blank_postcode_keeps_space(spark):
    df = spark.createDataFrame([("12", "Oak St", None), ("7", "highway  5", "78701")], "n string, s string, p string")
    got = [r[0] for r in df.select(address_key("n", "s", "p")).collect()]
    assert got == ["12 OAK ST ", "7 HWY 5 78701"]


def test_pad_precinct(spark):
    df = spark.createDataFrame([("101",), ("12345",), ("",), (None,)], "p string")
    got = [r[0] for r in df.select(pad_precinct("p")).collect()]
    assert got == ["0101", "12345", "0000", "0000"]


def test_split_address_zip(spark):
    df = spark.createDataFrame([("100 OAK ST 78701",), ("ABC",), ("ÑOÑO 78701",)], "k string")
    got = one(df.select(street_line("k"), zip_part("k")))
    assert got == [("100 OAK ST", "78701"), ("", "ABC"), ("ÑOÑO", "78701")]


def test_invalid_reasons_keep_odd_numbers(spark):
    rows = [("a", None, "OAK"), ("b", "", "OAK"), ("c", "0", "OAK"), ("d", "00", "OAK"), ("e", " 0", ""),
            ("f", "12", "  "), ("g", "12", None)]
    df = spark.createDataFrame(rows, "hash string, number string, street string")
    kept = sorted(r[0] for r in clean.drop_invalid_addresses(df).collect())
    assert kept == ["d", "f"]
    q = dict((r[0], r[1]) for r in clean.quarantine_invalid_addresses(df).select("hash", "reason").collect())
    assert q == {"a": "no_number", "b": "no_number", "c": "zero_number", "e": "no_street", "g": "no_street"}


def test_first_by_order_nulls_last(spark):
    rows = [("k", "f2", 1.0), ("k", "f1", None), ("k", "f1", 2.0), ("j", "f9", None)]
    df = spark.createDataFrame(rows, "key string, f string, lon double")
    got = sorted(one(clean.first_by_order(df, "key", ["f", "lon"])))
    assert got == [("j", "f9", None), ("k", "f1", 2.0)]


def test_suffix_rule_literal(spark):
    rows = [("1", "1", "ELM ST", "7"), ("2", "1", "HELM ST", "7"), ("3", "1", "", "7"),
            ("4", "1", "ELM ST", "8"), ("5", "2", "A_C", "7"), ("6", "2", "XABC", "7")]
    df = spark.createDataFrame(rows, "hash string, number string, street string, postcode string")
    kept = sorted(r[0] for r in clean.drop_suffix_duplicates(df).collect())
    # '' is a suffix of any street; '_' is a literal character, not a wildcard.
    assert kept == ["2", "4", "5", "6"]


def test_suffix_rule_compares_neighbours_only(spark):
    rows = [("1", "1", "ELM ST", "7"), ("2", "1", "ELM ST", "7"), ("3", "1", "HELM ST", "7"), ("4", "1", "OAK ST", "7"),
            ("5", None, "ELM ST", "7"), ("6", None, "HELM ST", "7"), ("7", "1", None, "7"), ("8", "1", "Ñ ST", "7"),
            ("9", "1", "AÑ ST", "7")]
    df = spark.createDataFrame(rows, "hash string, number string, street string, postcode string")
    kept = clean.drop_suffix_duplicates(df)
    # equal streets fall together; an unknown number or street equals no other
    assert sorted(r[0] for r in kept.collect()) == ["3", "4", "5", "6", "7", "9"]
    # no street is cut to the lengths of the others, which took a row for each length
    assert "Join" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_projection_examples(spark):
    df = spark.createDataFrame([(-100.0, 31 + 10 / 60), (-97.75, 30.25)], "lon double, lat double")
    x, y = projection.forward(F.col("lon"), F.col("lat"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    assert got[0].x == pytest.approx(1_000_000, abs=1e-6) and got[0].y == pytest.approx(1_000_000, abs=1e-6)
    assert got[1].x == pytest.approx(1216100.531, abs=1e-3) and got[1].y == pytest.approx(900783.749, abs=1e-3)
    lon, lat = projection.inverse(F.lit(1216100.531), F.lit(900783.749))
    back = spark.range(1).select(lon.alias("lon"), lat.alias("lat")).first()
    assert back.lon == pytest.approx(-97.75, abs=1e-8) and back.lat == pytest.approx(30.25, abs=1e-8)


def test_projection_round_trip_polygon(spark, data_dir):
    d = spark.read.parquet(f"{data_dir}/sf0.001/districts.parquet")
    there = geometry.project_geometry("geom", 4326, 3081)
    back = d.select("geom", geometry.project_geometry(there, 3081, 4326).alias("back"))
    worst = back.select(
        F.array_max(F.transform(F.arrays_zip(geometry.vertices("geom").alias("a"), geometry.vertices("back").alias("b")),
                                lambda z: F.greatest(F.abs(z["a"]["x"] - z["b"]["x"]), F.abs(z["a"]["y"] - z["b"]["y"])))).alias("e")
    ).agg(F.max("e")).first()[0]
    assert worst < 1e-8


SQUARE_WITH_HOLE = [[[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
                     [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]]


def _polys(spark, geoms):
    rows = [(k, [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in g]) for k, g in geoms]
    return spark.createDataFrame(rows, f"k string, geom {geometry.GEOMETRY_TYPE}")


@pytest.mark.parametrize("bands", [None, 1, 3, 50])
def test_point_in_polygon_holes_and_edges(spark, bands):
    polys = _polys(spark, [("sq", SQUARE_WITH_HOLE)])
    pts = spark.createDataFrame([(1, 3.0, 3.0), (2, 0.0, 2.0), (3, 4.0, 4.0), (4, 1.5, 1.5), (5, 1.0, 1.5),
                                 (6, 5.0, 5.0), (7, None, None)], "id int, x double, y double")
    idx = spatial.PolygonIndex.build(polys, "k", bands=bands)
    got = idx.locate(pts, "x", "y").select(
        "id", F.size(spatial.intersecting_keys("hits")).alias("i"), F.size(spatial.within_keys("hits")).alias("w")
    )
    res = {r.id: (r.i, r.w) for r in got.collect()}
    assert res == {1: (1, 1), 2: (1, 0), 3: (1, 0), 4: (0, 0), 5: (1, 0), 6: (0, 0), 7: (0, 0)}


def test_point_in_polygon_shuffle_mode_matches_broadcast(spark):
    geoms = [(f"c{i}{j}", [[[(float(i), float(j)), (i + 1.0, float(j)), (i + 1.0, j + 1.0), (float(i), j + 1.0),
                             (float(i), float(j))]]])
             for i in range(4) for j in range(4)]
    polys = _polys(spark, geoms)
    pts = spark.range(400).select(
        F.col("id"), ((F.col("id") % 20) * 0.2).alias("x"), ((F.col("id") / 20).cast("int") * 0.2).alias("y")
    )
    a = spatial.PolygonIndex.build(polys, "k")
    b = spatial.PolygonIndex.build(polys, "k", broadcast_limit=0)
    assert a.broadcast and not b.broadcast
    ra = sorted((r.id, tuple(sorted(r.k))) for r in a.locate(pts, "x", "y").select("id", spatial.intersecting_keys("hits").alias("k")).collect())
    rb = sorted((r.id, tuple(sorted(r.k))) for r in b.locate(pts, "x", "y").select("id", spatial.intersecting_keys("hits").alias("k")).collect())
    assert ra == rb
    # brute force: a point is in every cell whose closed square contains it
    for pid, keys in ra:
        x, y = (pid % 20) * 0.2, (pid // 20) * 0.2
        want = sorted(f"c{i}{j}" for i in range(4) for j in range(4) if i <= x <= i + 1 and j <= y <= j + 1)
        assert list(keys) == want, (pid, x, y)


def test_proximity_flag_inclusive(spark):
    pts = spark.createDataFrame([("a", 0.0, 0.0), ("b", 100.0, 100.0), ("c", None, None)], "k string, x double, y double")
    o1 = spark.createDataFrame([(6.0, 8.0), (None, None)], "ox double, oy double")
    o2 = spark.createDataFrame([(6.0, 8.001), (106.0, 108.0)], "ox double, oy double")
    f1 = dict(one(spatial.within_distance_flag(pts, o1, "x", "y", "ox", "oy", 10.0).select("k", "flag")))
    f2 = dict(one(spatial.within_distance_flag(pts, o2, "x", "y", "ox", "oy", 10.0).select("k", "flag")))
    assert f1 == {"a": 1, "b": 0, "c": 0}
    assert f2 == {"a": 0, "b": 1, "c": 0}


def test_kth_nearest_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    pts = [(str(i), rnd.random() * 100, rnd.random() * 100) for i in range(60)]
    pts += [("d1", 50.0, 50.0), ("d2", 50.0, 50.0), ("d3", 50.0, 50.0)]
    df = spark.createDataFrame(pts, "k string, x double, y double")
    for k in (1, 4, 10):
        got = dict(one(spatial.kth_nearest_distance(df, "k", "x", "y", df, "x", "y", k=k, start_cell=0.5)))
        for key, x, y in pts:
            d = sorted(math.hypot(x - a, y - b) for _, a, b in pts)
            assert got[key] == pytest.approx(d[k - 1]), (k, key)
    few = spark.createDataFrame(pts[:3], "k string, x double, y double")
    assert all(v is None for _, v in one(spatial.kth_nearest_distance(few, "k", "x", "y", few, "x", "y", k=10)))


def test_best_of_many_is_found_with_few_comparisons(monkeypatch):
    rng = random.Random(5)
    words = ["OAK", "CEDAR", "ELM", "MILL", "N", "RIDGE", "ST", "AVE", "É", "COUNTY ROAD 18"]

    def street(most):
        return " ".join(["12", *rng.choices(words, k=rng.randint(0, most)), "78701"])

    groups = [([street(5) for _ in range(60)], [street(5) for _ in range(80)]), ([street(40), ""], [street(40), "", street(3)])]
    expected = []
    for texts, candidates in groups:
        for t in texts:
            rank, best = max((fuzzy.ratio_py(c, t), c) for c in candidates)
            expected.append((best, rank) if rank >= 0.6 else (None, None))
    compared = []

    class Counted(fuzzy.SequenceMatcher):
        def ratio(self):
            compared.append(1)
            return super().ratio()

    together = fuzzy.ratios
    monkeypatch.setattr(fuzzy, "SequenceMatcher", Counted)
    monkeypatch.setattr(fuzzy, "ratios", lambda a, b: compared.extend(a) or together(a, b))
    assert fuzzy._best_in_groups(groups, 0.6) == expected
    assert len(compared) < 5 * len(expected)  # of 4806 pairs


def test_ratios_of_many_pairs_equal_difflib():
    rng = random.Random(8)
    for most, letters in ((6, "AB"), (30, "ABCDE 12"), (12, "É\U0001f600AÑ\0\1"), (300, "ABC")):
        a, b = (["".join(rng.choices(letters, k=rng.randint(0, most))) for _ in range(200)] for _ in range(2))
        assert fuzzy.ratios(a, b).tolist() == [fuzzy.ratio_py(x, y) for x, y in zip(a, b)]


def test_few_pairs_of_a_dense_block_are_compared(monkeypatch):
    rng = random.Random(9)
    names = ["".join(rng.choices("AEIOUBCDLMNRST", k=rng.randint(4, 9))) for _ in range(40)]
    candidates = sorted({f"12 {rng.choice(names)} {rng.choice(names)} {rng.choice(['ST', 'DR'])} 78701" for _ in range(200)})
    texts = [f"12 {rng.choice(names)} {rng.choice(['ST', 'AVE'])} 78701" for _ in range(100)]
    expected = [max((fuzzy.ratio_py(c, t), c) for c in candidates) for t in texts]
    compared, plain = [], fuzzy.ratios
    monkeypatch.setattr(fuzzy, "ratios", lambda a, b: compared.extend(a) or plain(a, b))
    assert fuzzy._best_in_groups([(texts, candidates)], 0.0) == [(c, rank) for rank, c in expected]
    assert len(compared) < 8 * len(texts)  # of 200 pairs each


def test_long_blocks_are_compared_in_lists(spark):
    from doorgap.operators.linkage import LIST_TEXTS, fuzzy_best_match

    n = 3 * LIST_TEXTS
    voters = spark.range(n).selectExpr("'5' vf_street_no", "'78701' vf_zip5", "concat('5 OAK ', id, ' 78701') vf_street_address")
    homes = spark.range(n).selectExpr("'5' oa_number", "'78701' oa_postcode", "concat('5 OAK ', id, ' 78701') oa_street_address")
    best = fuzzy_best_match(voters, homes)
    assert best.count() == best.where("fuzzy_match = vf_street_address and fuzzy_score = 1").count() == n


def test_fuzzy_ratio_direction_and_ties(spark):
    assert fuzzy.ratio_py("TIDE", "DIET") == 0.25 and fuzzy.ratio_py("DIET", "TIDE") == 0.5
    df = spark.createDataFrame([("TIDE", "DIET")], "a string, b string")
    r = df.select(fuzzy.ratio(F.col("a"), F.col("b")), fuzzy.ratio(F.col("b"), F.col("a"))).first()
    assert tuple(r) == (0.25, 0.5)
    from doorgap.operators.linkage import fuzzy_best_match

    voters = spark.createDataFrame([("5", "78701", "5 OAK 78701")], "vf_street_no string, vf_zip5 string, vf_street_address string")
    addrs = spark.createDataFrame([("5", "78701", "5 N OAK 78701"), ("5", "78701", "5 S OAK 78701"), ("6", "78701", "6 OAK 78701")],
                                  "oa_number string, oa_postcode string, oa_street_address string")
    best = fuzzy_best_match(voters, addrs).first()
    assert best.fuzzy_match == "5 S OAK 78701" and best.fuzzy_score == pytest.approx(0.916667, abs=1e-6)
    lonely = spark.createDataFrame([("9", "78701", "9 OAK 78701")], "vf_street_no string, vf_zip5 string, vf_street_address string")
    none = fuzzy_best_match(lonely, addrs).first()
    assert (none.fuzzy_match, none.fuzzy_score) == ("", 0.0)


def test_split_threshold_unrounded(spark):
    df = spark.createDataFrame([(13 / 15,), (0.867,), (0.0,)], "fuzzy_score double")
    assert [r[0] for r in split_by_score(df).select("decision").collect()] == ["geocode", "accept", "geocode"]


def test_eligibility_nulls_do_not_delete(spark):
    rows = [("a", None, None, None, 0), ("b", "invalid", None, None, 0), ("c", "Commercial", "N", "Y", 0),
            ("d", "Residential", "Y", "Y", 0), ("e", "Residential", "N", "N", 0), ("f", "Residential", "N", "Y", 1),
            ("g", "Residential", None, "N", 0), ("h", "Residential", "N", "Y", 0)]
    df = spark.createDataFrame(rows, "k string, residential string, vacant string, active string, join_mask int")
    assert sorted(r[0] for r in keep_eligible_homes(df).collect()) == ["a", "h"]


def test_cluster_stats_and_histogram(spark):
    sizes = spark.createDataFrame([(i, s) for i, s in enumerate([10, 12, 15, 81, 90])], "label long, size long")
    st = stats.cluster_size_stats(sizes).first()
    assert (st.max_size, st.n_large) == (90, 2)
    assert st.mean_size == pytest.approx(41.6) and st.std_size == pytest.approx(35.992221, abs=1e-6)
    h = stats.cluster_size_histogram(sizes).orderBy("bin").collect()
    assert [r.lower for r in h] == pytest.approx([10, 30, 50, 70]) and h[-1].upper == pytest.approx(90)
    assert [r["count"] for r in h] == [3, 0, 0, 2]
    same = spark.createDataFrame([(0, 7), (1, 7)], "label long, size long")
    h1 = stats.cluster_size_histogram(same).collect()
    assert [(r.lower, r.upper, r["count"]) for r in h1] == [(6.5, 7.5, 2)]


def test_density_grid_examples(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (2.0, 2.0), (2.0, 2.0)], "x double, y double")
    g = sorted(one(raster.density_grid(pts, "x", "y", 2, 2)))
    assert g == [(0, 0, 2), (1, 1, 3)]
    eq = spark.createDataFrame([(3.0, 3.0), (3.0, 3.0)], "x double, y double")
    assert one(raster.density_grid(eq, "x", "y", 2, 2)) == [(1, 1, 2)]


def test_log_and_smooth(spark):
    g = spark.createDataFrame([(0, 0, 1), (1, 1, 2)], "row int, col int, count long")
    logged = dict(((r.row, r.col), r.value) for r in raster.log_density(g).collect())
    assert logged[(0, 0)] == 0.0 and logged[(1, 1)] == pytest.approx(0.693147, abs=1e-6)
    one_cell = spark.createDataFrame([(20, 20, 1.0)], "row int, col int, value double")
    s = raster.gaussian_smooth(one_cell, 41, 41, 1.5)
    vals = dict(((r.row, r.col), r.value) for r in s.collect())
    assert vals[(20, 20)] == pytest.approx(0.070737, abs=1e-6)
    assert sum(vals.values()) == pytest.approx(1.0)
    const = spark.range(8 * 9).select((F.col("id") / 9).cast("int").alias("row"), (F.col("id") % 9).cast("int").alias("col"),
                                      F.lit(2.5).alias("value"))
    out = raster.gaussian_smooth(const, 8, 9, 1.5).collect()
    assert len(out) == 72 and all(r.value == pytest.approx(2.5) for r in out)


def test_smooth_matches_dense_edge_padded_convolution(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    dense = np.zeros((12, 15))
    for r, c in [(0, 0), (0, 14), (11, 7), (5, 5), (3, 0), (11, 14)]:
        dense[r, c] = rng.random() + 0.1
    rows = [(int(r), int(c), float(dense[r, c])) for r, c in zip(*np.nonzero(dense))]
    g = spark.createDataFrame(rows, "row int, col int, value double")
    w = np.array(raster.gaussian_weights(1.5))
    rad = (len(w) - 1) // 2
    padded = np.pad(dense, rad, mode="edge")
    tmp = np.array([[np.dot(w, padded[i - rad:i + rad + 1, j]) for j in range(padded.shape[1])] for i in range(rad, rad + 12)])
    want = np.array([[np.dot(w, tmp[i, j - rad:j + rad + 1]) for j in range(rad, rad + 15)] for i in range(12)])
    got = np.zeros_like(want)
    for r in raster.gaussian_smooth(g, 12, 15, 1.5).collect():
        got[r.row, r.col] = r.value
    assert np.allclose(got, want, atol=1e-12)


def test_colour_table_anchors(spark):
    t = {r.idx: (r.r, r.g, r.b, r.a) for r in raster.colour_table(spark).collect()}
    assert t[0] == (0.0, 0.0, 0.5, 1.0)
    assert t[255] == pytest.approx((0.5, 0.0, 0.0, 1.0))
    g = spark.createDataFrame([(0, 0, 2.0), (1, 1, 0.5)], "row int, col int, value double")
    px = {(r.pixel_row, r.pixel_col): (r.r, r.g, r.b) for r in raster.colorize_grid(g, 2, 2).collect()}
    assert len(px) == 4
    assert px[(1, 0)] == pytest.approx(t[255][:3])
    assert px[(0, 1)] == pytest.approx(t[128][:3])
    assert px[(0, 0)] == (0.0, 0.0, 0.5)


def test_wkt_and_geojson(spark):
    import json

    two = [[[(0.5, 0.25), (1.0, 0.0), (1.0, 1.0), (0.5, 0.25)]], [[(5.0, 5.0), (6.0, 5.0), (6.0, 6.0), (5.0, 5.0)]]]
    polys = _polys(spark, [("sq", SQUARE_WITH_HOLE), ("two", two)])
    w = dict(one(polys.select("k", geometry.to_wkt("geom", 4326))))
    assert w["sq"] == ("SRID=4326;POLYGON ((0.0 0.0, 4.0 0.0, 4.0 4.0, 0.0 4.0, 0.0 0.0), "
                       "(1.0 1.0, 2.0 1.0, 2.0 2.0, 1.0 2.0, 1.0 1.0))")
    assert w["two"].startswith("SRID=4326;MULTIPOLYGON (((0.5 0.25")
    feats = dict(one(polys.select("k", geometry.to_geojson_feature("geom", F.struct(F.col("k").alias("geoid"))))))
    f = json.loads(feats["two"])
    assert f["type"] == "Feature" and f["geometry"]["type"] == "MultiPolygon"
    assert f["geometry"]["coordinates"][1][0][2] == [6.0, 6.0]
    assert json.loads(feats["sq"])["geometry"]["type"] == "Polygon"


def test_plain_number_round_trips(spark):
    vals = [-97.75, 1216100.5310047735, 12345678.9, 1.5e-7, 0.0, -3.0e9]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = [r[0] for r in df.select(geometry.plain_number(F.col("v"))).collect()]
    assert all("E" not in s and "e" not in s for s in out)
    assert [float(s) for s in out][:5] == vals[:5]
