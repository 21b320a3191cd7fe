"""The whole linkage job against a brute-force DuckDB statement of it.

The fuzzy score is ``difflib`` registered as a DuckDB function; point in
polygon and the 10 m mask are tested against every edge and every voter.
"""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark, same
from doorgap.functions.fuzzy import ratio_py
from doorgap.plans import oracles
from doorgap.plans.linkage import LinkageJob
from doorgap.sources.store import Store
from doorgap.sources.tables import Tables

X3081, Y3081 = oracles._forward("lon", "lat")

PIPELINE = f"""
WITH {oracles._CLIPPED},
lv AS (SELECT * FROM voters v WHERE NOT EXISTS (
        SELECT 1 FROM clipped c WHERE v.vf_street_address = upper(c.oa_street_address))),
la AS (SELECT * FROM clipped c WHERE NOT EXISTS (
        SELECT 1 FROM voters v WHERE v.vf_street_address = upper(c.oa_street_address))),
ex AS (SELECT v.vf_vanid, v.vf_roll_file, v.vf_street_address, c.oa_lon AS lon, c.oa_lat AS lat
       FROM voters v JOIN clipped c ON v.vf_street_address = upper(c.oa_street_address)),
t AS (SELECT DISTINCT vf_street_no, vf_zip5, vf_street_address FROM lv),
cand AS (SELECT t.*, la.oa_street_address AS cand, ratio(la.oa_street_address, t.vf_street_address) AS r
         FROM t JOIN la ON la.oa_number = t.vf_street_no AND la.oa_postcode = t.vf_zip5),
bm AS (SELECT vf_street_no, vf_zip5, vf_street_address, arg_max(cand, (r, cand)) AS m FROM cand WHERE r >= 0.6
       GROUP BY ALL),
best AS (SELECT t.*, coalesce(bm.m, '') AS fuzzy_match,
                CASE WHEN bm.m IS NULL THEN 0.0 ELSE ratio(t.vf_street_address, bm.m) END AS fuzzy_score
         FROM t LEFT JOIN bm USING (vf_street_no, vf_zip5, vf_street_address)),
scored AS (SELECT lv.vf_vanid, lv.vf_roll_file, lv.vf_street_address, best.fuzzy_match, best.fuzzy_score,
                  CASE WHEN best.fuzzy_score >= 0.867 THEN 'accept' ELSE 'geocode' END AS decision
           FROM lv JOIN best USING (vf_street_no, vf_zip5, vf_street_address)),
links AS (SELECT s.*, la.oa_lon AS lon, la.oa_lat AS lat FROM scored s
          JOIN la ON la.oa_street_address = s.fuzzy_match WHERE s.decision = 'accept'),
still AS (SELECT * FROM la WHERE oa_street_address NOT IN (SELECT fuzzy_match FROM links)),
vkeys AS (SELECT DISTINCT oa_street_address AS k FROM still),
vcache AS (SELECT k, r.residential, r.vacant, r.active FROM (
             SELECT oa_street_address AS k,
                    arg_min(struct_pack(residential := residential, vacant := vacant, active := active), cached_at) AS r
             FROM validation_cache GROUP BY 1)),
vlook AS (SELECT k.k, bool_or(r.status = 'error') AS err,
                 (arg_min(struct_pack(v := r.rdi), (r.candidate_index, -epoch_us(r.responded_at))) FILTER (WHERE r.status = 'ok')).v AS rdi,
                 (arg_min(struct_pack(v := r.vacant), (r.candidate_index, -epoch_us(r.responded_at))) FILTER (WHERE r.status = 'ok')).v AS vacant,
                 (arg_min(struct_pack(v := r.active), (r.candidate_index, -epoch_us(r.responded_at))) FILTER (WHERE r.status = 'ok')).v AS active,
                 count(r.status) FILTER (WHERE r.status = 'ok') AS n_ok
          FROM vkeys k LEFT JOIN lookup_responses r
            ON r.street_line = substr(k.k, 1, greatest(length(k.k) - 6, 0)) AND r.zip_code = right(k.k, 5)
          WHERE k.k NOT IN (SELECT k FROM vcache) GROUP BY k.k),
validation AS (
  SELECT k, residential, vacant, active FROM vcache WHERE k IN (SELECT k FROM vkeys)
  UNION ALL
  SELECT k, CASE WHEN coalesce(err, false) OR n_ok = 0 THEN 'invalid' ELSE rdi END,
         CASE WHEN coalesce(err, false) OR n_ok = 0 THEN NULL ELSE vacant END,
         CASE WHEN coalesce(err, false) OR n_ok = 0 THEN NULL ELSE active END FROM vlook),
gkeys AS (SELECT DISTINCT vf_street_address AS k FROM scored WHERE decision = 'geocode'),
gcache AS (SELECT k, r.lon, r.lat FROM (
             SELECT vf_street_address AS k, arg_min(struct_pack(lon := ss_lon, lat := ss_lat), cached_at) AS r
             FROM geocode_cache GROUP BY 1)),
glook AS (SELECT k.k, bool_or(r.status = 'error') AS err,
                 (arg_min(struct_pack(v := r.longitude), (r.candidate_index, -epoch_us(r.responded_at))) FILTER (WHERE r.status = 'ok')).v AS lon,
                 (arg_min(struct_pack(v := r.latitude), (r.candidate_index, -epoch_us(r.responded_at))) FILTER (WHERE r.status = 'ok')).v AS lat
          FROM gkeys k LEFT JOIN lookup_responses r
            ON r.street_line = substr(k.k, 1, greatest(length(k.k) - 6, 0)) AND r.zip_code = right(k.k, 5)
          WHERE k.k NOT IN (SELECT k FROM gcache) GROUP BY k.k),
geo AS (SELECT k, lon, lat FROM gcache WHERE k IN (SELECT k FROM gkeys)
        UNION ALL SELECT k, CASE WHEN coalesce(err, false) THEN NULL ELSE lon END,
                            CASE WHEN coalesce(err, false) THEN NULL ELSE lat END FROM glook),
located AS (
  SELECT vf_vanid, vf_roll_file, vf_street_address, 'exact' AS match_method, lon, lat FROM ex
  UNION ALL SELECT vf_vanid, vf_roll_file, vf_street_address, 'fuzzy', lon, lat FROM links
  UNION ALL SELECT s.vf_vanid, s.vf_roll_file, s.vf_street_address, 'geocoded',
                   CASE WHEN g.lon IS NOT NULL AND g.lat IS NOT NULL THEN g.lon END,
                   CASE WHEN g.lon IS NOT NULL AND g.lat IS NOT NULL THEN g.lat END
            FROM scored s LEFT JOIN geo g ON g.k = s.vf_street_address WHERE s.decision = 'geocode'),
vpts AS (SELECT DISTINCT {X3081} AS x, {Y3081} AS y FROM located WHERE lon IS NOT NULL AND lat IS NOT NULL),
apts AS (SELECT oa_street_address, {X3081.replace('lon', 'oa_lon').replace('lat', 'oa_lat')} AS x,
                {Y3081.replace('lon', 'oa_lon').replace('lat', 'oa_lat')} AS y FROM still),
masked AS (SELECT DISTINCT a.oa_street_address FROM apts a JOIN vpts v
           ON v.x BETWEEN a.x - 10 AND a.x + 10 AND v.y BETWEEN a.y - 10 AND a.y + 10
           WHERE (a.x - v.x) * (a.x - v.x) + (a.y - v.y) * (a.y - v.y) <= 100),
eligible AS (
  SELECT s.*, a.x, a.y, CASE WHEN s.oa_street_address IN (SELECT * FROM masked) THEN 1 ELSE 0 END AS join_mask,
         v.residential, v.vacant, v.active
  FROM still s JOIN apts a USING (oa_street_address) LEFT JOIN validation v ON v.k = s.oa_street_address
  WHERE NOT (coalesce(v.residential <> 'Residential', false) OR s.oa_street_address IN (SELECT * FROM masked)
             OR coalesce(v.active = 'N', false) OR coalesce(v.vacant = 'Y', false))),
{oracles._edges('precincts', 'cntyvtd')}, {oracles._hits('eligible', 'oa_street_address', 'x', 'y', 'precincts')},
inside AS (SELECT pid, min(k) FILTER (WHERE inside AND NOT on_edge) AS cntyvtd FROM hits_precincts
           GROUP BY pid HAVING bool_or(inside AND NOT on_edge) AND NOT bool_or(on_edge))
"""

FINAL_SQL = PIPELINE + """
SELECT e.x AS x_3081, e.y AS y_3081, e.oa_lon, e.oa_lat, e.oa_number, e.oa_postcode, e.oa_street_address,
       e.oa_street, e.join_mask, e.residential, e.vacant, e.active, i.cntyvtd
FROM eligible e JOIN inside i ON i.pid = e.oa_street_address"""

LOCATED_SQL = PIPELINE + "SELECT * FROM located"
STILL_SQL = PIPELINE + "SELECT oa_street_address, oa_number, oa_street, oa_postcode, oa_lon, oa_lat FROM still"
SPLIT_SQL = PIPELINE + "SELECT * FROM scored"


@pytest.fixture(scope="module")
def con(data_dir):
    c = duck(f"{data_dir}/sf0.01")
    c.create_function("ratio", ratio_py, ["VARCHAR", "VARCHAR"], "DOUBLE")
    return c


@pytest.fixture(scope="module")
def job(spark, data_dir):
    return LinkageJob(Tables(spark, f"{data_dir}/sf0.01"), Store.fresh(spark, "oracle"))


@pytest.mark.parametrize("stage,sql", [
    ("decided", SPLIT_SQL),
    ("still_unmatched", STILL_SQL),
    ("located", LOCATED_SQL),
    ("final_homes", FINAL_SQL),
])
def test_stage_equals_brute_force(job, con, stage, sql):
    df = getattr(job, stage)
    cols = [c for c in rows_cols(stage, df.columns)]
    a = rows_of_spark(df, cols)
    b = rows_of_duck(con, sql, cols)
    assert same(a, b), diff(a, b)


def rows_cols(stage, columns):
    if stage == "decided":
        return ["vf_vanid", "vf_roll_file", "vf_street_address", "fuzzy_match", "fuzzy_score", "decision"]
    if stage == "still_unmatched":
        return ["oa_street_address", "oa_number", "oa_street", "oa_postcode", "oa_lon", "oa_lat"]
    return columns


FINAL_CTE = PIPELINE + """,
final AS (
  SELECT e.x AS x_3081, e.y AS y_3081, e.oa_lon, e.oa_lat, e.oa_number, e.oa_postcode, e.oa_street_address,
         e.oa_street, e.join_mask, e.residential, e.vacant, e.active, i.cntyvtd
  FROM eligible e JOIN inside i ON i.pid = e.oa_street_address),
exkeys AS (SELECT DISTINCT oa_street_address FROM clipped c
           WHERE EXISTS (SELECT 1 FROM voters v WHERE v.vf_street_address = upper(c.oa_street_address)))
"""

REPORTS = {
    "coverage_by_zip": FINAL_CTE + """
        SELECT c.oa_postcode, count(*)::BIGINT AS n_addresses,
               count(*) FILTER (WHERE c.oa_street_address IN (SELECT * FROM exkeys))::BIGINT AS n_exact,
               count(*) FILTER (WHERE c.oa_street_address NOT IN (SELECT * FROM exkeys)
                                AND c.oa_street_address IN (SELECT fuzzy_match FROM links))::BIGINT AS n_fuzzy,
               coalesce(max(f.n), 0)::BIGINT AS n_final,
               coalesce(max(f.n), 0) / count(*) AS share_final
        FROM clipped c LEFT JOIN (SELECT oa_postcode, count(*) AS n FROM final GROUP BY 1) f USING (oa_postcode)
        GROUP BY c.oa_postcode""",
    "voter_match_methods": FINAL_CTE + """
        SELECT vf_roll_file, CASE WHEN match_method = 'geocoded' AND (lon IS NULL OR lat IS NULL) THEN 'unlocated'
                                  ELSE match_method END AS method, count(*)::BIGINT AS n_voters
        FROM located GROUP BY ALL""",
    "voters_per_address": FINAL_CTE + """
        SELECT a AS oa_street_address, count(*)::BIGINT AS n_links, count(DISTINCT vf_vanid)::BIGINT AS n_voters,
               count(*) FILTER (WHERE e)::BIGINT AS n_exact
        FROM (SELECT c.oa_street_address AS a, v.vf_vanid, true AS e FROM voters v
              JOIN clipped c ON v.vf_street_address = upper(c.oa_street_address)
              UNION ALL SELECT fuzzy_match, vf_vanid, false FROM links) GROUP BY 1""",
    "unmatched_homes_by_precinct": FINAL_CTE + "SELECT cntyvtd, count(*)::BIGINT AS n_homes FROM final GROUP BY 1",
    "top_unmatched_streets": FINAL_CTE + """
        SELECT oa_postcode, rnk::INT AS rank, oa_street, n_homes FROM (
          SELECT oa_postcode, oa_street, count(*)::BIGINT AS n_homes,
                 row_number() OVER (PARTITION BY oa_postcode ORDER BY count(*) DESC, oa_street) AS rnk
          FROM final GROUP BY 1, 2) WHERE rnk <= 10""",
    "count_voter_addresses": FINAL_CTE + """
        SELECT count(DISTINCT vf_street_address)::BIGINT AS n_addresses, count(*)::BIGINT AS n_voters
        FROM located WHERE lon IS NOT NULL AND lat IS NOT NULL""",
    "nearest_voter_distance": FINAL_CTE + """
        SELECT f.oa_street_address, min(sqrt((f.x_3081 - v.x) ^ 2 + (f.y_3081 - v.y) ^ 2)) AS nearest_m
        FROM final f, vpts v GROUP BY 1""",
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_equals_brute_force(job, con, name):
    from doorgap.plans import reports

    df = getattr(reports, name)(job)
    a = rows_of_spark(df, df.columns)
    b = rows_of_duck(con, REPORTS[name], df.columns)
    assert same(a, b), diff(a, b)


def test_density_grid_equals_edges(job, con):
    from doorgap.plans import reports

    sql = FINAL_CTE.replace("final AS (", "unused AS (") + """,
    pts AS (SELECT oa_lon AS x, oa_lat AS y FROM eligible),
    ext AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS x0,
                   CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS x1,
                   CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS y0,
                   CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS y1 FROM pts),
    grows AS (SELECT range AS k FROM range(1000)), gcols AS (SELECT range AS k FROM range(1500)),
    binned AS (
      SELECT (SELECT max(k) FROM grows, ext WHERE ext.y0 + k * ((ext.y1 - ext.y0) / 1000) <= p.y) AS row,
             (SELECT max(k) FROM gcols, ext WHERE ext.x0 + k * ((ext.x1 - ext.x0) / 1500) <= p.x) AS col
      FROM pts p)
    SELECT row::INT AS row, col::INT AS col, count(*)::BIGINT AS count FROM binned GROUP BY 1, 2"""
    df = reports.density_grid(job)
    a = rows_of_spark(df, ["row", "col", "count"])
    b = rows_of_duck(con, sql, ["row", "col", "count"])
    assert same(a, b), diff(a, b)


CONFLICTS_SQL = FINAL_CTE + f""",
lv_pts AS (SELECT row_number() OVER () AS rid, l.*, {X3081} AS x, {Y3081} AS y FROM located l
           WHERE lon IS NOT NULL AND lat IS NOT NULL AND match_method IN ('exact', 'fuzzy')),
{oracles._hits('lv_pts', 'rid', 'x', 'y', 'precincts').replace('tests_precincts', 'vt').replace('part_hits_precincts', 'vph').replace('hits_precincts', 'vh')},
vin AS (SELECT pid, min(k) FILTER (WHERE inside AND NOT on_edge) AS cntyvtd FROM vh
        GROUP BY pid HAVING bool_or(inside AND NOT on_edge) AND NOT bool_or(on_edge)),
pv AS (SELECT DISTINCT {oracles._b('vanid')} AS vf_vanid, {oracles._b('roll_file')} AS vf_roll_file,
              {oracles._std(oracles._join('street_no', 'street_prefix', 'street_name', 'street_type', 'zip5'))}
                AS vf_street_address,
              c.county_code || {oracles._pad4('v.precinct_name')} AS vf_cntyvtd
       FROM voter_rolls v LEFT JOIN county_codes c ON v.county_name = c.county_name)
SELECT l.vf_vanid, l.vf_roll_file, pv.vf_cntyvtd, vin.cntyvtd AS point_cntyvtd
FROM lv_pts l LEFT JOIN vin ON vin.pid = l.rid
LEFT JOIN pv USING (vf_vanid, vf_roll_file, vf_street_address)
WHERE pv.vf_cntyvtd IS NULL OR vin.cntyvtd IS NULL OR pv.vf_cntyvtd <> vin.cntyvtd"""


def test_precinct_key_conflicts(job, con):
    from doorgap.plans import reports

    df = reports.precinct_key_conflicts(job)
    a = rows_of_spark(df, df.columns)
    b = rows_of_duck(con, CONFLICTS_SQL, df.columns)
    assert same(a, b), diff(a, b)


def test_compact_validation_cache(spark, data_dir, con):
    from doorgap.plans import jobs

    df = jobs.compact_validation_cache(spark, f"{data_dir}/sf0.01")
    cols = ["oa_street_address", "cached_at", "n_rows"]
    sql = """SELECT oa_street_address, min(cached_at) AS cached_at, count(*)::BIGINT AS n_rows
             FROM validation_cache GROUP BY 1"""
    a = rows_of_spark(df, cols)
    b = rows_of_duck(con, sql, cols)
    assert same(a, b), diff(a, b)
    # where the earliest row is unique, its values are kept
    unique_sql = """WITH m AS (SELECT oa_street_address, min(cached_at) AS t FROM validation_cache GROUP BY 1),
                         e AS (SELECT v.* FROM validation_cache v JOIN m ON v.oa_street_address = m.oa_street_address
                               AND v.cached_at = m.t),
                         u AS (SELECT oa_street_address FROM e GROUP BY 1 HAVING count(*) = 1)
                    SELECT e.oa_street_address, e.residential, e.ss_lon FROM e JOIN u USING (oa_street_address)"""
    keep = ["oa_street_address", "residential", "ss_lon"]
    want = rows_of_duck(con, unique_sql, keep)
    got = rows_of_spark(df, keep)
    assert not (want - got), diff(got, want)



DISTRICT_SQL = FINAL_CTE + f""",
{oracles._hits('final', 'oa_street_address', 'oa_lon', 'oa_lat', 'chosen').replace('tests_chosen', 'ft').replace('part_hits_chosen', 'fph').replace('hits_chosen', 'fh')}
SELECT k AS geoid, count(*)::BIGINT AS n_homes FROM fh WHERE intersects GROUP BY 1"""

LOOKUP_USE_SQL = FINAL_CTE + """
SELECT 'validation' AS service, 'cache' AS source, count(*)::BIGINT AS n_keys FROM vcache
  WHERE k IN (SELECT k FROM vkeys)
UNION ALL SELECT 'validation', CASE WHEN coalesce(err, false) THEN 'failed' ELSE 'lookup' END, count(*)
  FROM vlook GROUP BY 2
UNION ALL SELECT 'geocode', 'cache', count(*) FROM gcache WHERE k IN (SELECT k FROM gkeys)
UNION ALL SELECT 'geocode', CASE WHEN coalesce(err, false) THEN 'failed' ELSE 'lookup' END, count(*)
  FROM glook GROUP BY 2"""


@pytest.mark.parametrize("name,sql", [("homes_by_district", DISTRICT_SQL), ("lookup_use", LOOKUP_USE_SQL)])
def test_added_reports(job, con, name, sql):
    from doorgap.plans import reports

    df = getattr(reports, name)(job)
    a = rows_of_spark(df, df.columns)
    b = rows_of_duck(con, sql, df.columns)
    b = type(b)({k: v for k, v in b.items() if not (k[-1] == 0)})
    assert same(a, b), diff(a, b)
