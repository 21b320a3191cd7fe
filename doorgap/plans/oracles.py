"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a brute-force statement of one job's result over the input
tables registered as views under their own names. The point-in-polygon tests
here compare every point with every polygon edge, with no grid, so they also
check the gridded index of :mod:`doorgap.operators.spatial`.
"""

from __future__ import annotations

from doorgap.functions.projection import EPSG_3081 as _P
from doorgap.functions.text import STREET_RULES


def _std(expr: str) -> str:
    out = f"upper({expr})"
    for search, repl in STREET_RULES:
        out = f"replace({out}, '{search}', '{repl}')"
    return f"regexp_replace({out}, ' {{2,}}', ' ', 'g')"


def _b(c: str) -> str:
    return f"coalesce({c}, '')"


def _join(*cols: str) -> str:
    return " || ' ' || ".join(_b(c) for c in cols)


def _pad4(c: str) -> str:
    return f"CASE WHEN length({_b(c)}) >= 4 THEN {_b(c)} ELSE lpad({_b(c)}, 4, '0') END"


def _forward(lon: str, lat: str) -> tuple[str, str]:
    e = _P.e
    phi = f"radians({lat})"
    t = f"(tan(pi() / 4 - {phi} / 2) / pow((1 - {e!r} * sin({phi})) / (1 + {e!r} * sin({phi})), {e / 2!r}))"
    rho = f"({_P.a * _P.big_f!r} * pow({t}, {_P.n!r}))"
    theta = f"({_P.n!r} * (radians({lon}) - radians({_P.lon0!r})))"
    x = f"({_P.false_easting!r} + {rho} * sin({theta}))"
    y = f"({_P.false_northing + _P.rho0!r} - {rho} * cos({theta}))"
    return x, y


def _edges(table: str, key: str) -> str:
    """Edges of every ring of every part: (k, pi, x1, y1, x2, y2)."""
    return f"""
    parts_{table} AS (
      SELECT {key} AS k, generate_subscripts(geom, 1) AS pi, unnest(geom) AS part FROM {table}),
    rings_{table} AS (
      SELECT k, pi, generate_subscripts(part, 1) AS ri, unnest(part) AS ring FROM parts_{table}),
    verts_{table} AS (
      SELECT k, pi, ri, generate_subscripts(ring, 1) AS vi, unnest(ring) AS v FROM rings_{table}),
    edges_{table} AS (
      SELECT * FROM (
        SELECT k, pi, v.x AS x1, v.y AS y1,
               lead(v.x) OVER (PARTITION BY k, pi, ri ORDER BY vi) AS x2,
               lead(v.y) OVER (PARTITION BY k, pi, ri ORDER BY vi) AS y2
        FROM verts_{table}) WHERE x2 IS NOT NULL)"""


def _hits(points: str, pid: str, px: str, py: str, table: str) -> str:
    """Per (point, polygon): intersects and on_edge, by brute force over all edges."""
    cross = f"((e.x2 - e.x1) * (p.{py} - e.y1) - (e.y2 - e.y1) * (p.{px} - e.x1))"
    return f"""
    tests_{table} AS (
      SELECT p.{pid} AS pid, e.k, e.pi,
             ((e.y1 > p.{py}) <> (e.y2 > p.{py})) AND (({cross} > 0) = (e.y2 > e.y1)) AS crosses,
             ({cross} = 0 AND p.{px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                          AND p.{py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
      FROM {points} p JOIN edges_{table} e
        ON p.{py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)),
    part_hits_{table} AS (
      SELECT pid, k, pi, sum(crosses::INT) % 2 = 1 AS inside, bool_or(on_edge) AS on_edge
      FROM tests_{table} GROUP BY pid, k, pi),
    hits_{table} AS (
      SELECT pid, k, bool_or(inside OR on_edge) AS intersects, bool_or(on_edge) AS on_edge,
             bool_or(inside) AS inside
      FROM part_hits_{table} GROUP BY pid, k)"""


LOAD_ADDRESS_POINTS_SQL = f"""
SELECT lon AS oa_lon, lat AS oa_lat, {_b('number')} AS oa_number, {_b('street')} AS oa_street,
       {_b('unit')} AS oa_unit, {_b('city')} AS oa_city, {_b('district')} AS oa_district,
       {_b('region')} AS oa_region, {_b('postcode')} AS oa_postcode, {_b('id')} AS oa_id,
       {_b('hash')} AS oa_hash, {_b('source_file')} AS oa_source_file
FROM address_points"""

_VOTER_COLS = [
    "vanid", "sex", "age", "street_prefix", "street_no", "street_name", "street_type", "apt_type",
    "apt_no", "city", "state", "zip5", "precinct_name", "county_name", "roll_file",
]

LOAD_VOTER_ROLLS_SQL = "SELECT " + ", ".join(f"{_b(c)} AS vf_{c}" for c in _VOTER_COLS) + " FROM voter_rolls"

NORMALIZE_COLUMNS_SQL = "SELECT " + ", ".join(f"{c} AS vf_{c}" for c in _VOTER_COLS) + " FROM voter_rolls"

DROP_INVALID_ADDRESSES_SQL = """
SELECT hash, number, street, postcode FROM address_points
WHERE coalesce(number, '') NOT IN ('', '0') AND coalesce(street, '') <> ''"""

QUARANTINE_INVALID_ADDRESSES_SQL = """
SELECT hash, number, street, source_file,
       CASE WHEN coalesce(number, '') = '' THEN 'no_number'
            WHEN number = '0' THEN 'zero_number'
            ELSE 'no_street' END AS reason
FROM address_points
WHERE coalesce(number, '') IN ('', '0') OR coalesce(street, '') = ''"""

ADDRESS_KEY_SQL = f"SELECT hash, {_std(_join('number', 'street', 'postcode'))} AS street_address FROM address_points"

STANDARDIZE_STREETS_SQL = f"SELECT hash, street, {_std(_b('street'))} AS street_std FROM address_points"

VOTER_KEYS_SQL = f"""
SELECT vanid, roll_file,
       upper({_join('street_no', 'street_prefix', 'street_name', 'street_type', 'zip5')}) AS street_address,
       upper({_join('street_no', 'street_name', 'street_type', 'zip5')}) AS street_address_no_prefix,
       {_join('street_no', 'street_name', 'zip5')} AS street_address_no_type
FROM voter_rolls"""

VOTER_FLAGS_SQL = """
SELECT vanid, roll_file, apt_type, 'y' AS residential,
       CASE WHEN length(coalesce(apt_type, '')) > 0 THEN 'y' ELSE 'n' END AS multi_unit
FROM voter_rolls"""

PRECINCT_KEY_SQL = f"""
SELECT v.vanid, v.roll_file, v.county_name, v.precinct_name, c.county_code || {_pad4('v.precinct_name')} AS cntyvtd
FROM voter_rolls v LEFT JOIN county_codes c ON v.county_name = c.county_name"""

SPLIT_ADDRESS_ZIP_SQL = """
SELECT oa_street_address,
       substr(oa_street_address, 1, greatest(length(oa_street_address) - 6, 0)) AS street_line,
       CASE WHEN length(oa_street_address) <= 5 THEN oa_street_address
            ELSE substr(oa_street_address, length(oa_street_address) - 4) END AS zip
FROM validation_cache"""

PREPARE_VOTERS_SQL = f"""
SELECT {", ".join(f"{_b('v.' + c)} AS vf_{c}" for c in _VOTER_COLS)},
       {_std(_join('v.street_no', 'v.street_prefix', 'v.street_name', 'v.street_type', 'v.zip5'))} AS vf_street_address,
       upper({_join('v.street_no', 'v.street_name', 'v.street_type', 'v.zip5')}) AS vf_street_address_no_prefix,
       {_join('v.street_no', 'v.street_name', 'v.zip5')} AS vf_street_address_no_type,
       'y' AS vf_residential,
       CASE WHEN length(coalesce(v.apt_type, '')) > 0 THEN 'y' ELSE 'n' END AS vf_multi_unit,
       c.county_code || {_pad4('v.precinct_name')} AS vf_cntyvtd
FROM voter_rolls v LEFT JOIN county_codes c ON v.county_name = c.county_name"""

SELECT_DISTRICTS_SQL = "SELECT geoid, namelsad FROM districts WHERE geoid IN ('4810', '4821', '4825')"

UNION_SOURCES_SQL = """
SELECT vanid, roll_file, street_no, zip5,
       (SELECT count(DISTINCT roll_file) FROM voter_rolls)::BIGINT AS n_sources
FROM voter_rolls"""

UNION_DISTINCT_SQL = "SELECT DISTINCT " + ", ".join(_VOTER_COLS[:-1]) + " FROM voter_rolls"

DUPLICATE_VOTER_LISTINGS_SQL = """
WITH r AS (SELECT vanid, count(*) AS n_rows, count(DISTINCT roll_file) AS n_files FROM voter_rolls GROUP BY vanid),
     v AS (SELECT vanid, count(*) AS n_variants FROM (SELECT DISTINCT """ + ", ".join(_VOTER_COLS[:-1]) + """
           FROM voter_rolls) GROUP BY vanid)
SELECT r.vanid, r.n_rows::BIGINT AS n_rows, r.n_files::BIGINT AS n_files, v.n_variants::BIGINT AS n_variants
FROM r JOIN v USING (vanid) WHERE r.n_rows > 1"""

POINT_EXTENT_SQL = """
SELECT count(*)::BIGINT AS n_points, min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM address_points WHERE lon IS NOT NULL AND lat IS NOT NULL"""

MAKE_POINTS_SQL = """
SELECT vf_street_address,
       CASE WHEN ss_lon IS NOT NULL AND ss_lat IS NOT NULL THEN {'x': ss_lon, 'y': ss_lat} END AS point
FROM geocode_cache"""

POLYGON_BOUNDS_SQL = """
SELECT geoid, list_min([v.x FOR v IN flatten(flatten(geom))]) AS min_x,
       list_min([v.y FOR v IN flatten(flatten(geom))]) AS min_y,
       list_max([v.x FOR v IN flatten(flatten(geom))]) AS max_x,
       list_max([v.y FOR v IN flatten(flatten(geom))]) AS max_y
FROM districts"""

_LABELS = """
labels AS (
  SELECT hash, CASE WHEN regexp_full_match(coalesce(any_value(postcode), ''), '[0-9]{5}')
                    THEN CAST(any_value(postcode) AS BIGINT) ELSE -1 END AS label
  FROM address_points WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY hash)"""

LABEL_COUNTS_SQL = f"""
WITH {_LABELS}
SELECT count(DISTINCT label)::BIGINT AS n_labels, count(*) FILTER (WHERE label = -1)::BIGINT AS n_noise,
       count(*)::BIGINT AS n_points FROM labels"""

CLUSTER_SIZES_SQL = f"""
WITH {_LABELS}
SELECT label, count(*)::BIGINT AS size FROM labels WHERE label > -1 GROUP BY label"""

CLUSTER_SIZE_STATS_SQL = f"""
WITH {_LABELS}, sizes AS (SELECT label, count(*) AS size FROM labels WHERE label > -1 GROUP BY label)
SELECT max(size)::BIGINT AS max_size, count(*) FILTER (WHERE size > 80)::BIGINT AS n_large,
       avg(size) AS mean_size, stddev_pop(size) AS std_size FROM sizes"""

VOTER_ROLL_PROBLEMS_SQL = """
WITH v AS (SELECT r.*, c.county_name AS known FROM voter_rolls r LEFT JOIN county_codes c
           ON r.county_name = c.county_name)
SELECT vanid, roll_file, 'unknown_county' AS problem, coalesce(county_name, '') AS value FROM v WHERE known IS NULL
UNION ALL
SELECT vanid, roll_file, 'zip_not_5_digits', coalesce(zip5, '') FROM v
  WHERE NOT regexp_full_match(coalesce(zip5, ''), '[0-9]{5}')
UNION ALL
SELECT vanid, roll_file, 'blank_street_no', coalesce(street_no, '') FROM v WHERE coalesce(street_no, '') = ''
UNION ALL
SELECT vanid, roll_file, 'blank_precinct', coalesce(precinct_name, '') FROM v WHERE coalesce(precinct_name, '') = ''
UNION ALL
SELECT vanid, roll_file, 'long_precinct', coalesce(precinct_name, '') FROM v
  WHERE length(coalesce(precinct_name, '')) > 4"""

DEDUPE_BY_KEY_SQL = f"""
WITH k AS (SELECT {_std(_join('number', 'street', 'postcode'))} AS street_address, * FROM address_points)
SELECT street_address, hash, source_file, lon, lat FROM (
  SELECT *, row_number() OVER (PARTITION BY street_address
             ORDER BY source_file, id, hash, lon NULLS LAST, lat NULLS LAST) AS rn FROM k) WHERE rn = 1"""

DROP_SUFFIX_DUPLICATES_SQL = """
WITH p AS (SELECT DISTINCT ON (hash) hash, coalesce(number, '') AS number, coalesce(street, '') AS street,
                  coalesce(postcode, '') AS postcode FROM address_points)
SELECT a.hash, a.number, a.street, a.postcode FROM p a
WHERE NOT EXISTS (SELECT 1 FROM p b WHERE b.number = a.number AND b.postcode = a.postcode
                  AND length(b.street) > length(a.street) AND suffix(b.street, a.street))"""

_DISTINCT_POINTS = """
pts AS (SELECT DISTINCT ON (hash) hash, lon, lat, postcode FROM address_points)"""

BACKFILL_ZIP_SQL = f"""
WITH {_DISTINCT_POINTS}, {_edges('zip_areas', 'zcta5ce10')}, {_hits('pts', 'hash', 'lon', 'lat', 'zip_areas')},
best AS (SELECT pid, min(k) AS zip FROM hits_zip_areas WHERE intersects GROUP BY pid)
SELECT p.hash, coalesce(p.postcode, '') AS old_postcode, coalesce(b.zip, coalesce(p.postcode, '')) AS new_postcode
FROM pts p LEFT JOIN best b ON b.pid = p.hash"""

ZIP_REPAIR_REPORT_SQL = f"""
WITH b AS ({BACKFILL_ZIP_SQL})
SELECT old_postcode, new_postcode, count(*)::BIGINT AS n_points FROM b
WHERE old_postcode <> new_postcode GROUP BY ALL"""

_PX, _PY = _forward("lon", "lat")

PROJECT_POINTS_SQL = f"""
WITH {_DISTINCT_POINTS}
SELECT hash, CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {_PX} END AS x,
             CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {_PY} END AS y FROM pts"""

ASSIGN_PRECINCT_SQL = f"""
WITH {_DISTINCT_POINTS},
proj AS (SELECT hash, {_PX} AS x, {_PY} AS y FROM pts WHERE lon IS NOT NULL AND lat IS NOT NULL),
{_edges('precincts', 'cntyvtd')}, {_hits('proj', 'hash', 'x', 'y', 'precincts')}
SELECT pid AS hash, min(k) FILTER (WHERE inside AND NOT on_edge) AS cntyvtd FROM hits_precincts
GROUP BY pid HAVING bool_or(inside AND NOT on_edge) AND NOT bool_or(on_edge)"""

_PREPARED = f"""
raw AS (
  SELECT hash, lon, lat, coalesce(number, '') AS number, coalesce(street, '') AS street,
         coalesce(unit, '') AS unit, coalesce(city, '') AS city, coalesce(postcode, '') AS postcode,
         coalesce(id, '') AS id, coalesce(source_file, '') AS source_file
  FROM address_points WHERE coalesce(number, '') NOT IN ('', '0') AND coalesce(street, '') <> ''),
rawpts AS (SELECT DISTINCT hash, lon, lat FROM raw WHERE lon IS NOT NULL AND lat IS NOT NULL),
{_edges('zip_areas', 'zcta5ce10')}, {_hits('rawpts', 'hash', 'lon', 'lat', 'zip_areas')},
zbest AS (SELECT pid, min(k) AS zip FROM hits_zip_areas WHERE intersects GROUP BY pid),
rows AS (
  SELECT r.hash AS oa_hash, r.lon AS oa_lon, r.lat AS oa_lat, r.number AS oa_number,
         {_std('r.street')} AS oa_street, r.unit AS oa_unit, r.city AS oa_city,
         coalesce(z.zip, r.postcode) AS oa_postcode, r.id AS oa_id, r.source_file AS oa_source_file,
         {_std("r.number || ' ' || r.street || ' ' || coalesce(z.zip, r.postcode)")} AS oa_street_address
  FROM raw r LEFT JOIN zbest z ON z.pid = r.hash),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY oa_street_address
             ORDER BY oa_source_file, oa_id, oa_hash, oa_lon NULLS LAST, oa_lat NULLS LAST) AS rn FROM rows)
  WHERE rn = 1),
prepared AS (
  SELECT a.* FROM dedup a WHERE NOT EXISTS (
    SELECT 1 FROM dedup b WHERE b.oa_number = a.oa_number AND b.oa_postcode = a.oa_postcode
      AND length(b.oa_street) > length(a.oa_street) AND suffix(b.oa_street, a.oa_street)))"""

PREPARE_ADDRESSES_SQL = f"""
WITH {_PREPARED}
SELECT oa_hash, oa_lon, oa_lat, oa_number, oa_street, oa_unit, oa_city, oa_postcode, oa_id, oa_source_file,
       oa_street_address FROM prepared"""

_CLIPPED = f"""{_PREPARED},
chosen AS (SELECT * FROM districts WHERE geoid IN ('4810', '4821', '4825')),
ppts AS (SELECT oa_street_address, oa_lon, oa_lat FROM prepared WHERE oa_lon IS NOT NULL AND oa_lat IS NOT NULL),
{_edges('chosen', 'geoid')}, {_hits('ppts', 'oa_street_address', 'oa_lon', 'oa_lat', 'chosen')},
clipped AS (
  SELECT oa_street_address, oa_number, oa_street, oa_postcode, oa_lon, oa_lat FROM prepared
  WHERE oa_street_address IN (SELECT pid FROM hits_chosen WHERE intersects)),
voters AS (
  SELECT {_b('vanid')} AS vf_vanid, {_b('roll_file')} AS vf_roll_file, {_b('street_no')} AS vf_street_no,
         {_b('zip5')} AS vf_zip5,
         {_std(_join('street_no', 'street_prefix', 'street_name', 'street_type', 'zip5'))} AS vf_street_address
  FROM voter_rolls)"""

CLIP_TO_DISTRICTS_SQL = f"WITH {_CLIPPED} SELECT * FROM clipped"

EXACT_MATCH_SQL = f"""
WITH {_CLIPPED}
SELECT v.vf_vanid, v.vf_roll_file, v.vf_street_address, c.oa_street_address, c.oa_lon, c.oa_lat
FROM voters v JOIN clipped c ON v.vf_street_address = upper(c.oa_street_address)"""

UNMATCHED_ADDRESSES_SQL = f"""
WITH {_CLIPPED}
SELECT * FROM clipped c WHERE NOT EXISTS (
  SELECT 1 FROM voters v WHERE v.vf_street_address = upper(c.oa_street_address))"""

UNMATCHED_VOTERS_SQL = f"""
WITH {_CLIPPED}
SELECT vf_vanid, vf_roll_file, vf_street_no, vf_zip5, vf_street_address FROM voters v WHERE NOT EXISTS (
  SELECT 1 FROM clipped c WHERE v.vf_street_address = upper(c.oa_street_address))"""

DISTINCT_VOTER_ADDRESSES_SQL = f"""
WITH u AS ({UNMATCHED_VOTERS_SQL})
SELECT vf_street_no, vf_zip5, vf_street_address, count(*)::BIGINT AS n_voters FROM u GROUP BY ALL"""


UPSERT_ADDRESS_FILES_SQL = PREPARE_ADDRESSES_SQL


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL."""
    return {
        "load_address_points": LOAD_ADDRESS_POINTS_SQL,
        "load_voter_rolls": LOAD_VOTER_ROLLS_SQL,
        "normalize_columns": NORMALIZE_COLUMNS_SQL,
        "drop_invalid_addresses": DROP_INVALID_ADDRESSES_SQL,
        "quarantine_invalid_addresses": QUARANTINE_INVALID_ADDRESSES_SQL,
        "address_key": ADDRESS_KEY_SQL,
        "standardize_streets": STANDARDIZE_STREETS_SQL,
        "voter_keys": VOTER_KEYS_SQL,
        "voter_flags": VOTER_FLAGS_SQL,
        "precinct_key": PRECINCT_KEY_SQL,
        "split_address_zip": SPLIT_ADDRESS_ZIP_SQL,
        "prepare_voters": PREPARE_VOTERS_SQL,
        "select_districts": SELECT_DISTRICTS_SQL,
        "union_sources": UNION_SOURCES_SQL,
        "union_distinct": UNION_DISTINCT_SQL,
        "duplicate_voter_listings": DUPLICATE_VOTER_LISTINGS_SQL,
        "point_extent": POINT_EXTENT_SQL,
        "make_points": MAKE_POINTS_SQL,
        "polygon_bounds": POLYGON_BOUNDS_SQL,
        "label_counts": LABEL_COUNTS_SQL,
        "cluster_sizes": CLUSTER_SIZES_SQL,
        "cluster_size_stats": CLUSTER_SIZE_STATS_SQL,
        "voter_roll_problems": VOTER_ROLL_PROBLEMS_SQL,
        "dedupe_by_key": DEDUPE_BY_KEY_SQL,
        "drop_suffix_duplicates": DROP_SUFFIX_DUPLICATES_SQL,
        "backfill_zip": BACKFILL_ZIP_SQL,
        "zip_repair_report": ZIP_REPAIR_REPORT_SQL,
        "project_points": PROJECT_POINTS_SQL,
        "assign_precinct": ASSIGN_PRECINCT_SQL,
        "prepare_addresses": PREPARE_ADDRESSES_SQL,
        "clip_to_districts": CLIP_TO_DISTRICTS_SQL,
        "exact_match": EXACT_MATCH_SQL,
        "unmatched_addresses": UNMATCHED_ADDRESSES_SQL,
        "unmatched_voters": UNMATCHED_VOTERS_SQL,
        "distinct_voter_addresses": DISTINCT_VOTER_ADDRESSES_SQL,
        "upsert_address_files": UPSERT_ADDRESS_FILES_SQL,
    }
