"""Runnable jobs, one per report or table, each taking ``(spark, folder)``.

``folder`` holds the input tables, one Parquet file per table. Jobs that
write stage tables or caches use a fresh workspace under
``spark.checkpoint.dir`` for each call, so two calls never share caches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.functions import geometry
from doorgap.functions.text import address_key, blank, standardize, street_line, zip_part
from doorgap.operators import areas, clean, enrich, raster, spatial, stats
from doorgap.operators import linkage as link
from doorgap.operators.cluster import mutual_reachability_mst
from doorgap.operators.hierarchy import tree_clusters
from doorgap.operators.order import numbered
from doorgap.plans import deliveries, prepare, reports
from doorgap.plans.linkage import CHOSEN_DISTRICTS, LinkageJob, assign_precinct, clip_to_districts, select_districts
from doorgap.sources import exports
from doorgap.sources.shapefiles import parse_shapefiles
from doorgap.sources.store import Store
from doorgap.sources.tables import VOTER_COLUMNS, Tables, stage_raw_addresses, stage_raw_voters


def _job(spark: SparkSession, folder: str, **kw) -> LinkageJob:
    """A linkage run over ``folder`` in a fresh workspace."""
    return LinkageJob(Tables(spark, folder), Store.fresh(spark, "linkage"), **kw)


def _distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    """Address points, one row per hash (rows equal in hash are equal)."""
    return Tables(spark, folder).address_points().dropDuplicates(["hash"])


# -- sources -------------------------------------------------------------------
def load_address_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stage raw address points: declared schema, ``oa_`` names, blanks kept."""
    store = Store.fresh(spark, "load")
    return store.write(stage_raw_addresses(Tables(spark, folder).address_points()), "raw_addresses")


def load_voter_rolls(spark: SparkSession, folder: str) -> DataFrame:
    """Stage raw voter rolls bound by header name, ``vf_`` names, blanks kept."""
    store = Store.fresh(spark, "load")
    return store.write(stage_raw_voters(Tables(spark, folder).voter_rolls()), "raw_voters")


def load_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP areas, districts and precincts in one EPSG:4326 table (precincts reprojected)."""
    t = Tables(spark, folder)
    store = Store.fresh(spark, "boundaries")
    layers = {
        "zip": (t.zip_areas(), "zcta5ce10", 4326),
        "district": (t.districts(), "geoid", 4326),
        "precinct": (t.precincts(), "cntyvtd", 3081),
    }
    out = None
    for layer, (df, key, srid) in layers.items():
        table = df.select(
            F.lit(layer).alias("layer"),
            F.col(key).alias("boundary_key"),
            F.lit(4326).alias("srid"),
            geometry.project_geometry("geom", srid, 4326).alias("geom"),
        )
        table = store.write(table, f"boundaries_{layer}")
        out = table if out is None else out.unionByName(table)
    return out


def load_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered polygon shapefiles with their attributes, in EPSG:4326, one stored table per shapefile.

    Files that cannot be read are listed with the problem in the table ``unreadable_shapefiles`` beside them.
    """
    store = Store.fresh(spark, "shapefiles")
    parsed = store.write(parse_shapefiles(Tables(spark, folder).boundary_files(), store), "parsed_shapefiles")
    store.write(parsed.where("problem is not null").select("layer_file", "problem"), "unreadable_shapefiles")
    shapes = parsed.where("problem is null").drop("problem")
    shapes.write.partitionBy("layer_file").parquet(store.path("shapefile_boundaries"))
    return spark.read.schema(shapes.schema).parquet(store.path("shapefile_boundaries")).select(*shapes.columns)


def export_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP area geometries as EWKT text, also written as text files."""
    zips = Tables(spark, folder).zip_areas()
    out = zips.select("zcta5ce10", geometry.to_wkt("geom", 4326).alias("wkt"))
    return exports.write_lines(out, Store.fresh(spark, "export"), "zip_areas_wkt", "wkt")


def export_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen district outlines as GeoJSON features, one per line of a text file."""
    d = select_districts(Tables(spark, folder).districts())
    props = F.struct("geoid", "namelsad")
    out = d.select("geoid", geometry.to_geojson_feature("geom", props).alias("feature"))
    return exports.write_lines(out, Store.fresh(spark, "export"), "districts_geojson", "feature")


# -- per-row cleaning ------------------------------------------------------------
def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Voter rolls with names trimmed, lower-cased, spaces to ``_`` and prefixed ``vf_``."""
    return clean.normalize_columns(Tables(spark, folder).voter_rolls(), "vf_")


def drop_invalid_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address points that can form a key: number not null, '' or '0'; street not null or ''."""
    a = Tables(spark, folder).address_points()
    return clean.drop_invalid_addresses(a).select("hash", "number", "street", "postcode")


def quarantine_invalid_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that cannot form an address key, with the reason; written apart."""
    a = Tables(spark, folder).address_points()
    q = clean.quarantine_invalid_addresses(a).select("hash", "number", "street", "source_file", "reason")
    return Store.fresh(spark, "quarantine").write(q, "quarantined_addresses")


def address_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's standardized key 'number street postcode' (nulls read as '')."""
    a = Tables(spark, folder).address_points()
    return a.select("hash", address_key("number", "street", "postcode").alias("street_address"))


def standardize_streets(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's street, upper-cased with the ordered street rules and spaces squeezed."""
    a = Tables(spark, folder).address_points()
    return a.select("hash", "street", standardize(blank("street")).alias("street_std"))


def voter_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The three raw voter keys: full, without prefix, and without prefix or type."""
    v = clean.text_blanks(Tables(spark, folder).voter_rolls(), VOTER_COLUMNS)
    return prepare.voter_keys(v).select(
        "vanid", "roll_file", "street_address", "street_address_no_prefix", "street_address_no_type"
    )


def voter_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Residential flag (always 'y') and multi-unit flag (apartment type present) per listing."""
    v = Tables(spark, folder).voter_rolls()
    return prepare.voter_flags(v).select("vanid", "roll_file", "apt_type", "residential", "multi_unit")


def precinct_key(spark: SparkSession, folder: str) -> DataFrame:
    """County code (exact county-name match) plus the precinct padded to four; null for unknown counties."""
    t = Tables(spark, folder)
    return prepare.precinct_key(t.voter_rolls(), t.county_codes()).select(
        "vanid", "roll_file", "county_name", "precinct_name", "cntyvtd"
    )


def split_address_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Cached address keys split by position into street line and ZIP."""
    c = Tables(spark, folder).validation_cache()
    return c.select("oa_street_address", street_line("oa_street_address").alias("street_line"),
                    zip_part("oa_street_address").alias("zip"))


def voter_roll_problems(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (listing, problem) that would break an address or precinct key."""
    t = Tables(spark, folder)
    v = t.voter_rolls()
    codes = t.county_codes().select(F.col("county_name").alias("_known"))
    v = v.join(codes, v["county_name"] == codes["_known"], "left")
    checks = [
        ("unknown_county", F.col("_known").isNull(), "county_name"),
        ("zip_not_5_digits", ~blank("zip5").rlike(r"^[0-9]{5}\z"), "zip5"),
        ("blank_street_no", blank("street_no") == "", "street_no"),
        ("blank_precinct", blank("precinct_name") == "", "precinct_name"),
        ("long_precinct", F.length(blank("precinct_name")) > 4, "precinct_name"),
    ]
    problems = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("problem"), blank(col).alias("value"))) for name, cond, col in checks
    ])
    out = v.select("vanid", "roll_file", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p")).select(
        "vanid", "roll_file", "p.problem", "p.value"
    )
    return Store.fresh(spark, "voter-problems").write(out, "voter_roll_problems")


# -- preparation ------------------------------------------------------------------
def prepare_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per address key: ZIP repaired, keys standardized, suffix duplicates removed."""
    return _job(spark, folder).prepared_addresses


def prepare_voters(spark: SparkSession, folder: str) -> DataFrame:
    """Typed voter listings with standardized keys, flags and precinct keys."""
    return _job(spark, folder).voters


def backfill_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct point: the postcode before and after repair from the ZIP area it lies in."""
    t = Tables(spark, folder)
    pts = _distinct_points(spark, folder)
    out = prepare.backfill_zip(pts, t.zip_areas())
    return out.select("hash", blank("postcode").alias("old_postcode"), "new_postcode")


def zip_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many points the ZIP repair changed, by (old, new) postcode."""
    b = backfill_zip(spark, folder)
    return (
        b.filter(F.col("old_postcode") != F.col("new_postcode"))
        .groupBy("old_postcode", "new_postcode")
        .agg(F.count(F.lit(1)).alias("n_points"))
    )


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per standardized key: the first by source file, id, hash, lon, lat (nulls last)."""
    a = Tables(spark, folder).address_points()
    rows = a.select(
        address_key("number", "street", "postcode").alias("street_address"), "hash", "source_file", "lon", "lat",
        "id",
    )
    return clean.first_by_order(rows, "street_address", ["source_file", "id", "hash", "lon", "lat"]).select(
        "street_address", "hash", "source_file", "lon", "lat"
    )


def drop_suffix_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw points without those whose street ends a longer street at the same number and postcode."""
    pts = _distinct_points(spark, folder)
    pts = clean.text_blanks(pts.select("hash", "number", "street", "postcode"), ["number", "street", "postcode"])
    return clean.drop_suffix_duplicates(pts, "number", "postcode", "street")


def select_districts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen districts (4810, 4821, 4825)."""
    return select_districts(Tables(spark, folder).districts()).select("geoid", "namelsad")


def clip_to_districts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared addresses whose point intersects a chosen district, edges included."""
    return _job(spark, folder).clipped


def assign_precinct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct point: the precinct strictly containing it in EPSG:3081; edge points dropped."""
    t = Tables(spark, folder)
    pts = spatial.project_points(_distinct_points(spark, folder), "lon", "lat", "x", "y")
    pts = pts.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return assign_precinct(pts, t.precincts(), "x", "y").select("hash", "cntyvtd")


def project_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct point: its EPSG:3081 coordinates (null for a null point)."""
    pts = _distinct_points(spark, folder)
    return spatial.project_points(pts, "lon", "lat", "x", "y").select("hash", "x", "y")


def project_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """District boundaries reprojected vertex by vertex to EPSG:3081."""
    d = Tables(spark, folder).districts()
    return d.select("geoid", geometry.project_geometry("geom", 4326, 3081).alias("geom"))


def polygon_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of each district over all vertices, holes included."""
    d = Tables(spark, folder).districts()
    a, b, c, e = geometry.bounds("geom")
    return d.select("geoid", a.alias("min_x"), b.alias("min_y"), c.alias("max_x"), e.alias("max_y"))


def point_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Count and extent of all address rows with a point."""
    a = Tables(spark, folder).address_points().filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return a.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    )


def make_points(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode-cache rows as EPSG:4326 points (null when a coordinate is missing)."""
    c = Tables(spark, folder).geocode_cache()
    return c.select("vf_street_address", geometry.make_point("ss_lon", "ss_lat").alias("point"))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing of every roll file, repeats kept, with the number of files."""
    v = Tables(spark, folder).voter_rolls()
    n_sources = v.select("roll_file").distinct().count()
    return v.select("vanid", "roll_file", "street_no", "zip5", F.lit(n_sources).cast("long").alias("n_sources"))


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct voter row over the data columns (roll file ignored)."""
    v = Tables(spark, folder).voter_rolls()
    return v.select(*VOTER_COLUMNS).distinct()


def duplicate_voter_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Voter ids listed more than once, with row, file and variant counts."""
    return _duplicate_listings(Tables(spark, folder).voter_rolls())


def _duplicate_listings(v: DataFrame) -> DataFrame:
    """Per repeated vanid: rows, files and distinct row variants (nulls equal).

    Variants are counted by first reducing to distinct (vanid, row) pairs, so
    no group's rows are gathered into one array.
    """
    rows = v.groupBy("vanid").agg(F.count(F.lit(1)).alias("n_rows"))
    files = v.select("vanid", "roll_file").distinct().groupBy("vanid").agg(F.count(F.lit(1)).alias("n_files"))
    variants = v.select(*VOTER_COLUMNS).distinct().groupBy("vanid").agg(F.count(F.lit(1)).alias("n_variants"))
    return rows.filter(F.col("n_rows") > 1).join(files, "vanid").join(variants, "vanid")


def approx_distinct_address_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct keys per raw postcode (HyperLogLog++, 1% relative error)."""
    a = Tables(spark, folder).address_points()
    return a.groupBy(blank("postcode").alias("postcode")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(address_key("number", "street", "postcode"), 0.01).alias("approx_keys"),
    )


def compact_validation_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The validation cache compacted to its earliest row per key, with row counts.

    The compacted rows take the cache's place in one step: a reader finds the old table or the new one.
    """
    cache = enrich.LookupCache(
        enrich.VALIDATION, Tables(spark, folder).validation_cache(), Store.fresh(spark, "cache"), "validation_cache"
    )
    compacted = enrich.compact_cache(cache.rows(), cache.spec.key)
    return cache.table.replace(compacted.select(*cache.spec.columns, "n_rows"))


def retry_invalid_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses cached as invalid, asked again: past service errors were cached that way. Repairs both caches."""
    tables, store = Tables(spark, folder), Store.fresh(spark, "retry")
    caches = {
        "validation": enrich.LookupCache(enrich.VALIDATION, tables.validation_cache(), store, "validation_cache"),
        "geocode": enrich.LookupCache(enrich.GEOCODE, tables.geocode_cache(), store, "geocode_cache"),
    }
    return enrich.retry_invalid(caches, tables.lookup_responses(), store)


# -- linkage ------------------------------------------------------------------------
def exact_match(spark: SparkSession, folder: str) -> DataFrame:
    """Voter listings whose full key equals a clipped address key."""
    return _job(spark, folder).exact


def unmatched_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped addresses no voter key matches."""
    return _job(spark, folder).leftover_addresses.select(*link.ADDRESS_COLUMNS)


def unmatched_voters(spark: SparkSession, folder: str) -> DataFrame:
    """Voter listings whose key matches no clipped address."""
    return _job(spark, folder).leftover_voters


def distinct_voter_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (number, ZIP, key) triples of unmatched voters with their listing counts."""
    return link.distinct_voter_addresses(_job(spark, folder).leftover_voters)


def fuzzy_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Best same-number, same-ZIP leftover address for each unmatched voter address, with its score."""
    return _job(spark, folder).best_matches


def attach_fuzzy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each unmatched voter listing with its best fuzzy match and score."""
    return _job(spark, folder).scored_voters


def split_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored listing marked 'accept' (score at least 0.867) or 'geocode'."""
    return _job(spark, folder).decided.select(
        "vf_vanid", "vf_roll_file", "vf_street_address", "fuzzy_match", "fuzzy_score", "decision"
    )


def fuzzy_link(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted listings with the point of the address they matched."""
    return _job(spark, folder).fuzzy_links


def still_unmatched_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Leftover addresses no accepted fuzzy link points to."""
    return _job(spark, folder).still_unmatched.select(*link.ADDRESS_COLUMNS)


def pending_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Still-unmatched keys absent from the validation cache."""
    return _job(spark, folder).pending_lookups


def validate_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Validation result per still-unmatched key, from the cache or one lookup."""
    return _job(spark, folder).validation


def geocode_voters(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode result per rejected voter key, from the cache or one lookup."""
    return _job(spark, folder).geocodes.select(
        "vf_street_address", "vf_street_address_no_zip", "residential", "vacant", "active", "ss_lon", "ss_lat",
        "has_point", "source",
    )


def attach_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Listings sent to geocoding with their geocoded point or null."""
    return _job(spark, folder).geocoded_voters


def located_voters(spark: SparkSession, folder: str) -> DataFrame:
    """Every voter listing with its point and how it was found."""
    return _job(spark, folder).located


def proximity_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Still-unmatched addresses flagged when a located voter lies within 10 projected metres."""
    return _job(spark, folder).masked


def attach_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Still-unmatched addresses with their validation results."""
    return _job(spark, folder).validated.select(*link.ADDRESS_COLUMNS, "residential", "vacant", "active")


def keep_eligible_homes(spark: SparkSession, folder: str) -> DataFrame:
    """Still-unmatched addresses left after the eligibility rule (unknown tests do not delete)."""
    return _job(spark, folder).eligible.select(
        "oa_street_address", "oa_lon", "oa_lat", "join_mask", "residential", "vacant", "active"
    )


def homes_without_voters(spark: SparkSession, folder: str) -> DataFrame:
    """Final homes of a full run; the run's funnel counts are written beside them."""
    return _job(spark, folder).run_and_report()


def funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at every stage of a linkage run."""
    return _job(spark, folder).funnel_counts()


def count_voter_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses and listings of voters located at a point."""
    return reports.count_voter_addresses(_job(spark, folder))


def voter_match_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per roll file by how they were located (or not)."""
    return reports.voter_match_methods(_job(spark, folder))


def voters_per_address(spark: SparkSession, folder: str) -> DataFrame:
    """Household size: exact and fuzzy links per address."""
    return reports.voters_per_address(_job(spark, folder))


def unmatched_homes_by_precinct(spark: SparkSession, folder: str) -> DataFrame:
    """Homes without voters per precinct."""
    return reports.unmatched_homes_by_precinct(_job(spark, folder))


def coverage_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Per postcode: clipped, exact-matched, fuzzy-matched and final addresses, and the final share."""
    return reports.coverage_by_zip(_job(spark, folder))


def top_unmatched_streets(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per postcode, the k streets with the most homes without voters."""
    return reports.top_unmatched_streets(_job(spark, folder), k)


def nearest_voter_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance in metres from each home without voters to the nearest located voter."""
    return reports.nearest_voter_distance(_job(spark, folder))


def approx_nearest_voter_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the nearest-voter distance."""
    return reports.approx_nearest_voter_quantiles(_job(spark, folder))


def precinct_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Located voters whose listed precinct differs from the precinct of their point."""
    return reports.precinct_key_conflicts(_job(spark, folder))


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of eligible homes on the 1000 x 1500 grid over their extent (non-empty cells)."""
    return reports.density_grid(_job(spark, folder))


def log_density(spark: SparkSession, folder: str) -> DataFrame:
    """Natural log of the density grid (non-empty cells)."""
    return reports.log_density(_job(spark, folder))


def gaussian_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """The logged grid blurred with sigma 1.5, edge cells repeated (cells above 0)."""
    return reports.gaussian_smooth(_job(spark, folder))


def colorize_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every pixel of the smoothed grid in jet colours, north row first."""
    return reports.colorize_grid(_job(spark, folder))


def heat_map(spark: SparkSession, folder: str) -> DataFrame:
    """The colour raster of home density, written with its grid extent."""
    return reports.heat_map(_job(spark, folder))


# -- cluster statistics on planted labels -------------------------------------------
def _planted(spark: SparkSession, folder: str) -> DataFrame:
    """Labels planted from postcodes, to exercise the cluster statistics on the given tables."""
    return stats.postcode_labels(Tables(spark, folder).address_points())


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels (noise included), noise points and points, on postcode labels."""
    return stats.label_counts(_planted(spark, folder))


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Points per cluster (noise excluded), on postcode labels."""
    return stats.cluster_sizes(_planted(spark, folder))


def cluster_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Largest cluster, clusters above 80 points, mean and population deviation of sizes."""
    return stats.cluster_size_stats(stats.cluster_sizes(_planted(spark, folder)))


def cluster_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of cluster sizes with an automatic bin width."""
    return stats.cluster_size_histogram(stats.cluster_sizes(_planted(spark, folder)))


# -- density clustering of homes ----------------------------------------------------
def core_distances(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Distance from each eligible home to its k-th nearest home, itself included."""
    job = _job(spark, folder)
    homes = reports.home_points(job).select("oa_street_address", "oa_lon", "oa_lat")
    return spatial.kth_nearest_distance(
        homes, "oa_street_address", "oa_lon", "oa_lat", homes, "oa_lon", "oa_lat", k=k, store=job.store,
        out="core_distance",
    )


# -- incremental address tables ------------------------------------------------------
def upsert_address_files(spark: SparkSession, folder: str, cutoff: str = "2026-02-15T00:00:00+00:00") -> DataFrame:
    """Prepare the deliveries before ``cutoff``, store them, then merge the later
    delivery into the stored table bucket by bucket."""
    from datetime import datetime

    from doorgap.streaming.merge import merge_address_rows, read_prepared

    t = Tables(spark, folder)
    store = Store.fresh(spark, "upsert")
    raw = t.address_points()
    when = F.lit(datetime.fromisoformat(cutoff))
    index = prepare.zip_index(t.zip_areas())
    merge_address_rows(store, prepare.prepare_address_rows(raw.filter(F.col("loaded_at") < when), index), "old")
    merge_address_rows(store, prepare.prepare_address_rows(raw.filter(~(F.col("loaded_at") < when)), index), "new")
    return read_prepared(store)


def _cluster_inputs(job: LinkageJob, k: int, homes: DataFrame) -> DataFrame:
    """``homes`` that have a point, with their core distance and, as id, their place in address order."""
    homes = homes.filter("oa_lon is not null and oa_lat is not null").select("oa_street_address", "oa_lon", "oa_lat")
    homes = job.store.write(
        numbered(homes, ["oa_street_address"], job.store, "cluster_order").withColumnRenamed("row_index", "id"), "cluster_homes"
    )
    cores = spatial.kth_nearest_distance(
        homes, "oa_street_address", "oa_lon", "oa_lat", homes, "oa_lon", "oa_lat", k=k, store=job.store,
        out="core",
    )
    return job.store.write(homes.join(cores, "oa_street_address"), "cluster_cores")


def mutual_reachability_tree_weight(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Total weight of a minimum spanning tree under mutual reachability (k-th core)."""
    job = _job(spark, folder)
    pts = _cluster_inputs(job, k, job.eligible)
    n = pts.count()
    has_core = pts.filter(F.col("core").isNotNull()).count() == n and n > 0
    if not has_core:
        return spark.createDataFrame([(n, max(n - 1, 0), None)], "n_points long, n_edges long, total_weight double")
    edges = mutual_reachability_mst(pts, job.store, "id", "oa_lon", "oa_lat", "core")
    return edges.agg(
        F.lit(n).cast("long").alias("n_points"),
        F.count(F.lit(1)).cast("long").alias("n_edges"),
        F.sum("w").alias("total_weight"),
    )


def _labelled_homes(job: LinkageJob, k: int, min_cluster_size: int) -> DataFrame:
    """Final homes, which have a precinct, with HDBSCAN labels (all noise when there are fewer than k homes).

    A label is the place, in address order, of its cluster's first home; -1 is noise.
    """

    pts = _cluster_inputs(job, k, job.run())
    if pts.filter(F.col("core").isNull()).limit(1).count() > 0:
        return pts.select("oa_street_address", "oa_lon", "oa_lat", F.lit(-1).cast("long").alias("hdb_labels"))
    edges = mutual_reachability_mst(pts, job.store, "id", "oa_lon", "oa_lat", "core")
    labels = tree_clusters(pts, edges, job.store, min_cluster_size)
    out = pts.join(labels, "id").select("oa_street_address", "oa_lon", "oa_lat", F.col("label").alias("hdb_labels"))
    return job.store.write(out, "homes_hdbscan")


def hdbscan_labels(spark: SparkSession, folder: str, k: int = 10, min_cluster_size: int = 10) -> DataFrame:
    """Each final home with its density-cluster label (-1 is noise), on raw degrees."""
    return _labelled_homes(_job(spark, folder), k, min_cluster_size)


def home_clusters(spark: SparkSession, folder: str, k: int = 10, min_cluster_size: int = 10) -> DataFrame:
    """Cluster report of the final homes as (section, item, value) rows: label
    counts, each cluster's size, size statistics and the size histogram."""
    job = _job(spark, folder)
    labels = _labelled_homes(job, k, min_cluster_size).select(F.col("hdb_labels").alias("label"))
    sizes = job.store.write(stats.cluster_sizes(labels), "home_cluster_sizes")
    counts = stats.label_counts(labels)
    summary = stats.cluster_size_stats(sizes)
    hist = stats.cluster_size_histogram(sizes)

    def melt(df: DataFrame, section: str) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in df.columns
        ])).alias("m")).select(F.lit(section).alias("section"), "m.item", "m.value")

    parts = [
        melt(counts, "label_counts"),
        melt(summary, "size_stats"),
        sizes.select(F.lit("cluster_size").alias("section"), F.col("label").cast("string").alias("item"),
                     F.col("size").cast("double").alias("value")),
        hist.select(F.lit("histogram").alias("section"),
                    F.format_string("%d:[%s,%s]", "bin", "lower", "upper").alias("item"),
                    F.col("count").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cluster_outlines(spark: SparkSession, folder: str, k: int = 10, min_cluster_size: int = 10) -> DataFrame:
    """Where homes without voters cluster: each cluster's first home, size and outline, for the map."""
    job = _job(spark, folder)
    homes = _labelled_homes(job, k, min_cluster_size).where("hdb_labels >= 0").withColumnRenamed("hdb_labels", "label")
    sizes = homes.groupBy("label").agg(F.min("oa_street_address").alias("first_home"), F.count(F.lit(1)).alias("n_homes"))
    shapes = areas.outlines(homes.select("label", F.col("oa_lon").alias("x"), F.col("oa_lat").alias("y")), job.store)
    return sizes.join(shapes, "label").select("first_home", "n_homes", "outline")


def precinct_coverage_map(spark: SparkSession, folder: str) -> DataFrame:
    """Share of homes without voters in each precinct, with the precinct's outline as GeoJSON."""
    return reports.precinct_coverage_map(_job(spark, folder))


def map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Markers of homes without voters for every zoom level of the web map."""
    return reports.map_tiles(_job(spark, folder))


def canvass_turfs(spark: SparkSession, folder: str, most: int = 50) -> DataFrame:
    """Each precinct's homes without voters in compact walking areas of at most ``most`` homes, one per canvass team."""
    job = _job(spark, folder)
    return areas.walking_areas(job.run(), job.store, most).select("oa_street_address", "cntyvtd", "turf", "n_homes")


def coverage_change(spark: SparkSession, folder: str, loaded_before: str = "2026-02-15 00:00:00+00:00",
                    new_roll: str = "roll_cd25.tsv") -> DataFrame:
    """Homes that joined or left the homes without voters with the address files loaded from a date on and a new roll."""
    before = LinkageJob(deliveries.EarlierTables(spark, folder, loaded_before, new_roll), Store.fresh(spark, "before"))
    after = _job(spark, folder, earlier=before)
    return deliveries.coverage_change(before, after)


def homes_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Homes without voters per chosen district."""
    return reports.homes_by_district(_job(spark, folder))


def lookup_use(spark: SparkSession, folder: str) -> DataFrame:
    """Keys resolved from the cache, by a lookup, or failed, per lookup service."""
    return reports.lookup_use(_job(spark, folder))
