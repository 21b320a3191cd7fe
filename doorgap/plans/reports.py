"""Reports over one run of the linkage job.

Each function takes a :class:`~doorgap.plans.linkage.LinkageJob` and reads
its written stages, so several reports of one run share the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorgap.functions.geometry import project_geometry, to_geojson_feature
from doorgap.operators import raster, spatial
from doorgap.plans.linkage import LinkageJob, assign_precinct
from doorgap.sources.exports import write_lines


def count_voter_addresses(job: LinkageJob) -> DataFrame:
    """Distinct addresses and listings of voters located at a point."""
    located = job.located.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return located.agg(
        F.count_distinct("vf_street_address").alias("n_addresses"), F.count(F.lit(1)).alias("n_voters")
    )


def voter_match_methods(job: LinkageJob) -> DataFrame:
    """Listings per roll file by how they were located (or not)."""
    located = job.located
    method = F.when(
        (F.col("match_method") == "geocoded") & (F.col("lon").isNull() | F.col("lat").isNull()), F.lit("unlocated")
    ).otherwise(F.col("match_method"))
    return located.groupBy("vf_roll_file", method.alias("method")).agg(F.count(F.lit(1)).alias("n_voters"))


def voters_per_address(job: LinkageJob) -> DataFrame:
    """Household size: exact and fuzzy links per address."""
    links = job.exact.select("oa_street_address", "vf_vanid", F.lit(1).alias("_exact")).unionByName(
        job.fuzzy_links.select(F.col("fuzzy_match").alias("oa_street_address"), "vf_vanid", F.lit(0).alias("_exact"))
    )
    return links.groupBy("oa_street_address").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_distinct("vf_vanid").alias("n_voters"),
        F.sum("_exact").cast("long").alias("n_exact"),
    )


def unmatched_homes_by_precinct(job: LinkageJob) -> DataFrame:
    """Homes without voters per precinct."""
    return job.run().groupBy("cntyvtd").agg(F.count(F.lit(1)).alias("n_homes"))


def precinct_coverage_map(job: LinkageJob) -> DataFrame:
    """Per precinct: clipped addresses, homes without voters, their share, and all of it as a GeoJSON feature.

    Precincts without addresses are listed too, with a null share. The features are also written as text, one a line.
    """
    precincts = job.tables.precincts()
    points = spatial.project_points(job.clipped, "oa_lon", "oa_lat", "x", "y")
    addresses = assign_precinct(points, precincts, "x", "y").groupBy("cntyvtd").agg(F.count(F.lit(1)).alias("n_addresses"))
    counted = (
        precincts.select("cntyvtd", "geom")
        .join(addresses, "cntyvtd", "left").join(unmatched_homes_by_precinct(job), "cntyvtd", "left")
        .fillna(0, ["n_addresses", "n_homes"])
        .withColumn("share", F.when(F.col("n_addresses") > 0, F.col("n_homes") / F.col("n_addresses")))
    )
    properties = F.struct("cntyvtd", "n_addresses", "n_homes", "share")
    feature = to_geojson_feature(project_geometry("geom", 3081, 4326), properties)
    return write_lines(counted.select("cntyvtd", "n_addresses", "n_homes", "share", feature.alias("feature")), job.store, "coverage_map", "feature")


def map_tiles(job: LinkageJob, first: int = 7, last: int = 16) -> DataFrame:
    """Markers of homes without voters for each zoom level of a web map: one per cell, 8 by 8 cells a tile.

    The markers are also written as GeoJSON features in a folder per tile, so that a map reads one tile alone.
    """
    lat = F.radians("oa_lat")
    cells = F.pow(F.lit(2.0), F.col("zoom") + 3)
    north = 1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.pi()
    markers = job.store.write(
        job.run().select("oa_lon", "oa_lat", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("zoom"))
        .groupBy(
            "zoom", F.floor(cells * (F.col("oa_lon") + 180) / 360).cast("int").alias("cell_x"),
            F.floor(cells * north / 2).cast("int").alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("n_homes"), F.avg("oa_lon").alias("lon"), F.avg("oa_lat").alias("lat"))
        .select(
            "zoom", "cell_x", "cell_y", F.expr("cell_x div 8").cast("int").alias("tile_x"),
            F.expr("cell_y div 8").cast("int").alias("tile_y"), "n_homes", "lon", "lat",
        ),
        "map_markers",
    )
    marker = F.struct(
        F.lit("Feature").alias("type"), F.struct("n_homes").alias("properties"),
        F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("geometry"),
    )
    tiles = markers.select("zoom", "tile_x", "tile_y", F.to_json(marker).alias("feature"))
    by_tile = ["zoom", "tile_x", "tile_y"]
    tiles.repartition(*by_tile).write.partitionBy(*by_tile).mode("overwrite").text(job.store.path("map_tiles"))
    return markers


def coverage_by_zip(job: LinkageJob) -> DataFrame:
    """Per postcode: clipped, exact-matched, fuzzy-matched and final addresses, and the final share."""
    clipped = job.clipped.select("oa_street_address", "oa_postcode")
    exact_keys = job.exact.select(F.col("oa_street_address")).distinct().withColumn("_e", F.lit(1))
    fuzzy_keys = job.fuzzy_links.select(F.col("fuzzy_match").alias("oa_street_address")).distinct().withColumn(
        "_f", F.lit(1)
    )
    final = job.run().groupBy("oa_postcode").agg(F.count(F.lit(1)).alias("n_final"))
    per = (
        clipped.join(exact_keys, "oa_street_address", "left")
        .join(fuzzy_keys, "oa_street_address", "left")
        .groupBy("oa_postcode")
        .agg(
            F.count(F.lit(1)).alias("n_addresses"),
            F.count_if(F.col("_e").isNotNull()).alias("n_exact"),
            F.count_if(F.col("_e").isNull() & F.col("_f").isNotNull()).alias("n_fuzzy"),
        )
    )
    return per.join(final, "oa_postcode", "left").select(
        "oa_postcode", "n_addresses", "n_exact", "n_fuzzy",
        F.coalesce("n_final", F.lit(0)).cast("long").alias("n_final"),
        (F.coalesce("n_final", F.lit(0)) / F.col("n_addresses")).alias("share_final"),
    )


def top_unmatched_streets(job: LinkageJob, k: int = 10) -> DataFrame:
    """Per postcode, the k streets with the most homes without voters."""
    homes = job.run()
    counts = homes.groupBy("oa_postcode", "oa_street").agg(F.count(F.lit(1)).alias("n_homes"))
    w = Window.partitionBy("oa_postcode").orderBy(F.col("n_homes").desc(), F.col("oa_street").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "oa_postcode", F.col("rank").cast("int"), "oa_street", "n_homes"
    )


def _nearest_voter(job: LinkageJob) -> DataFrame:
    """Nearest located voter per final home, in projected metres."""
    homes = job.run()
    voters = spatial.project_points(
        job.located.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()), "lon", "lat", "vx", "vy"
    )
    return spatial.kth_nearest_distance(
        homes, "oa_street_address", "x_3081", "y_3081", voters, "vx", "vy", k=1, start_cell=64.0,
        store=job.store, out="nearest_m",
    )


def nearest_voter_distance(job: LinkageJob) -> DataFrame:
    """Distance in metres from each home without voters to the nearest located voter."""
    return _nearest_voter(job)


def approx_nearest_voter_quantiles(job: LinkageJob) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the nearest-voter distance."""
    d = _nearest_voter(job).filter(F.col("nearest_m").isNotNull())
    qs = [0.1, 0.5, 0.9]
    row = d.agg(F.percentile_approx("nearest_m", qs, 10000).alias("v"), F.count(F.lit(1)).alias("n"))
    return row.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("distance_m"))
        ).alias("z"),
        F.col("n").alias("n_values"),
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.distance_m").alias("distance_m"), "n_values")


def precinct_key_conflicts(job: LinkageJob) -> DataFrame:
    """Located voters whose listed precinct differs from the precinct of their point."""
    t = job.tables
    located = job.located.filter(
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("match_method").isin("exact", "fuzzy")
    ).withColumn("_row", F.monotonically_increasing_id())
    pts = spatial.project_points(located, "lon", "lat", "x", "y")
    inside = assign_precinct(pts, t.precincts(), "x", "y", out="point_cntyvtd").select("_row", "point_cntyvtd")
    voters = job.voters.select("vf_vanid", "vf_roll_file", "vf_street_address", "vf_cntyvtd").distinct()
    keys = ["vf_vanid", "vf_roll_file", "vf_street_address"]
    joined = located.join(inside, "_row", "left").join(voters, keys, "left")
    return joined.filter(
        F.col("vf_cntyvtd").isNull() | F.col("point_cntyvtd").isNull() | (F.col("vf_cntyvtd") != F.col("point_cntyvtd"))
    ).select("vf_vanid", "vf_roll_file", "vf_cntyvtd", "point_cntyvtd")


# -- rasters ----------------------------------------------------------------------------
ROWS, COLS, SIGMA = 1000, 1500, 1.5


def home_points(job: LinkageJob) -> DataFrame:
    """Eligible homes with a point, before precinct assignment."""
    return job.eligible.filter(F.col("oa_lon").isNotNull() & F.col("oa_lat").isNotNull())


def density_grid(job: LinkageJob) -> DataFrame:
    """Counts of eligible homes on the 1000 x 1500 grid over their extent (non-empty cells)."""
    return raster.density_grid(home_points(job), "oa_lon", "oa_lat", ROWS, COLS)


def log_density(job: LinkageJob) -> DataFrame:
    """Natural log of the density grid (non-empty cells)."""
    return raster.log_density(density_grid(job))


def gaussian_smooth(job: LinkageJob) -> DataFrame:
    """The logged grid blurred with sigma 1.5, edge cells repeated (cells above 0)."""
    return raster.gaussian_smooth(log_density(job), ROWS, COLS, SIGMA)


def colorize_grid(job: LinkageJob) -> DataFrame:
    """Every pixel of the smoothed grid in jet colours, north row first."""
    return raster.colorize_grid(gaussian_smooth(job), ROWS, COLS, normalize=False)


def heat_map(job: LinkageJob) -> DataFrame:
    """The colour raster of home density, written with its grid extent."""
    spark = job.store.spark
    homes = home_points(job)
    ext = raster.Extent.of_points(homes, "oa_lon", "oa_lat")
    grid = raster.density_grid(homes, "oa_lon", "oa_lat", ROWS, COLS, extent=ext)
    smooth = raster.gaussian_smooth(raster.log_density(grid), ROWS, COLS, SIGMA)
    smooth = job.store.write(smooth, "heat_map_smoothed")
    pixels = raster.colorize_grid(smooth, ROWS, COLS)
    if ext is not None:
        spark.createDataFrame(
            [(ext.min_x, ext.max_x, ext.min_y, ext.max_y, ROWS, COLS)],
            "min_lon double, max_lon double, min_lat double, max_lat double, n_rows int, n_cols int",
        ).write.mode("overwrite").parquet(job.store.path("heat_map_extent"))
    return job.store.write(pixels, "heat_map_pixels")




def homes_by_district(job: LinkageJob) -> DataFrame:
    """Homes without voters per chosen district, for sizing canvass teams.

    A home on an edge shared by two chosen districts counts in both.
    """
    from doorgap.operators.spatial import PolygonIndex, intersecting_keys
    from doorgap.plans.linkage import select_districts

    index = PolygonIndex.build(select_districts(job.tables.districts(), job.districts), "geoid", "geom")
    located = index.locate(job.run(), "oa_lon", "oa_lat", out="_d")
    per_home = located.select(F.explode(intersecting_keys("_d")).alias("geoid"))
    return per_home.groupBy("geoid").agg(F.count(F.lit(1)).alias("n_homes"))


def lookup_use(job: LinkageJob) -> DataFrame:
    """How one run resolved its lookups: per service ('validation', 'geocode') and
    source ('cache', 'lookup', 'failed'), the number of keys."""
    v = job.validation.groupBy("source").agg(F.count(F.lit(1)).alias("n_keys")).withColumn(
        "service", F.lit("validation")
    )
    g = job.geocodes.groupBy("source").agg(F.count(F.lit(1)).alias("n_keys")).withColumn("service", F.lit("geocode"))
    return v.unionByName(g).select("service", "source", "n_keys")
