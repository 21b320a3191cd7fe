"""Preparing address points and voter rolls for linkage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.functions.text import address_key, blank, join_parts, pad_precinct, standardize
from doorgap.operators.clean import drop_invalid_addresses, drop_suffix_duplicates, first_by_order, text_blanks
from doorgap.operators.spatial import PolygonIndex, intersecting_keys
from doorgap.sources.tables import ADDRESS_TEXT, VOTER_COLUMNS

DEDUPE_ORDER = ["oa_source_file", "oa_id", "oa_hash", "oa_lon", "oa_lat"]
PREPARED_COLUMNS = [
    "oa_hash", "oa_lon", "oa_lat", "oa_number", "oa_street", "oa_unit", "oa_city", "oa_postcode",
    "oa_id", "oa_source_file", "oa_street_address",
]


def zip_index(zips: DataFrame, **kw) -> PolygonIndex:
    return PolygonIndex.build(zips, "zcta5ce10", "geom", srid=4326, **kw)


def backfill_zip(points: DataFrame, zips: DataFrame | PolygonIndex, lon: str = "lon", lat: str = "lat",
                 postcode: str = "postcode", out: str = "new_postcode") -> DataFrame:
    """Add ``out``: the smallest ZIP whose area the point intersects (edges
    included, holes excluded); otherwise the old postcode, null read as ''."""
    index = zips if isinstance(zips, PolygonIndex) else zip_index(zips)
    located = index.locate(points, lon, lat, out="_zip_hits")
    return located.withColumn(
        out, F.coalesce(F.array_min(intersecting_keys("_zip_hits")), blank(postcode))
    ).drop("_zip_hits")


@dataclass
class PreparedAddresses:
    valid: DataFrame
    deduplicated: DataFrame
    prepared: DataFrame


def prepare_address_rows(raw: DataFrame, zips: DataFrame | PolygonIndex) -> DataFrame:
    """Per-row steps: blanks, validity filter, ZIP repair, standardized key.

    Each output row depends on its input row alone, so this part streams.
    """
    df = drop_invalid_addresses(text_blanks(raw, ADDRESS_TEXT))
    df = backfill_zip(df, zips, out="_postcode")
    return df.select(
        F.col("hash").alias("oa_hash"),
        F.col("lon").alias("oa_lon"),
        F.col("lat").alias("oa_lat"),
        F.col("number").alias("oa_number"),
        standardize("street").alias("oa_street"),
        F.col("unit").alias("oa_unit"),
        F.col("city").alias("oa_city"),
        F.col("_postcode").alias("oa_postcode"),
        F.col("id").alias("oa_id"),
        F.col("source_file").alias("oa_source_file"),
        address_key("number", "street", "_postcode").alias("oa_street_address"),
    )


def dedupe_addresses(rows: DataFrame) -> DataFrame:
    """One row per key, the first by source file, id, hash, lon, lat (nulls last)."""
    return first_by_order(rows, "oa_street_address", DEDUPE_ORDER)


def drop_address_suffixes(deduped: DataFrame) -> DataFrame:
    return drop_suffix_duplicates(deduped, "oa_number", "oa_postcode", "oa_street")


def prepare_addresses(raw: DataFrame, zips: DataFrame | PolygonIndex) -> PreparedAddresses:
    """Clean raw points into one row per address key (see module docs of the steps)."""
    valid = drop_invalid_addresses(text_blanks(raw, ADDRESS_TEXT))
    rows = prepare_address_rows(raw, zips)
    deduped = dedupe_addresses(rows)
    return PreparedAddresses(valid, deduped, drop_address_suffixes(deduped).select(*PREPARED_COLUMNS))


def voter_keys(df: DataFrame) -> DataFrame:
    """Add the three raw voter keys (no standardizing, doubled spaces kept)."""
    return df.select(
        "*",
        F.upper(join_parts("street_no", "street_prefix", "street_name", "street_type", "zip5")).alias("street_address"),
        F.upper(join_parts("street_no", "street_name", "street_type", "zip5")).alias("street_address_no_prefix"),
        join_parts("street_no", "street_name", "zip5").alias("street_address_no_type"),
    )


def voter_flags(df: DataFrame, apt_type: str = "apt_type") -> DataFrame:
    """residential is 'y'; multi_unit is 'y' when the apartment type is non-empty."""
    return df.withColumn("residential", F.lit("y")).withColumn(
        "multi_unit", F.when(F.length(blank(apt_type)) > 0, "y").otherwise("n")
    )


def precinct_key(df: DataFrame, county_codes: DataFrame, county: str = "county_name",
                 precinct: str = "precinct_name", out: str = "cntyvtd") -> DataFrame:
    """County code (exact name match) then the precinct padded to 4; null if unknown.

    The county table is a fixed lookup; Catalyst broadcasts it when its
    size is under the broadcast threshold and shuffles otherwise.
    """
    codes = county_codes.select(F.col("county_name").alias("_cname"), F.col("county_code").alias("_ccode"))
    joined = df.join(codes, F.col(county) == F.col("_cname"), "left")
    return joined.withColumn(out, F.concat(F.col("_ccode"), pad_precinct(precinct))).drop("_cname", "_ccode")


def prepare_voters(raw: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Typed voter rows with standardized keys, flags and precinct keys."""
    v = text_blanks(raw, VOTER_COLUMNS + ["roll_file"])
    v = voter_keys(v)
    v = v.withColumn("street_address", standardize("street_address"))
    v = voter_flags(v)
    v = precinct_key(v, county_codes)
    base = [F.col(c).alias(f"vf_{c}") for c in VOTER_COLUMNS + ["roll_file"]]
    derived = [
        F.col(c).alias(f"vf_{c}")
        for c in ["street_address", "street_address_no_prefix", "street_address_no_type", "residential",
                  "multi_unit", "cntyvtd"]
    ]
    return v.select(*base, *derived)
