"""Readers for the input tables, each with a declared schema.

Text is kept raw; blank is '' and stays distinct from null until a staging
step reads nulls as ''. Delimited sources (CSV for address points, TSV for
voter rolls) are bound by trimmed header name; Parquet sources by name.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.functions.text import blank

ADDRESS_SCHEMA = (
    "hash string, lon double, lat double, number string, street string, unit string, city string, "
    "district string, region string, postcode string, id string, source_file string, loaded_at timestamp"
)
ADDRESS_TEXT = ["number", "street", "unit", "city", "district", "region", "postcode", "id", "hash", "source_file"]

VOTER_COLUMNS = [
    "vanid", "sex", "age", "street_prefix", "street_no", "street_name", "street_type", "apt_type",
    "apt_no", "city", "state", "zip5", "precinct_name", "county_name",
]
VOTER_SCHEMA = ", ".join(f"{c} string" for c in VOTER_COLUMNS + ["roll_file"])

LOOKUP_SCHEMA = (
    "street_line string, zip_code string, candidate_index int, status string, rdi string, vacant string, "
    "active string, latitude double, longitude double, responded_at timestamp"
)
VALIDATION_CACHE_SCHEMA = (
    "oa_street_address string, oa_street_address_no_zip string, zip_code string, residential string, "
    "vacant string, active string, ss_lon double, ss_lat double, cached_at timestamp"
)
GEOCODE_CACHE_SCHEMA = (
    "vf_street_address string, vf_street_address_no_zip string, residential string, vacant string, "
    "active string, ss_lon double, ss_lat double, cached_at timestamp"
)
GEOM = "array<array<array<struct<x:double,y:double>>>>"
ZIP_SCHEMA = (
    f"zcta5ce10 string, geoid10 string, classfp10 string, aland10 long, awater10 long, "
    f"intptlat10 string, intptlon10 string, geom {GEOM}"
)
DISTRICT_SCHEMA = f"geoid string, statefp string, cd115fp string, namelsad string, aland long, geom {GEOM}"
PRECINCT_SCHEMA = f"cntyvtd string, cnty string, vtd string, cntykey long, vtdkey long, geom {GEOM}"
COUNTY_SCHEMA = "county_name string, county_code string"
BOUNDARY_FILES_SCHEMA = "layer_file string, shp binary, shx binary, dbf binary, prj binary"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_address_points(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw address points with the declared schema.

    ``fmt='csv'`` reads a folder of delivered CSV files (header row, upper-case
    names, blanks kept) and takes ``source_file`` from the file name.
    """
    if fmt == "parquet":
        return _parquet(spark, path, ADDRESS_SCHEMA)
    if fmt != "csv":
        raise ValueError(f"unsupported address format {fmt!r}")
    wanted = ["hash", "lon", "lat", "number", "street", "unit", "city", "district", "region", "postcode", "id"]

    def row(found: dict[str, str]) -> list:
        columns = {c: F.col(f"`{name}`") for c, name in found.items()}
        return [(columns[c].try_cast("double") if c in ("lon", "lat") else columns[c]).alias(c) for c in wanted] + [
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
        ]

    return _delimited(spark, path, ",", lambda name: name.strip().lower(), wanted, row, suffix=".csv")


# Roll-file header names (trimmed, lower-cased, spaces to '_') and the column each fills.
ROLL_HEADERS = {
    "voter_file_vanid": "vanid",
    "streetno": "street_no",
    "streetprefix": "street_prefix",
    "streetname": "street_name",
    "streettype": "street_type",
    "apttype": "apt_type",
    "aptno": "apt_no",
    "precinctname": "precinct_name",
    "countyname": "county_name",
}


def read_voter_rolls(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet",
                     headers: dict[str, str] | None = None) -> DataFrame:
    """Voter roll listings: the fourteen voter columns and ``roll_file``.

    Tab-separated rolls are bound by header name after trimming, lower-casing
    and turning spaces into '_'; ``headers`` maps such names to columns (roll
    files' own names by default, and the column names themselves always
    bind). Padded headers and extra columns are harmless; ``roll_file`` is the
    file name.
    """
    if fmt == "parquet":
        return _parquet(spark, paths, VOTER_SCHEMA)
    if fmt != "tsv":
        raise ValueError(f"unsupported voter roll format {fmt!r}")
    aliases = dict(ROLL_HEADERS if headers is None else headers)

    def column(name: str) -> str:
        plain = name.strip().lower().replace(" ", "_")
        return aliases.get(plain, plain)

    def row(found: dict[str, str]) -> list:
        return [F.col(f"`{found[c]}`").alias(c) for c in VOTER_COLUMNS] + [F.col("_metadata.file_name").alias("roll_file")]

    return _delimited(spark, paths, "\t", column, VOTER_COLUMNS, row)


def _files(spark: SparkSession, path: str, suffix: str) -> Iterator[tuple[str, str]]:
    """Path and first line of each file that ``path`` (a file, folder or pattern) names; hidden files don't count."""
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(settings)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(settings)
    open_ = list(files.globStatus(place) or [])
    while open_:
        found = open_.pop()
        name = found.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if found.isDirectory():
            open_ += files.listStatus(found.getPath())
        elif suffix in name:
            stream, codec = files.open(found.getPath()), codecs.getCodec(found.getPath())
            if codec:
                stream = codec.createInputStream(stream)
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            yield found.getPath().toString(), reader.readLine()
            reader.close()


def _delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str,
    column: Callable[[str], str],
    wanted: Sequence[str],
    row: Callable[[dict[str, str]], list],
    suffix: str = "",
) -> DataFrame:
    """Rows of delimited text files, each column found by its name in the file's own header.

    Only the first line of each file is read here. Files with equal headers are one scan.
    ``column`` turns a header name into a column's name, ``row`` makes the result's columns.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in [paths] if isinstance(paths, str) else paths:
        for file, header in _files(spark, path, suffix):
            if header is not None:
                groups.setdefault(tuple(next(csv.reader([header.lstrip("\ufeff")], delimiter=sep))), []).append(file)
    if not groups:
        raise ValueError(f"no file with a header in {paths}")
    out = None
    for names, files in groups.items():
        own = [f"c{i}" for i in range(len(names))]
        found = {column(name): c for name, c in reversed(list(zip(names, own, strict=True)))}
        if missing := [c for c in wanted if c not in found]:
            raise ValueError(f"the header of {files[0]} lacks {missing}")
        scan = spark.read.option("header", True).option("enforceSchema", True).option("sep", sep)
        rows = scan.schema(", ".join(f"{c} string" for c in own)).csv(sorted(files)).select(*row(found))
        out = rows if out is None else out.unionByName(rows)
    return out


def stage_raw_addresses(raw: DataFrame) -> DataFrame:
    """The staged raw address table: ``oa_`` names, null text as ''."""
    cols = ["lon", "lat", "number", "street", "unit", "city", "district", "region", "postcode", "id", "hash", "source_file"]
    return raw.select(*[(blank(c) if c in ADDRESS_TEXT else F.col(c)).alias(f"oa_{c}") for c in cols])


def stage_raw_voters(raw: DataFrame) -> DataFrame:
    """The staged raw voter table: ``vf_`` names, null text as ''."""
    return raw.select(*[blank(c).alias(f"vf_{c}") for c in VOTER_COLUMNS + ["roll_file"]])


class Tables:
    """The input tables of one delivery folder (one Parquet file per table)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def address_points(self) -> DataFrame:
        return read_address_points(self.spark, self.path("address_points"))

    def voter_rolls(self) -> DataFrame:
        return read_voter_rolls(self.spark, self.path("voter_rolls"))

    def lookup_responses(self) -> DataFrame:
        return _parquet(self.spark, self.path("lookup_responses"), LOOKUP_SCHEMA)

    def validation_cache(self) -> DataFrame:
        return _parquet(self.spark, self.path("validation_cache"), VALIDATION_CACHE_SCHEMA)

    def geocode_cache(self) -> DataFrame:
        return _parquet(self.spark, self.path("geocode_cache"), GEOCODE_CACHE_SCHEMA)

    def zip_areas(self) -> DataFrame:
        return _parquet(self.spark, self.path("zip_areas"), ZIP_SCHEMA)

    def districts(self) -> DataFrame:
        return _parquet(self.spark, self.path("districts"), DISTRICT_SCHEMA)

    def precincts(self) -> DataFrame:
        return _parquet(self.spark, self.path("precincts"), PRECINCT_SCHEMA)

    def county_codes(self) -> DataFrame:
        return _parquet(self.spark, self.path("county_codes"), COUNTY_SCHEMA)

    def boundary_files(self) -> DataFrame:
        return _parquet(self.spark, self.path("boundary_files"), BOUNDARY_FILES_SCHEMA)
