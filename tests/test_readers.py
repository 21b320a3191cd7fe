"""Delimited readers on small files written here (made-up rows)."""

import csv
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from doorgap.sources.tables import VOTER_COLUMNS, read_address_points, read_voter_rolls, stage_raw_addresses, stage_raw_voters


def test_address_csv_keeps_blanks_and_file_name(spark):
    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(d, "city_a.csv"), "w") as f:
        f.write("LON,LAT,NUMBER,STREET,UNIT,CITY,DISTRICT,REGION,POSTCODE,ID,HASH\n")
        f.write("-97.7,30.2,100,Oak St,,Austin,,TX,78701,1,h1\n")
        f.write(",,0,,,,,,,2,h2\n")
    with open(os.path.join(d, "notes.txt"), "w") as f:
        f.write("not an address file\n")
    raw = read_address_points(spark, d, fmt="csv")
    rows = {r.oa_hash: r for r in stage_raw_addresses(raw).collect()}
    assert set(rows) == {"h1", "h2"}
    assert rows["h1"].oa_lon == -97.7 and rows["h1"].oa_unit == "" and rows["h1"].oa_source_file == "city_a.csv"
    assert rows["h2"].oa_lon is None and rows["h2"].oa_street == "" and rows["h2"].oa_number == "0"


def test_voter_tsv_binds_padded_headers(spark):
    d = tempfile.mkdtemp(prefix="tsv-", dir="/tmp")
    header = ["Voter File VANID", " Sex", "Age ", "StreetPrefix", "StreetNo", "StreetName", "StreetType", "AptType",
              "AptNo", "City", "State", "Zip5", "PrecinctName", "CountyName", "Extra"]
    row = ["1001", "F", "40", "", "12", "Oak", "St", "", "", "Austin", "TX", "78701", "101", "Travis", "x"]
    with open(os.path.join(d, "roll_a.tsv"), "w") as f:
        f.write("\t".join(header) + "\n" + "\t".join(row) + "\n")
    v = stage_raw_voters(read_voter_rolls(spark, d, fmt="tsv")).first()
    assert v.vf_vanid == "1001" and v.vf_sex == "F" and v.vf_age == "40"
    assert v.vf_street_prefix == "" and v.vf_street_no == "12" and v.vf_county_name == "Travis"
    assert v.vf_roll_file == "roll_a.tsv"


def test_files_with_other_column_order(spark):
    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    header = ["LON", "LAT", "NUMBER", "STREET", "UNIT", "CITY", "DISTRICT", "REGION", "POSTCODE", "ID", "HASH"]
    row = dict(zip(header, ["-97.7", "30.2", "100", "Oak, St", "", "Austin", "", "TX", "78701", "1", "h"], strict=True))
    orders = {"a": header, "b": header[::-1], "c": ["EXTRA", *header[3:], *header[:3]]}
    for name, order in orders.items():
        with open(os.path.join(d, f"{name}.csv"), "w", newline="") as f:
            csv.writer(f).writerows([order, [row.get(c, "x") for c in order]])
    rows = read_address_points(spark, d, fmt="csv").drop("loaded_at").collect()
    assert {r.source_file for r in rows} == {"a.csv", "b.csv", "c.csv"}
    assert {r.asDict()["street"] + r.city + r.postcode + r.hash + r.number for r in rows} == {"Oak, StAustin78701h100"}
    assert {(r.lon, r.lat, r.unit or "") for r in rows} == {(-97.7, 30.2, "")}


def test_rolls_with_other_column_order(spark):
    d = tempfile.mkdtemp(prefix="tsv-", dir="/tmp")
    values = {c: f"value of {c}" for c in VOTER_COLUMNS}
    for name, order in {"a": VOTER_COLUMNS, "b": VOTER_COLUMNS[::-1]}.items():
        with gzip.open(os.path.join(d, f"{name}.tsv.gz"), "wt") as f:
            f.write("\t".join(order) + "\n" + "\t".join(values[c] for c in order) + "\n")
    paths = [os.path.join(d, "a.tsv.gz"), os.path.join(d, "b*")]
    rows = [r.asDict() for r in read_voter_rolls(spark, paths, fmt="tsv").collect()]
    assert sorted(r.pop("roll_file") for r in rows) == ["a.tsv.gz", "b.tsv.gz"]
    assert rows == [values, values]
