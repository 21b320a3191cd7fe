"""Each job against its reference SQL in DuckDB, on the sf0.01 and odd tables."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark, same
from doorgap.plans import jobs, oracles

JOBS = {
    "load_address_points": jobs.load_address_points,
    "load_voter_rolls": jobs.load_voter_rolls,
    "normalize_columns": jobs.normalize_columns,
    "drop_invalid_addresses": jobs.drop_invalid_addresses,
    "quarantine_invalid_addresses": jobs.quarantine_invalid_addresses,
    "address_key": jobs.address_key_job,
    "standardize_streets": jobs.standardize_streets,
    "voter_keys": jobs.voter_keys,
    "voter_flags": jobs.voter_flags,
    "precinct_key": jobs.precinct_key,
    "split_address_zip": jobs.split_address_zip,
    "prepare_voters": jobs.prepare_voters,
    "select_districts": jobs.select_districts_job,
    "union_sources": jobs.union_sources,
    "union_distinct": jobs.union_distinct,
    "duplicate_voter_listings": jobs.duplicate_voter_listings,
    "point_extent": jobs.point_extent,
    "make_points": jobs.make_points,
    "polygon_bounds": jobs.polygon_bounds,
    "label_counts": jobs.label_counts,
    "cluster_sizes": jobs.cluster_sizes,
    "cluster_size_stats": jobs.cluster_size_stats,
    "voter_roll_problems": jobs.voter_roll_problems,
    "dedupe_by_key": jobs.dedupe_by_key,
    "drop_suffix_duplicates": jobs.drop_suffix_duplicates,
    "backfill_zip": jobs.backfill_zip,
    "zip_repair_report": jobs.zip_repair_report,
    "project_points": jobs.project_points,
    "assign_precinct": jobs.assign_precinct_job,
    "prepare_addresses": jobs.prepare_addresses,
    "clip_to_districts": jobs.clip_to_districts_job,
    "exact_match": jobs.exact_match,
    "unmatched_addresses": jobs.unmatched_addresses,
    "unmatched_voters": jobs.unmatched_voters,
    "distinct_voter_addresses": jobs.distinct_voter_addresses,
    "upsert_address_files": jobs.upsert_address_files,
}

ODD_SUBSET = ["load_address_points", "prepare_voters", "dedupe_by_key", "drop_suffix_duplicates", "backfill_zip",
              "assign_precinct", "prepare_addresses", "unmatched_voters"]


def test_every_oracle_has_a_job():
    assert set(oracles.oracle_queries()) == set(JOBS)


def _check(spark, folder, name):
    df = JOBS[name](spark, folder)
    cols = df.columns
    a = rows_of_spark(df, cols)
    b = rows_of_duck(duck(folder), oracles.oracle_queries()[name], cols)
    assert same(a, b), diff(a, b)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_sf001(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.01", name)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_odd(spark, data_dir, name):
    _check(spark, f"{data_dir}/odd", name)
