"""The linkage job end to end: fuzzy matching against difflib, laws of the
funnel, and the lookup caches across runs."""

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark, same
from doorgap.functions.fuzzy import ratio_py
from doorgap.plans import oracles
from doorgap.plans.linkage import LinkageJob
from doorgap.sources.store import Store
from doorgap.sources.tables import Tables

FUZZY_SQL = f"""
WITH u AS ({oracles.UNMATCHED_VOTERS_SQL}),
a AS ({oracles.UNMATCHED_ADDRESSES_SQL}),
t AS (SELECT DISTINCT vf_street_no, vf_zip5, vf_street_address FROM u),
c AS (SELECT t.*, a.oa_street_address AS cand, ratio(a.oa_street_address, t.vf_street_address) AS r
      FROM t JOIN a ON a.oa_number = t.vf_street_no AND a.oa_postcode = t.vf_zip5),
best AS (SELECT vf_street_no, vf_zip5, vf_street_address, arg_max(cand, (r, cand)) AS m FROM c WHERE r >= 0.6
         GROUP BY ALL)
SELECT t.vf_street_no, t.vf_zip5, t.vf_street_address, coalesce(best.m, '') AS fuzzy_match,
       CASE WHEN best.m IS NULL THEN 0.0 ELSE ratio(t.vf_street_address, best.m) END AS fuzzy_score
FROM t LEFT JOIN best USING (vf_street_no, vf_zip5, vf_street_address)"""


@pytest.fixture(scope="module")
def job(spark, data_dir):
    return LinkageJob(Tables(spark, f"{data_dir}/sf0.01"), Store.fresh(spark, "test"))


def test_fuzzy_best_match_equals_difflib(job, data_dir):
    con = duck(f"{data_dir}/sf0.01")
    con.create_function("ratio", ratio_py, ["VARCHAR", "VARCHAR"], "DOUBLE")
    cols = ["vf_street_no", "vf_zip5", "vf_street_address", "fuzzy_match", "fuzzy_score"]
    a = rows_of_spark(job.best_matches, cols)
    b = rows_of_duck(con, FUZZY_SQL, cols)
    assert same(a, b), diff(a, b)


def test_every_voter_located_once(job):
    assert job.located.count() == job.voters.count()
    methods = {r[0] for r in job.located.select("match_method").distinct().collect()}
    assert methods <= {"exact", "fuzzy", "geocoded"}
    key = ["vf_vanid", "vf_roll_file", "vf_street_address"]
    v = job.voters.groupBy(key).count()
    loc = job.located.groupBy(key).count()
    assert v.exceptAll(loc).count() == 0 and loc.exceptAll(v).count() == 0


def test_final_homes_rules(job):
    homes = job.run()
    assert homes.filter(F.col("join_mask") != 0).count() == 0
    assert homes.filter(F.col("residential").isNotNull() & (F.col("residential") != "Residential")).count() == 0
    assert homes.filter((F.col("vacant") == "Y") | (F.col("active") == "N")).count() == 0
    assert homes.select("oa_street_address").distinct().count() == homes.count()
    counts = dict((r.stage, r.n) for r in job.funnel_counts().collect())
    assert counts["final_homes"] == homes.count()
    assert counts["exact_voters"] + counts["leftover_voters"] == counts["voters"]
    assert counts["fuzzy_voters"] + counts["geocode_voters"] == counts["leftover_voters"]


def test_second_run_looks_up_nothing(spark, data_dir):
    store = Store.fresh(spark, "rerun")
    first = LinkageJob(Tables(spark, f"{data_dir}/sf0.01"), store)
    v1 = first.validation
    g1 = first.geocodes
    looked = v1.filter(F.col("source") == "lookup").count()
    assert looked > 0
    failed1 = {r[0] for r in v1.filter(F.col("source") == "failed").select("oa_street_address").collect()}
    second = LinkageJob(Tables(spark, f"{data_dir}/sf0.01"), Store(spark, store.root + "/again"))
    # same caches: point the second run's caches at the first run's appended rows
    second.__dict__["validation_cache"] = first.validation_cache
    second.__dict__["geocode_cache"] = first.geocode_cache
    pending = {r[0] for r in second.pending_lookups.collect()}
    assert pending == failed1
    v2 = second.validation
    assert v2.filter(F.col("source") == "lookup").count() == 0
    assert second.geocodes.filter(F.col("source") == "lookup").count() == 0
    cols = ["oa_street_address", "residential", "vacant", "active", "ss_lon", "ss_lat"]
    assert same(rows_of_spark(v1, cols), rows_of_spark(v2, cols))
    assert g1.count() == second.geocodes.count()
