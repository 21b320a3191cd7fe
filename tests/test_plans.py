"""Physical plans: no nested-loop or cartesian joins, no row-at-a-time
Python, pruned scans, and a broadcast polygon side only when measured small."""

import contextlib
import io

import pytest

from doorgap.operators import linkage
from doorgap.plans import jobs
from doorgap.plans.linkage import LinkageJob
from doorgap.sources.store import Store
from doorgap.sources.tables import Tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def job(spark, data_dir):
    return LinkageJob(Tables(spark, f"{data_dir}/sf0.001"), Store.fresh(spark, "plans"), materialize=True)


def _assert_clean(plan: str):
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan  # row-at-a-time Python UDF


@pytest.mark.parametrize("stage", ["deduplicated", "clipped", "best_matches", "still_unmatched", "located",
                                   "masked", "eligible", "final_homes"])
def test_linkage_stages_have_no_nested_loops(job, stage):
    _assert_clean(plan_of(getattr(job, stage)))


def test_fuzzy_scoring_is_arrow_batched(spark, data_dir):
    j = LinkageJob(Tables(spark, f"{data_dir}/sf0.001"), Store.fresh(spark, "plans"), materialize=False)
    plan = plan_of(j.best_matches)
    assert "ArrowEvalPython" in plan
    _assert_clean(plan)


def test_point_in_polygon_broadcasts_small_index(spark, data_dir):
    df = jobs.backfill_zip(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    _assert_clean(plan)


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.point_extent(spark, f"{data_dir}/sf0.001"))
    read = [ln for ln in plan.splitlines() if "ReadSchema" in ln][0]
    assert "lon" in read and "lat" in read and "street" not in read and "hash" not in read


@pytest.mark.parametrize("name", ["nearest_voter_distance", "heat_map", "coverage_by_zip"])
def test_reports_have_no_nested_loops(spark, data_dir, name):
    _assert_clean(plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")))


def test_funnel_counts_join_nothing(job):
    """Each count reads a written stage; one plan of all stages at once would outgrow Spark's driver."""
    job.run()
    plan = plan_of(job.funnel_counts())
    assert "Join" not in plan


@pytest.mark.parametrize("link", [linkage.exact_match, linkage.unmatched_addresses,
                                  lambda a, v: linkage.unmatched_voters(v, a)])
def test_tables_that_grow_are_not_broadcast(spark, link):
    """However small a table looks when packed, its keys stay off Spark's driver."""
    addresses = spark.range(9).selectExpr("concat(id, ' oak st 78701') oa_street_address", "1D oa_lon", "2D oa_lat")
    voters = spark.range(9).selectExpr("'7' vf_vanid", "'a.tsv' vf_roll_file", "concat(id, ' OAK ST 78701') vf_street_address")
    assert "Broadcast" not in plan_of(link(addresses, voters))
