"""Plan checks: no Cartesian products, filters and columns reach the scans."""

from __future__ import annotations

import contextlib
import io

from cohortlens.operators import cohort as co
from cohortlens.plans import jobs, study
from support import data_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_extract_plan_has_no_cartesian_product_and_prunes_scans(spark):
    location = data_dir("sf0.001")
    tables = jobs._tables(spark, location, jobs.COHORT_TABLES)
    inputs = co.tag_inputs(tables, study.STUDY)
    plan = _plan(co.build_cohort(tables, study.STUDY, inputs))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("sig:" not in s and "loaded_at" not in s for s in schemas)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(drug_exposure_start_date,2009-01-15)" in p for p in pushed)


def test_statistics_plans_have_no_cartesian_product(spark):
    frames = jobs.export_frames(spark, data_dir("sf0.001"))
    for build in (jobs.kaplan_meier_by_from, jobs.baseline_table_from, jobs.top_pathways_from,
                  jobs.transition_matrix_from, jobs.duration_drug_share_from):
        plan = _plan(build(frames))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, build.__name__


def test_queries_on_members_run_few_joins_per_stage(spark):
    for query in (jobs.comorbidity_flags_job, jobs.cohort_refresh_changes_job, jobs.cohort_end_dates_job):
        tree = _plan(query(spark, data_dir("sf0.001"))).split("\n\n")[0]
        assert tree.count("Join") <= 3, query.__name__
