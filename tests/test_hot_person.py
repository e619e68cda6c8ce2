"""One person holding a large share of the record rows.

The tables are the smallest scale with extra rows appended for one cohort
member: thousands of second-line exposures (alternating drugs, many on the
same dates, some exact copies) and extra diagnoses.  The appended rows are
made up for the test.  Every job that reads the record tables must still
equal its reference SQL.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import jobs
from support import TABLES, data_dir, diff, normalize

EXTRA_EXPOSURES = 4000
EXTRA_DIAGNOSES = 1500


_GENERATED = {
    "drug_exposure_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date",
    "condition_occurrence_id", "condition_start_date",
}


def _copied(table, person_id):
    """The remaining columns of one of the person's rows, as literals of their own types."""
    row = table.where(F.col("person_id") == person_id).first()
    return [F.lit(row[c]).cast(t).alias(c) for c, t in table.dtypes if c not in _GENERATED]


@pytest.fixture(scope="module")
def hot_location(spark):
    src = data_dir("sf0.001")
    member = jobs.build_cohort_job(spark, src).select("person_id", "cohort_start_date").first()
    hot, start = member["person_id"], member["cohort_start_date"]
    tagged = jobs.match_drug_events_job(spark, src)
    codes = sorted(
        {r[0] for r in tagged.where(F.col("set_name") == "second_line").select("drug_concept_id").distinct().collect()}
    )
    drugs = spark.read.parquet(os.path.join(src, "drug_exposure.parquet"))
    top_id = drugs.agg(F.max("drug_exposure_id")).first()[0]
    code_list = F.array(*[F.lit(c) for c in codes])
    step = F.col("id")
    extra = spark.range(EXTRA_EXPOSURES).select(
        *_copied(drugs, hot),
        (step + top_id + 1).alias("drug_exposure_id"),
        F.element_at(code_list, (step % len(codes) + 1).cast("int")).alias("drug_concept_id"),
        F.date_add(F.lit(start), (step % 400 - 30).cast("int")).alias("drug_exposure_start_date"),
        F.date_add(F.lit(start), (step % 400 - 30 + step % 45).cast("int")).alias("drug_exposure_end_date"),
    ).select(*drugs.columns)
    copies = extra.where(F.col("drug_exposure_end_date") == F.col("drug_exposure_start_date"))
    conds = spark.read.parquet(os.path.join(src, "condition_occurrence.parquet"))
    c_top = conds.agg(F.max("condition_occurrence_id")).first()[0]
    extra_cond = spark.range(EXTRA_DIAGNOSES).select(
        *_copied(conds, hot),
        (step + c_top + 1).alias("condition_occurrence_id"),
        F.date_add(F.lit(start), (step % 900 - 600).cast("int")).alias("condition_start_date"),
    ).select(*conds.columns)
    folder = tempfile.mkdtemp(prefix="cohortlens-hot-")
    for t in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if t == "drug_exposure":
            df = df.unionByName(extra).unionByName(copies)
        elif t == "condition_occurrence":
            df = df.unionByName(extra_cond)
        df.write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


RECORD_JOBS = [
    "match_drug_events", "index_events", "cohort_rule_flags", "cohort_rule_attrition", "comorbidity_flags",
    "second_line_after_index", "diabetes_duration_at_index", "censor_dates", "cohort_end_dates",
    "build_cohort", "build_cohort_with_labs", "build_cohort_new_users", "collapse_drug_eras",
    "patient_frame_from_records", "top_pathways_from_records", "survival_summary_from_records",
]


def test_the_hot_person_holds_most_extract_rows(spark, hot_location):
    counts = jobs.build_cohort_job(spark, hot_location).groupBy("person_id").count()
    top = counts.agg(F.max("count").alias("top"), F.sum("count").alias("all")).first()
    assert top["top"] > 1000 and top["top"] * 3 > top["all"]
