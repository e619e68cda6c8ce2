"""Boundary cases of the cohort rules on hand-made people.

All records here are made up for the test.  The base person is a White,
non-Hispanic woman born in 1940, observed 2008-01-01 to 2010-12-31, with type
2 diabetes from 2008-09-01, metformin from 2009-03-01 (the index) to
2009-03-31, and glyburide on 2009-04-10.  Each other person changes one thing.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from cohortlens.plans import jobs

D = dt.date
INDEX = D(2009, 3, 1)
MET, GLY, GLI = 9001, 9002, 9003
T2DM, PREG, HTN, DEP, CHD, CKD, EGFR = 201826, 4088927, 320128, 440383, 317576, 46271022, 40771922


def day(offset: int) -> dt.date:
    return INDEX + dt.timedelta(days=offset)


def base(pid: int) -> dict:
    return {
        "person": [(pid, 8532, 1940, 8527, 38003564)],
        "obs": [(pid, D(2008, 1, 1), D(2010, 12, 31))],
        "drug": [(pid, MET, INDEX, D(2009, 3, 31)), (pid, GLY, D(2009, 4, 10), D(2009, 5, 9))],
        "cond": [(pid, T2DM, D(2008, 9, 1))],
        "meas": [],
    }


def variants() -> dict[int, dict]:
    people = {}

    def add(pid, change=None):
        rec = base(pid)
        if change:
            change(rec)
        people[pid] = rec

    def met_on(d):
        def f(r):
            r["drug"][0] = (r["drug"][0][0], MET, d, d + dt.timedelta(days=30))
        return f

    def cond(code, d):
        return lambda r: r["cond"].append((r["person"][0][0], code, d))

    add(1)
    add(2, met_on(D(2009, 1, 14)))
    add(3, met_on(D(2009, 1, 15)))
    add(4, met_on(D(2009, 12, 14)))
    add(5, met_on(D(2009, 12, 15)))
    add(6, lambda r: r["drug"].append((6, MET, D(2008, 6, 1), D(2008, 6, 30))))
    add(7, lambda r: r.__setitem__("obs", [(7, D(2008, 3, 1), D(2010, 12, 31))]))
    add(8, lambda r: r.__setitem__("obs", [(8, D(2008, 3, 2), D(2010, 12, 31))]))
    add(9, lambda r: r.__setitem__("person", [(9, 8532, 1991, 8527, 38003564)]))
    add(10, lambda r: r.__setitem__("person", [(10, 8532, 1992, 8527, 38003564)]))
    add(11, lambda r: r.__setitem__("person", [(11, 8532, 1940, 0, 38003564)]))
    for pid, off in ((12, -271), (13, -270), (14, 365), (15, 366), (16, -10)):
        add(pid, cond(PREG, day(off)))

    def preg_null_end(r):
        r["drug"][0] = (17, MET, INDEX, None)
        r["cond"].append((17, PREG, day(-10)))

    add(17, preg_null_end)
    for pid, off in ((18, -366), (19, -365), (20, 0), (21, 1)):
        add(pid, cond(HTN, day(off)))
    add(22, cond(CKD, day(100)))
    add(23, lambda r: r["meas"].extend([(23, EGFR, day(-5), 60.0), (23, EGFR, day(0), None), (23, EGFR, day(1), 50.0)]))
    add(24, lambda r: r["drug"].__setitem__(1, (24, GLY, D(2009, 12, 15), D(2010, 1, 14))))
    add(25, lambda r: r["drug"].__setitem__(1, (25, GLY, D(2009, 12, 16), D(2010, 1, 15))))
    add(26, lambda r: r.__setitem__("obs", [(26, D(2008, 1, 1), D(2009, 4, 1))]))
    add(27, lambda r: r["drug"].append((27, GLI, INDEX, D(2009, 3, 31))))
    add(28, lambda r: r.__setitem__("cond", [(28, T2DM, INDEX)]))
    for pid, dur in ((29, 180), (30, 365), (31, 731)):
        add(pid, lambda r, pid=pid, dur=dur: r.__setitem__("cond", [(pid, T2DM, day(-dur))]))
    add(32, lambda r: r["drug"].append((32, GLI, D(2009, 4, 10), D(2009, 5, 9))))
    add(33, lambda r: r["drug"].extend([
        (33, GLY, D(2009, 5, 10), D(2009, 6, 9)), (33, GLI, D(2009, 6, 10), D(2009, 7, 9)),
        (33, GLY, D(2009, 7, 10), D(2009, 8, 9)),
    ]))
    return people


@pytest.fixture(scope="module")
def location(spark):
    people = variants()
    rows = {k: [r for rec in people.values() for r in rec[k]] for k in ("person", "obs", "drug", "cond", "meas")}
    folder = tempfile.mkdtemp(prefix="cohortlens-rules-")
    concepts = [
        (1503297, "metformin"), (1559684, "glyburide"), (1560171, "glipizide"), (T2DM, "type 2 diabetes"),
        (PREG, "pregnancy"), (HTN, "hypertension"), (DEP, "depression"), (CHD, "coronary heart disease"),
        (CKD, "chronic kidney disease"), (EGFR, "eGFR"), (8532, "FEMALE"), (8507, "MALE"), (8527, "White"),
        (38003564, "Not Hispanic or Latino"), (MET, "metformin tablet"), (GLY, "glyburide tablet"),
        (GLI, "glipizide tablet"),
    ]
    roots = [1503297, 1559684, 1560171, T2DM, PREG, HTN, DEP, CHD, CKD, EGFR]
    ancestors = [(r, r) for r in roots] + [(1503297, MET), (1559684, GLY), (1560171, GLI)]
    frames = {
        "person": spark.createDataFrame(
            rows["person"], "person_id long, gender_concept_id long, year_of_birth int, race_concept_id long, ethnicity_concept_id long"
        ),
        "observation_period": spark.createDataFrame(
            rows["obs"], "person_id long, observation_period_start_date date, observation_period_end_date date"
        ),
        "drug_exposure": spark.createDataFrame(
            [(i, *r) for i, r in enumerate(rows["drug"])],
            "drug_exposure_id long, person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date",
        ),
        "condition_occurrence": spark.createDataFrame(
            [(i, *r) for i, r in enumerate(rows["cond"])],
            "condition_occurrence_id long, person_id long, condition_concept_id long, condition_start_date date",
        ),
        "measurement": spark.createDataFrame(
            [(i, p, c, d, v, "mL/min") for i, (p, c, d, v) in enumerate(rows["meas"])],
            "measurement_id long, person_id long, measurement_concept_id long, measurement_date date, value_as_number double, unit_source_value string",
        ),
        "concept": spark.createDataFrame(concepts, "concept_id long, concept_name string"),
        "concept_ancestor": spark.createDataFrame(ancestors, "ancestor_concept_id long, descendant_concept_id long"),
    }
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def index_people(spark, location):
    return {r["person_id"] for r in jobs.index_events_job(spark, location).collect()}


@pytest.fixture(scope="module")
def flags(spark, location):
    return {r["person_id"]: r for r in jobs.cohort_rule_flags_job(spark, location).collect()}


@pytest.fixture(scope="module")
def extract(spark, location):
    return jobs.build_cohort_job(spark, location).collect()


@pytest.fixture(scope="module")
def frames(spark, location):
    f = jobs.records_frames(spark, location)
    return f.exposures.collect(), {r["person_id"]: r for r in f.features.collect()}


def test_base_person(frames):
    _, patients = frames
    p = patients[1]
    assert (p["age_at_index"], p["diabetes_duration_days"], p["diabetes_duration"]) == (69, 181, "6–12 mo")
    assert p["cohort_end_date"] == D(2010, 1, 29) and p["time_to_escalation"] == 40


@pytest.mark.parametrize("pid,expected", [(2, False), (3, True), (4, True), (5, False)])
def test_entry_window_is_half_open(index_people, pid, expected):
    assert (pid in index_people) is expected


def test_earlier_use_keeps_window_index_but_fails_new_user_entry(spark, location, index_people):
    assert 6 in index_people
    new_users = {r["person_id"] for r in jobs.first_ever_index_job(spark, location).collect()}
    assert 6 not in new_users and 1 in new_users


@pytest.mark.parametrize("pid,expected", [(7, True), (8, False)])
def test_prior_observation(index_people, pid, expected):
    assert (pid in index_people) is expected


@pytest.mark.parametrize("pid,adult", [(9, True), (10, False)])
def test_age_ignores_birthdays(flags, pid, adult):
    assert flags[pid]["adult"] is adult


def test_unknown_race_fails_demographics(flags):
    assert flags[11]["allowed_demographics"] is False and flags[11]["passes_all"] is False


@pytest.mark.parametrize("pid,kept", [(12, True), (13, False), (14, False), (15, True)])
def test_pregnancy_window_rule(flags, pid, kept):
    assert flags[pid]["no_pregnancy"] is kept


def test_two_anchor_pregnancy_rule(spark, location):
    excluded = {r["person_id"] for r in jobs.pregnancy_exclusion_v23_job(spark, location).collect()}
    assert 16 in excluded and 17 not in excluded
    assert not excluded & {12, 13, 14, 15}


@pytest.mark.parametrize("pid,flag", [(18, 0), (19, 1), (20, 1), (21, 0)])
def test_hypertension_window(spark, location, pid, flag):
    got = {r["person_id"]: r["hypertension_flag"] for r in jobs.comorbidity_flags_job(spark, location).collect()}
    assert got[pid] == flag


def test_kidney_disease_after_index_counts(spark, location):
    got = {r["person_id"]: r["ckd_flag"] for r in jobs.comorbidity_flags_job(spark, location).collect()}
    assert got[22] == 1 and got[1] == 0


def test_latest_egfr_on_or_before_index(spark, location):
    got = {r["person_id"]: r for r in jobs.latest_egfr_at_index_job(spark, location).collect()}
    assert (got[23]["egfr_date"], got[23]["egfr_value"], got[23]["egfr_flag"]) == (INDEX, None, 1)
    assert got[1]["egfr_flag"] == 0 and got[1]["egfr_date"] is None


def test_censoring_after_entry_window(frames, extract):
    _, patients = frames
    assert patients[24]["time_to_escalation"] == 289
    rows25 = [r for r in extract if r["person_id"] == 25]
    assert rows25 and all(r["cohort_end_date"] == D(2009, 12, 16) for r in rows25)
    assert 25 not in patients


def test_observation_end_inside_follow_up(frames, extract):
    exposures, patients = frames
    assert any(r["person_id"] == 26 for r in extract)
    assert 26 not in patients and all(r["person_id"] != 26 for r in exposures)


def test_day_zero_and_late_diagnosis_leave_the_patient_frame(frames):
    exposures, patients = frames
    for pid in (27, 28):
        assert any(r["person_id"] == pid for r in exposures)
        assert pid not in patients


@pytest.mark.parametrize("pid,band,long", [(29, "0–6 mo", 0), (30, "6–12 mo", 1), (31, None, 1)])
def test_duration_band_edges(frames, pid, band, long):
    _, patients = frames
    assert patients[pid]["diabetes_duration"] == band and patients[pid]["dm_long"] == long


def test_same_day_drugs_order_by_name(frames):
    _, patients = frames
    assert patients[32]["second_line_drug_name"] == "glipizide"


def test_pathway_collapses_consecutive_repeats(spark, location):
    f = jobs.records_frames(spark, location)
    seq = {r["person_id"]: r for r in jobs.sequence_diversity_from(f).collect()}
    paths = {r["person_id"]: r["pathway"] for r in jobs.collapsed_pathways_from(f).collect()}
    pairs = sorted(
        (r["position"], r["from_drug"], r["to_drug"]) for r in jobs.drug_transitions_from(f).collect() if r["person_id"] == 33
    )
    assert (seq[33]["n_exposures"], seq[33]["n_distinct_drugs"]) == (4, 2)
    assert paths[33] == "glyburide → glipizide → glyburide"
    assert pairs == [(0, "glyburide", "glipizide"), (1, "glipizide", "glyburide")]
