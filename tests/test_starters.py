"""Escalation among all metformin starters, and changes of the cohort as records arrive late."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from cohortlens.functions.distributions import chi2_sf
from cohortlens.plans import jobs, study
from support import data_dir, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incidence_of_competing_classes_matches_a_loop_over_days(spark, scale):
    people = jobs.starter_frame_job(spark, data_dir(scale)).collect()
    classes = {drug: name for name, drugs in study.PATHWAY_CLASSES.items() for drug in drugs}
    ends = [(p["time"], classes.get(p["second_line_drug_name"], "Other")) for p in people if p["event"]]
    free, total, expected = 1.0, defaultdict(float), {}
    for day in sorted({t for t, _ in ends}):
        at_risk = sum(p["time"] >= day for p in people)
        events = Counter(c for t, c in ends if t == day)
        for c in {c for _, c in ends}:
            total[c] += free * events[c] / at_risk
            expected[c, day] = (at_risk, events[c], pytest.approx(total[c], abs=1e-6))
        free *= 1 - sum(events.values()) / at_risk
    got = jobs.escalation_incidence_job(spark, data_dir(scale)).collect()
    assert {(r["drug_class"], r["time"]): (r["at_risk"], r["events"], r["incidence"]) for r in got} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_code_screen_matches_a_test_per_code(spark, scale):
    location = data_dir(scale)
    people = {r["person_id"]: r for r in jobs.starter_frame_job(spark, location).collect()}
    records = " UNION ".join(
        f"SELECT person_id, {day}, {code} FROM {table}"
        for table, day, code in [
            ("drug_exposure", "drug_exposure_start_date", "drug_concept_id"),
            ("condition_occurrence", "condition_start_date", "condition_concept_id"),
            ("measurement", "measurement_date", "measurement_concept_id"),
        ]
    )
    above = defaultdict(set)
    for ancestor, code in duckdb_rows(location, "SELECT ancestor_concept_id, descendant_concept_id FROM concept_ancestor")[1]:
        above[code].add(ancestor)
    held = defaultdict(set)
    for person, day, code in duckdb_rows(location, records)[1]:
        if person in people and code and 1 <= (people[person]["index_date"] - day).days <= 365:
            for c in {code} | above[code]:
                held[c].add(person)
    expected = {}
    for code, having in held.items():
        if not 2 <= len(having) <= len(people) - 2:
            continue
        total = spread = 0.0
        for t in {p["time"] for p in people.values() if p["event"]}:
            at_risk = [i for i, p in people.items() if p["time"] >= t]
            d, n, k = sum(people[i]["time"] == t and people[i]["event"] for i in at_risk), len(at_risk), len(having & set(at_risk))
            total += d * k / n
            spread += d * (n - d) / (n - 1) * k * (n - k) / n**2 if n > 1 else 0
        events = sum(people[i]["event"] for i in having)
        chi2 = (events - total) ** 2 / spread if spread else None
        expected[code] = (len(having), events, total, chi2, chi2_sf(chi2, 1))
    known = [e[4] for e in expected.values() if e[4] is not None]
    names = dict(duckdb_rows(location, "SELECT concept_id, concept_name FROM concept")[1])
    rows = jobs.baseline_code_screen_job(spark, location).collect()
    got = {r["concept_id"]: r for r in rows}
    assert len(rows) == len(got) and set(got) == set(expected) and got
    for code, (n, events, total, chi2, p) in expected.items():
        r = got[code]
        assert (r["n_with"], r["events"], r["concept_name"]) == (n, events, names.get(code))
        assert r["expected"] == pytest.approx(total, abs=1e-6)
        if p is None:
            assert (r["chi2"], r["p"], r["q"]) == (None, None, None)
        else:
            rates = [len(known) * x / sum(y <= x + 1e-12 for y in known) for x in known if x >= p - 1e-12]
            assert (r["chi2"], r["p"], r["q"]) == pytest.approx((chi2, p, min(rates)), abs=1e-6)
