"""Tie sums, the hazards test, likelihoods without a maximum and propensity weights against plain NumPy.

All patients here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from cohortlens.plans import jobs
from support import data_dir, duckdb_rows
from test_statistics import _fit_numpy


def patients(n, seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 2, n), rng.normal(60, 9, n).round()])
    time = np.ceil(rng.exponential(12 / np.exp(0.6 * x[:, 0])) + 3 * x[:, 0]).astype(int)
    return time, (rng.random(n) < 0.8).astype(int), x


def hazards_chi2(time, event, x, beta):
    """Drift of the scaled residuals with time, from the residual of every single event."""
    w = np.exp((x - x.mean(0)) @ beta)
    residuals, times = [], []
    information = np.zeros((x.shape[1],) * 2)
    for t in np.unique(time[event == 1]):
        risk, dead = time >= t, (time == t) & (event == 1)
        means = []
        for j in range(dead.sum()):
            v = np.where(dead, (1 - j / dead.sum()) * w, w)[risk]
            mean = v @ x[risk] / v.sum()
            information += (x[risk].T * v) @ x[risk] / v.sum() - np.outer(mean, mean)
            means.append(mean)
        residuals += list(x[dead] - np.mean(means, axis=0))
        times += [t] * dead.sum()
    variance, g = np.linalg.inv(information), np.array(times) - np.mean(times)
    scaled = len(times) * np.array(residuals) @ variance
    return (g @ scaled) ** 2 / (len(times) * np.diag(variance) * (g @ g))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_attempted_model_is_reported(spark, scale):
    rows = {(r["family"], r["model"]): r for r in jobs.model_fit_report_job(spark, data_dir(scale)).collect()}
    assert len([k for k in rows if k[0] == "contrast"]) == 6
    assert len([k for k in rows if k[0] == "interaction"]) == 18
    screened = {r["stratum"]: r["n"] for r in jobs.screen_strata_job(spark, data_dir(scale)).collect()}
    assert {model: r["n"] for (family, model), r in rows.items() if family == "group"} == screened
    shown = {r["stratum"]: r["n"] for r in jobs.cox_by_group_job(spark, data_dir(scale)).collect()}
    assert {m: r["n_used"] for (f, m), r in rows.items() if f == "group" and r["status"] == "fitted"} == shown
    for r in rows.values():
        assert (r["n_used"] is None) == (r["status"] in ("too small", "no covariates")) == (r["iterations"] is None)


def test_starters_model_equals_a_fit_of_the_starter_frame(spark):
    location = data_dir("sf0.01")
    got = {r["covariate"]: r for r in jobs.cox_all_starters_job(spark, location).collect()}
    people = [r for r in jobs.starter_frame_job(spark, location).collect()]
    assert {r["n"] for r in got.values()} == {len(people)}
    assert {r["events"] for r in got.values()} == {sum(p["event"] for p in people)}
    columns = {
        "age_at_index": [p["age_at_index"] for p in people], "male": [p["gender"] == "MALE" for p in people],
        "contact_days": [p["contact_days"] for p in people], **{f: [p[f] for p in people] for f in ("chd", "ckd", "depression", "hypertension")},
        "race_black": [p["race"] == "Black or African American" for p in people], "race_asian": [p["race"] == "Asian" for p in people],
        "dur_6_12": [p["diabetes_duration"] == "6–12 mo" for p in people], "dur_12_18": [p["diabetes_duration"] == "12–18 mo" for p in people],
        "dur_18_24": [p["diabetes_duration"] == "18–24 mo" for p in people],
        "race_native_american": [p["race"] == "American Indian or Alaska Native" for p in people],
        "race_pacific_islander": [p["race"] == "Native Hawaiian or Other Pacific Islander" for p in people],
    }
    x = np.column_stack([columns[c] for c in got]).astype(float)
    time, event = (np.array([p[c] for p in people]) for c in ("time", "event"))
    assert {r["status"] for r in got.values()} == {"ok"}
    coef, se = _fit_numpy(time.astype(float), event, x)
    assert [r["coef"] for r in got.values()] == pytest.approx(list(coef), abs=2e-6)
    assert [r["se"] for r in got.values()] == pytest.approx(list(se), abs=2e-6)


def test_time_varying_model_is_the_maximum_of_a_day_by_day_likelihood(spark):
    location = data_dir("sf0.01")
    got = {r["covariate"]: r for r in jobs.cox_time_varying_job(spark, location).collect()}
    people = jobs.starter_frame_job(spark, location).collect()
    assert {(r["n"], r["events"], r["status"]) for r in got.values()} == {(len(people), sum(p["event"] for p in people), "ok")}
    codes = {(r["set_name"], r["concept_id"]) for r in jobs.expand_concept_sets_job(spark, location).collect()}
    flags = ("hypertension", "depression", "chd", "ckd")
    first = {}
    for person, code, day in duckdb_rows(location, "SELECT person_id, condition_concept_id, condition_start_date FROM condition_occurrence")[1]:
        for f in flags:
            if (f, code) in codes:
                first[person, f] = min(day, first.get((person, f), day))
    fixed = {
        "age_at_index": lambda p: p["age_at_index"], "male": lambda p: p["gender"] == "MALE", "contact_days": lambda p: p["contact_days"],
        "race_black": lambda p: p["race"] == "Black or African American", "race_asian": lambda p: p["race"] == "Asian",
        "race_native_american": lambda p: p["race"] == "American Indian or Alaska Native",
        "race_pacific_islander": lambda p: p["race"] == "Native Hawaiian or Other Pacific Islander",
        "dur_6_12": lambda p: p["diabetes_duration"] == "6–12 mo", "dur_12_18": lambda p: p["diabetes_duration"] == "12–18 mo",
        "dur_18_24": lambda p: p["diabetes_duration"] == "18–24 mo",
    }
    assert set(flags) <= set(got)

    def value(p, c, t):
        if c in fixed:
            return float(fixed[c](p))
        onset = first.get((p["person_id"], c))
        return float(onset is not None and (onset - p["index_date"]).days < t)

    beta = np.array([r["coef"] for r in got.values()])
    slope, bend = np.zeros(len(beta)), np.zeros((len(beta), len(beta)))
    for t in {p["time"] for p in people if p["event"]}:
        at_risk = [p for p in people if p["time"] >= t]
        x = np.array([[value(p, c, t) for c in got] for p in at_risk])
        now = np.array([p["time"] == t and p["event"] == 1 for p in at_risk])
        w = np.exp(x @ beta)
        for i in range(now.sum()):
            v = w * (1 - now * i / now.sum())
            mean = v @ x / v.sum()
            slope -= mean
            bend += (x * v[:, None]).T @ x / v.sum() - np.outer(mean, mean)
        slope += x[now].sum(axis=0)
    assert np.abs(np.linalg.solve(bend, slope)).max() < 2e-6
    assert [r["se"] for r in got.values()] == pytest.approx(list(np.sqrt(np.diag(np.linalg.inv(bend)))), abs=2e-6)
