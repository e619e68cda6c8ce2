"""Jobs without SQL checked against brute-force recomputations on the same rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from cohortlens.functions.distributions import chi2_sf
from cohortlens.operators.temporal import collapse_eras
from cohortlens.plans import jobs, study
from support import data_dir
from test_statistics import _fit_numpy


def _logrank_numpy(time, event, group):
    levels = sorted(set(group))
    k = len(levels)
    u = np.zeros(k)
    v = np.zeros((k, k))
    for t in sorted(set(time[event == 1])):
        at_risk = time >= t
        n = at_risk.sum()
        d = ((time == t) & (event == 1)).sum()
        ng = np.array([(at_risk & (group == g)).sum() for g in levels], dtype=float)
        dg = np.array([((time == t) & (event == 1) & (group == g)).sum() for g in levels], dtype=float)
        u += dg - d * ng / n
        if n > 1:
            w = d * (n - d) / (n - 1)
            v += w * (np.diag(ng / n) - np.outer(ng, ng) / n**2)
    return float(u[:-1] @ np.linalg.solve(v[:-1, :-1], u[:-1]))


def test_eras_with_padding(spark):
    import datetime as dt

    d = dt.date
    rows = [
        (1, "a", d(2009, 1, 1), d(2009, 1, 10)),
        (1, "a", d(2009, 1, 12), d(2009, 1, 20)),
        (1, "a", d(2009, 1, 5), d(2009, 1, 8)),
        (1, "a", d(2009, 3, 1), d(2009, 3, 2)),
        (1, "b", d(2009, 1, 11), d(2009, 1, 11)),
    ]
    df = spark.createDataFrame(rows, "person_id long, ingredient string, s date, e date")
    tight = sorted(tuple(r) for r in collapse_eras(df, ["person_id", "ingredient"], "s", "e", 0).collect())
    padded = sorted(tuple(r) for r in collapse_eras(df, ["person_id", "ingredient"], "s", "e", 2).collect())
    assert tight == [
        (1, "a", d(2009, 1, 1), d(2009, 1, 10), 2),
        (1, "a", d(2009, 1, 12), d(2009, 1, 20), 1),
        (1, "a", d(2009, 3, 1), d(2009, 3, 2), 1),
        (1, "b", d(2009, 1, 11), d(2009, 1, 11), 1),
    ]
    assert padded[0] == (1, "a", d(2009, 1, 1), d(2009, 1, 20), 3)


def test_subgroup_model_equals_numpy_ridge_fit_on_its_rows(spark):
    frames = jobs.export_frames(spark, data_dir("sf0.01"))
    table = jobs.cox_by_group_from(frames).collect()
    stratum = "Gender=FEMALE"
    got = {r["covariate"]: r["hr"] for r in table if r["stratum"] == stratum}
    split_covs = next(covs for label, _, covs in study.SUBGROUP_SPLITS if label == "Gender")
    covs = [c for c in split_covs if c in got]
    rows = frames.features.where("gender = 'FEMALE'").select("time_to_escalation", "event", *covs).dropna().collect()
    time = np.array([r[0] for r in rows], dtype=float)
    event = np.array([r[1] for r in rows])
    x = np.array([[float(r[2 + i]) for i in range(len(covs))] for r in rows])
    coef, _ = _fit_numpy(time, event, x, study.RIDGE_PENALTY)
    for c, b in zip(covs, coef):
        assert got[c] == pytest.approx(round(math.exp(b), 6), abs=2e-6)


def _eras_by_loop(rows, pad):
    out = []
    by_key = {}
    for k, i, s, e in rows:
        by_key.setdefault((k, i), []).append((s, e))
    for (k, i), spans in by_key.items():
        spans.sort()
        cur = None
        for s, e in spans:
            if cur is None or (s - cur[1]).days > pad:
                if cur is not None:
                    out.append((k, i, *cur))
                cur = [s, e, 1]
            else:
                cur[1] = max(cur[1], e)
                cur[2] += 1
        out.append((k, i, *cur))
    return sorted(tuple(r) for r in out)


def test_eras_of_a_person_with_many_rows_match_a_loop(spark):
    import datetime as dt

    rng = np.random.default_rng(21)
    base = dt.date(2009, 1, 1)
    rows = []
    # One person holds most rows, many of them on the same few start dates.
    for _ in range(400):
        s = base + dt.timedelta(days=int(rng.integers(0, 60)) * 3)
        rows.append((7, "a", s, s + dt.timedelta(days=int(rng.integers(0, 4)))))
    for p in range(1, 6):
        for _ in range(10):
            s = base + dt.timedelta(days=int(rng.integers(0, 200)))
            rows.append((p, "b" if p % 2 else "a", s, s + dt.timedelta(days=int(rng.integers(0, 10)))))
    rows += rows[:30]
    df = spark.createDataFrame(rows, "person_id long, ingredient string, s date, e date")
    for pad in (0, 1, 5):
        got = sorted(tuple(r) for r in collapse_eras(df, ["person_id", "ingredient"], "s", "e", pad).collect())
        assert got == _eras_by_loop(rows, pad)


def test_logrank_by_first_drug_class_matches_brute_force(spark):
    frames = jobs.export_frames(spark, data_dir("sf0.01"))
    got = jobs.logrank_by_class_from(frames).collect()[0]
    rows = frames.features.select("time_to_escalation", "event", "first_drug_class").dropna().collect()
    counts = {}
    for r in rows:
        counts[r[2]] = counts.get(r[2], 0) + 1
    rows = [r for r in rows if counts[r[2]] >= 2]
    time = np.array([r[0] for r in rows])
    event = np.array([r[1] for r in rows])
    group = np.array([r[2] for r in rows])
    assert got["variable"] == "first_drug_class" and got["n_groups"] == len(set(group))
    assert got["chi2"] == pytest.approx(_logrank_numpy(time, event, group), rel=1e-6, abs=1e-6)


def test_records_survival_summary_overall_matches_brute_force(spark):
    location = data_dir("sf0.01")
    got = {(r["variable"], r["level"]): r for r in jobs.survival_summary_from_records_job(spark, location).collect()}
    rows = jobs.records_frames(spark, location).patients.select("time_to_escalation", "event").collect()
    time = np.array([r[0] for r in rows])
    event = np.array([r[1] for r in rows])
    surv, median = 1.0, None
    for t in sorted(set(time)):
        at_risk = (time >= t).sum()
        surv *= 1 - ((time == t) & (event == 1)).sum() / at_risk
        if surv <= 0.5 + 1e-12 and median is None:
            median = int(t)
    overall = got[("all", "all")]
    assert overall["n"] == len(rows) and overall["events"] == int(event.sum())
    assert overall["median_survival"] == median
    assert overall["mean_duration"] == pytest.approx(time.mean(), abs=1e-6)


def test_records_main_model_matches_numpy_fit(spark):
    location = data_dir("sf0.01")
    got = {r["covariate"]: r["hr"] for r in jobs.cox_main_from_records_job(spark, location).collect()}
    covs = [c for c in study.MAIN_COVARIATES if c in got]
    rows = jobs.records_frames(spark, location).features.select(
        "time_to_escalation", "event", *covs
    ).dropna().collect()
    time = np.array([r[0] for r in rows], dtype=float)
    event = np.array([r[1] for r in rows])
    x = np.array([[float(r[2 + i]) for i in range(len(covs))] for r in rows])
    coef, _ = _fit_numpy(time, event, x)
    for c, b in zip(covs, coef):
        assert got[c] == pytest.approx(round(math.exp(b), 6), abs=2e-6)


def _penalised_fit(time, event, x, lam):
    """Coefficients and penalised log-likelihood of a row-level NumPy ridge Cox fit."""
    from test_statistics import _efron_numpy

    coef, _ = _fit_numpy(time, event, x, lam)
    sd = x.std(0, ddof=1)
    z = (x - x.mean(0)) / sd
    b = coef * sd
    return coef, _efron_numpy(time, event, z, b)[0] - len(time) * lam * 0.5 * float(b @ b)


@pytest.mark.parametrize("which", [0, 4, 8])
def test_interaction_test_matches_nested_numpy_fits(spark, which):
    frames = jobs.export_frames(spark, data_dir("sf0.01"))
    label, a, b, adjust = study.INTERACTION_TESTS[which]
    got = {r["test"]: r for r in jobs.interaction_screen_from(frames).collect()}[label]
    main = list(dict.fromkeys((a, b) + tuple(adjust)))
    rows = frames.features.select("time_to_escalation", "event", *main).dropna().collect()
    time = np.array([r[0] for r in rows], dtype=float)
    event = np.array([r[1] for r in rows])
    x = np.array([[float(v) for v in r[2:]] for r in rows])
    keep = x.std(0, ddof=1) > 0
    assert keep[main.index(a)] and keep[main.index(b)]
    product = x[:, main.index(a)] * x[:, main.index(b)]
    reduced_x = x[:, keep]
    full_x = np.column_stack([reduced_x, product])
    _, ll_reduced = _penalised_fit(time, event, reduced_x, study.RIDGE_PENALTY)
    coef_full, ll_full = _penalised_fit(time, event, full_x, study.RIDGE_PENALTY)
    assert got["n"] == len(rows)
    assert got["lr_statistic"] == pytest.approx(2 * (ll_full - ll_reduced), abs=2e-6)
    assert got["interaction_hr"] == pytest.approx(math.exp(coef_full[-1]), rel=1e-6, abs=2e-6)


def test_rank_sum_job_matches_brute_force(spark):
    frames = jobs.export_frames(spark, data_dir("sf0.01"))
    got = {r["flag"]: r for r in jobs.mann_whitney_by_flag_from(frames).collect()}
    pf = frames.patients.select("time_to_escalation", *study.FLAG_NAMES).collect()
    for flag in study.FLAG_NAMES:
        x0 = np.array([r[0] for r in pf if r[flag] == 0], dtype=float)
        x1 = np.array([r[0] for r in pf if r[flag] == 1], dtype=float)
        r = got[flag]
        assert (r["n0"], r["n1"]) == (len(x0), len(x1))
        if len(x0) == 0 or len(x1) == 0:
            assert r["status"] == "skipped"
            continue
        pooled = np.concatenate([x0, x1])
        ranks = np.empty(len(pooled))
        ranks[np.argsort(pooled, kind="stable")] = np.arange(1, len(pooled) + 1)
        for value in np.unique(pooled):
            ranks[pooled == value] = ranks[pooled == value].mean()
        u = ranks[: len(x0)].sum() - len(x0) * (len(x0) + 1) / 2
        assert r["u"] == pytest.approx(u, abs=1e-6)


def test_forest_table_ranks_the_main_model_by_hazard_ratio(spark):
    frames = jobs.export_frames(spark, data_dir("sf0.01"))
    main = {r["covariate"]: r for r in jobs.cox_main_from(frames).collect()}
    forest = sorted(jobs.forest_table_from(frames).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in forest] == list(range(1, len(main) + 1))
    assert sorted(r["covariate"] for r in forest) == sorted(main)
    expected = sorted(main.values(), key=lambda r: (r["hr"], r["covariate"]))
    assert [r["covariate"] for r in forest] == [r["covariate"] for r in expected]
    for r in forest:
        m = main[r["covariate"]]
        assert (r["hr"], r["ci_low"], r["ci_high"]) == (m["hr"], m["ci_low"], m["ci_high"])


@pytest.mark.parametrize("model,lam", [("main", 0.0), ("ridge", study.RIDGE_PENALTY)])
def test_fit_stats_match_numpy_fit_and_pair_count(spark, model, lam):
    from test_statistics import _efron_numpy, _pair_count

    frames = jobs.export_frames(spark, data_dir("sf0.01"))
    got = {r["model"]: r for r in jobs.cox_fit_stats_from(frames).collect()}[model]
    covs = list(study.MAIN_COVARIATES)
    rows = frames.features.select("time_to_escalation", "event", *covs).dropna().collect()
    time = np.array([r[0] for r in rows], dtype=float)
    event = np.array([r[1] for r in rows])
    x = np.array([[float(v) for v in r[2:]] for r in rows])
    x = x[:, x.std(0, ddof=1) > 0]
    coef, ll = _penalised_fit(time, event, x, lam)
    sd = x.std(0, ddof=1)
    ll0 = _efron_numpy(time, event, (x - x.mean(0)) / sd, np.zeros(x.shape[1]))[0]
    p = x.shape[1]
    assert (got["n"], got["events"], got["p"], got["lr_df"]) == (len(rows), int(event.sum()), p, p)
    assert got["log_likelihood"] == pytest.approx(ll, abs=2e-6)
    assert got["log_likelihood_null"] == pytest.approx(ll0, abs=2e-6)
    assert got["partial_aic"] == pytest.approx(2 * p - 2 * ll, abs=5e-6)
    assert got["lr_statistic"] == pytest.approx(2 * (ll - ll0), abs=5e-6)
    assert got["lr_p"] == pytest.approx(chi2_sf(2 * (ll - ll0), p), abs=2e-6)
    score = np.round(x @ coef, 9)
    assert got["concordance"] == pytest.approx(_pair_count(time, event, score), abs=2e-6)


def test_sex_contrast_matches_numpy_ridge_fits_per_side(spark):
    frames = jobs.export_frames(spark, data_dir("sf0.01"))
    name, flag, covs = study.CONTRASTS[0]
    got = {r["covariate"]: r for r in jobs.subgroup_contrast_from(frames).collect() if r["contrast"] == name}
    for side in (0, 1):
        rows = (
            frames.features.where(f"{flag} = {side}")
            .select("time_to_escalation", "event", *covs)
            .dropna()
            .collect()
        )
        if len(rows) < study.CONTRAST_MIN_N:
            continue
        time = np.array([r[0] for r in rows], dtype=float)
        event = np.array([r[1] for r in rows])
        x = np.array([[float(v) for v in r[2:]] for r in rows])
        varies = x.std(0, ddof=1) > 0
        coef, _ = _fit_numpy(time, event, x[:, varies], study.RIDGE_PENALTY)
        fitted = [c for c, v in zip(covs, varies) if v]
        for c, b in zip(fitted, coef):
            assert got[c][f"n_{side}"] == len(rows)
            assert got[c][f"hr_{side}"] == pytest.approx(round(math.exp(b), 6), abs=2e-6)


def test_table_scan_counts_every_row(spark):
    import duckdb
    import os

    location = data_dir("odd")
    got = {r["table"]: r["n_rows"] for r in jobs.load_tables_job(spark, location).collect()}
    assert len(got) == 7
    for table, n in got.items():
        path = os.path.join(location, f"{table}.parquet")
        assert n == duckdb.connect().execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchone()[0]


def test_contrast_side_without_a_covariate_has_no_patient_count(spark):
    rows = jobs.subgroup_contrast_job(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        for side in ("0", "1"):
            assert (r[f"n_{side}"] is None) == (r[f"hr_{side}"] is None)


def test_interaction_tests_always_name_a_modifier_or_none(spark):
    for job in (jobs.interaction_screen_job, jobs.duration_interaction_screen_job):
        for r in job(spark, data_dir("sf0.001")).collect():
            assert r["modifier"] == ("Yes" if r["lr_p"] < 0.05 else "No")
            if r["interaction_hr"] is None:
                assert (r["lr_statistic"], r["lr_p"]) == (0.0, 1.0)


def test_class_pathways_follow_drug_order_and_count_everyone(spark):
    location = data_dir("odd")
    group_of = {d: g for g, drugs in study.PATHWAY_CLASSES.items() for d in drugs}
    want, people = {}, 0
    for r in jobs.drug_sequences_job(spark, location).collect():
        groups = [group_of.get(d, "Other") for d in r["drug_sequence"]]
        path = " → ".join(g for i, g in enumerate(groups) if i == 0 or g != groups[i - 1])
        want[path], people = want.get(path, 0) + 1, people + 1
    got = {r["pathway"]: (r["n"], r["percent"]) for r in jobs.class_pathways_job(spark, location).collect()}
    assert {p: n for p, (n, _) in got.items()} == want
    assert all(abs(percent - 100 * n / people) < 1e-5 for n, percent in got.values())


def test_covariate_summary_lists_every_variable(spark):
    rows = {r["variable"]: r for r in jobs.model_covariate_summary_job(spark, data_dir("odd")).collect()}
    assert set(rows) == {"time_to_escalation", "event", *study.MAIN_COVARIATES} and len(rows) == 15
    patients = [r["male"] for r in jobs.export_frames(spark, data_dir("odd")).features.select("male").collect()]
    values = [v for v in patients if v is not None]
    assert rows["male"]["n"] == len(values) and abs(rows["male"]["mean"] - np.mean(values)) < 1e-5


def test_whole_study_equals_the_jobs_run_one_by_one(spark):
    location = data_dir("sf0.001")
    results = jobs.run_study(spark, location)
    frames = jobs.records_frames(spark, location)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    for name in ("top_pathways", "kaplan_meier_by", "logrank_by_class", "cox_main", "interaction_screen", "cox_by_group"):
        assert rows(results[name]) == rows(jobs.STUDY_RESULTS[name](frames)), name
    assert rows(results["patient_frame"]) == rows(frames.patients)
