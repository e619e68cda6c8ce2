"""Known answers and independent recomputations for the survival statistics.

The leukaemia remission trial of Freireich et al. (1963) has ties and
censoring; its Kaplan-Meier, Cox (Efron), log-rank and rank-sum answers were
worked out from the published formulas.
"""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from cohortlens.functions.distributions import chi2_sf

TREATED = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+".split()
PLACEBO = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23".split()


def _rows():
    out = []
    for group, times in ((0, TREATED), (1, PLACEBO)):
        for t in times:
            out.append((int(t.rstrip("+")), 0 if t.endswith("+") else 1, group))
    return out


@pytest.fixture(scope="module")
def trial(spark):
    return spark.createDataFrame(_rows(), "time int, event int, placebo int")


@pytest.mark.parametrize(
    "x,p", [(0.837, 0.360), (0.664, 0.415), (4.385, 0.036), (2.139, 0.144), (0.123, 0.726), (3.320, 0.068)]
)
def test_chi2_tail(x, p):
    assert chi2_sf(x, 1) == pytest.approx(p, abs=6e-4)


def test_chi2_tail_matches_series_for_several_df():
    # Upper tail from the series of the regularised lower incomplete gamma function.
    for k in (1, 2, 3, 5, 8):
        for x in (0.5, 3.0, 11.0):
            a, z = k / 2.0, x / 2.0
            term = math.exp(-z + a * math.log(z) - math.lgamma(a + 1))
            total, n = term, 1
            while term > 1e-17:
                term *= z / (a + n)
                total += term
                n += 1
            assert chi2_sf(x, k) == pytest.approx(1 - total, abs=1e-10)


def _efron_numpy(time, event, x, beta):
    """Row-level Efron log-likelihood, gradient and Hessian (independent of the Spark path)."""
    ll, p = 0.0, x.shape[1]
    grad, hess = np.zeros(p), np.zeros((p, p))
    eta = x @ beta
    w = np.exp(eta)
    for t in np.unique(time[event == 1]):
        risk = time >= t
        dead = (time == t) & (event == 1)
        d = dead.sum()
        r0, r1, r2 = w[risk].sum(), (w[risk, None] * x[risk]).sum(0), (x[risk].T * w[risk]) @ x[risk]
        e0, e1, e2 = w[dead].sum(), (w[dead, None] * x[dead]).sum(0), (x[dead].T * w[dead]) @ x[dead]
        ll += eta[dead].sum()
        grad += x[dead].sum(0)
        for j in range(d):
            a = j / d
            phi = r0 - a * e0
            m1 = r1 - a * e1
            ll -= math.log(phi)
            grad -= m1 / phi
            hess -= (r2 - a * e2) / phi - np.outer(m1, m1) / phi**2
    return ll, grad, hess


def _fit_numpy(time, event, x, lam=0.0):
    mean, sd = x.mean(0), x.std(0, ddof=1)
    z = (x - mean) / sd
    n = len(time)
    b = np.zeros(x.shape[1])
    for _ in range(100):
        ll, g, h = _efron_numpy(time, event, z, b)
        g, h = g - n * lam * b, h - n * lam * np.eye(len(b))
        step = np.linalg.solve(-h, g)
        b = b + step
        if np.abs(step).max() < 1e-12:
            break
    se = np.sqrt(np.diag(np.linalg.inv(-h)))
    return b / sd, se / sd


def _pair_count(t, e, score):
    conc = ties = comp = 0.0
    for i in range(len(t)):
        if not e[i]:
            continue
        for j in range(len(t)):
            if t[j] > t[i] or (t[j] == t[i] and not e[j]):
                comp += 1
                conc += score[i] > score[j]
                ties += score[i] == score[j]
    return (conc + 0.5 * ties) / comp
