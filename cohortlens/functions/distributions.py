"""Upper-tail probabilities for test statistics.

Spark has no ``erf``, so these run as Arrow-batched pandas UDFs.  They are
applied to result rows only (one row per test or coefficient), never to
person-level data.  The chi-square tail for integer degrees of freedom reduces
to ``erfc`` and a finite sum, so no special-function library is needed.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def chi2_sf(x: float | None, df: int | None) -> float | None:
    """P(X > x) for X ~ chi-square with integer ``df`` >= 1."""
    if x is None or df is None or math.isnan(x) or df < 1:
        return None
    if x <= 0:
        return 1.0
    half = x / 2.0
    if df % 2 == 0:
        total = 0.0
        for i in range(df // 2):
            total += math.exp(-half + i * math.log(half) - math.lgamma(i + 1))
        return min(1.0, total)
    total = math.erfc(math.sqrt(half))
    for i in range(1, (df - 1) // 2 + 1):
        total += math.exp(-half + (i - 0.5) * math.log(half) - math.lgamma(i + 0.5))
    return min(1.0, total)


def normal_sf(z: float | None) -> float | None:
    """P(Z > z) for a standard normal Z."""
    if z is None or math.isnan(z):
        return None
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def two_sided_normal_p(z: float | None) -> float | None:
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _nullable(values):
    return pd.Series([None if v is None else float(v) for v in values], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable(
        chi2_sf(None if pd.isna(a) else float(a), None if pd.isna(b) else int(b))
        for a, b in zip(x, df)
    )


@F.pandas_udf(T.DoubleType())
def _two_sided_p_udf(z: pd.Series) -> pd.Series:
    return _nullable(two_sided_normal_p(None if pd.isna(a) else float(a)) for a in z)


@F.pandas_udf(T.DoubleType())
def _normal_sf_udf(z: pd.Series) -> pd.Series:
    return _nullable(normal_sf(None if pd.isna(a) else float(a)) for a in z)


def _ship() -> None:
    from pyspark.sql import SparkSession

    from cohortlens.session import ship_to_workers

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_to_workers(spark)


def chi2_sf_col(x: Column, df: Column) -> Column:
    """Column form of :func:`chi2_sf`."""
    _ship()
    return _chi2_sf_udf(x.cast("double"), df.cast("int"))


def two_sided_p_col(z: Column) -> Column:
    """Two-sided normal p-value of a z column."""
    _ship()
    return _two_sided_p_udf(z.cast("double"))


def normal_sf_col(z: Column) -> Column:
    _ship()
    return _normal_sf_udf(z.cast("double"))
