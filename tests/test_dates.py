"""Packing two dates into one ordered long."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cohortlens.functions.dates import date_pair_key, first_of_pair, second_of_pair


def test_packed_pairs_sort_like_the_pairs_and_unpack_exactly(spark):
    rng = np.random.default_rng(4)
    base = dt.date(1970, 1, 1)
    rows = []
    for _ in range(300):
        a = base + dt.timedelta(days=int(rng.integers(-719_000, 2_900_000)))
        b = None if rng.random() < 0.2 else base + dt.timedelta(days=int(rng.integers(-719_000, 2_900_000)))
        rows.append((a, b))
    rows += [(dt.date(1, 1, 1), None), (dt.date(9999, 12, 31), dt.date(9999, 12, 31)), rows[0], (rows[1][0], None)]
    df = spark.createDataFrame(rows, "a date, b date").withColumn("k", date_pair_key(F.col("a"), F.col("b")))
    got = df.select("a", "b", "k", first_of_pair(F.col("k")).alias("a2"), second_of_pair(F.col("k")).alias("b2")).collect()
    assert all(r["a"] == r["a2"] and r["b"] == r["b2"] for r in got)
    by_key = [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["k"])]
    by_pair = sorted(rows, key=lambda p: (p[0], p[1] is None, p[1] or dt.date.min))
    assert by_key == by_pair
