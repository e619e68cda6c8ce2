"""Temporal predicates and joins around an anchor date.

Day windows are offsets ``(lo, hi)`` from the anchor, both ends inclusive;
``None`` leaves that side open.  Range joins always carry the person key as
an equality, so they plan as key-partitioned joins whose range test is a
post-filter: linear in the events, never a Cartesian product.

Existence tests are written as an inner join of the events (left, the large
and possibly skewed side) with the per-person anchors, followed by a
per-person aggregate.  Adaptive execution can split a hot person on the
event side of an inner join, and the aggregate combines map-side, so a
person holding a large share of all rows does not end up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cohortlens.functions.dates import date_pair_key, first_of_pair, second_of_pair

KEY = "person_id"


@dataclass(frozen=True)
class DayWindow:
    """Offsets in days from an anchor date, inclusive; ``None`` is open."""

    lo: int | None = None
    hi: int | None = None


ANY_TIME = DayWindow(None, None)


def in_day_window(event_date: Column, anchor: Column, window: DayWindow) -> Column:
    """``anchor + lo <= event_date <= anchor + hi``, open sides always true."""
    cond = F.lit(True)
    if window.lo is not None:
        cond = cond & (event_date >= F.date_add(anchor, window.lo))
    if window.hi is not None:
        cond = cond & (event_date <= F.date_add(anchor, window.hi))
    return cond


def join_containing_period(
    events: DataFrame,
    periods: DataFrame,
    date_col: str,
    start_col: str = "observation_period_start_date",
    end_col: str = "observation_period_end_date",
    key: str = KEY,
) -> DataFrame:
    """Interval join: each event with every period of its person containing ``date_col``.

    Overlapping periods give one row each.
    """
    p = periods.select(key, start_col, end_col)
    cond = (events[key] == p[key]) & events[date_col].between(p[start_col], p[end_col])
    return events.join(p, cond, "inner").drop(p[key])


def require_observation(
    df: DataFrame,
    index_col: str,
    prior_days: int,
    post_days: int = 0,
    start_col: str = "observation_period_start_date",
    end_col: str = "observation_period_end_date",
) -> DataFrame:
    """Rows with ``prior_days`` observed before the index and ``post_days`` after it."""
    cond = F.col(index_col) >= F.date_add(F.col(start_col), prior_days)
    if post_days:
        cond = cond & (F.date_add(F.col(index_col), post_days) <= F.col(end_col))
    return df.where(cond)


def anchors(index: DataFrame, index_col: str, extra: Iterable[str] = (), key: str = KEY) -> DataFrame:
    """One anchor row per person (the earliest index row) with ``extra`` columns.

    With one extra date column, ties on the index date go to the earliest
    extra date (a missing one last), and both dates are packed into one long
    so that the pick is a hash aggregate.
    """
    extra = list(extra)
    if not extra:
        return index.groupBy(key).agg(F.min(index_col).alias(index_col))
    types = dict(index.dtypes)
    if len(extra) == 1 and types.get(index_col) == "date" and types.get(extra[0]) == "date":
        packed = F.min(date_pair_key(F.col(index_col), F.col(extra[0]))).alias("_a")
        return index.groupBy(key).agg(packed).select(
            key, first_of_pair(F.col("_a")).alias(index_col), second_of_pair(F.col("_a")).alias(extra[0])
        )
    first = F.min(F.struct(F.col(index_col), *[F.col(c) for c in extra])).alias("_a")
    return index.groupBy(key).agg(first).select(key, "_a.*")


def two_anchor_hit(
    event_date: Column, index_date: Column, index_end: Column, window: DayWindow, end_offset: int
) -> Column:
    """Event in ``window`` around the index and on or after ``index_end + end_offset``.

    A null ``index_end`` makes the second test unknown, so the event is no hit.
    """
    second = event_date >= F.date_add(index_end, end_offset)
    return in_day_window(event_date, index_date, window) & F.coalesce(second, F.lit(False))


@dataclass(frozen=True)
class FlagRule:
    """A 0/1 flag: an event of ``set_name`` in ``window`` around the index."""

    name: str
    set_name: str
    window: DayWindow = ANY_TIME


@dataclass(frozen=True)
class OccurrenceRule:
    """Counted rule: events of ``set_name`` in ``window``; exactly or at least ``count``."""

    name: str
    set_name: str
    window: DayWindow
    op: str  # "exactly" or "at_least"
    count: int


def occurrence_rule(
    index: DataFrame,
    tagged: DataFrame,
    rules: tuple[OccurrenceRule, ...],
    index_col: str,
    date_col: str,
    key: str = KEY,
) -> DataFrame:
    """One row per person and rule: matching events ``n`` (repeats count) and ``passes``."""
    anchor = anchors(index, index_col, key=key)
    ev = tagged.select(key, "set_name", date_col).join(anchor, key, "inner")
    aggs = [
        F.count(
            F.when(
                (F.col("set_name") == r.set_name)
                & in_day_window(F.col(date_col), F.col(index_col), r.window),
                1,
            )
        ).alias(r.name)
        for r in rules
    ]
    counts = anchor.join(ev.groupBy(key).agg(*aggs), key, "left").fillna(
        0, subset=[r.name for r in rules]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.col(r.name).cast("bigint").alias("n"),
                    (F.col(r.name) == r.count if r.op == "exactly" else F.col(r.name) >= r.count).alias(
                        "passes"
                    ),
                )
                for r in rules
            ]
        )
    )
    return counts.select(key, stacked.alias("r")).select(key, "r.*")


def latest_as_of(
    index: DataFrame,
    values: DataFrame,
    index_col: str,
    date_col: str,
    value_col: str,
    unit_col: str,
    prefix: str,
    key: str = KEY,
) -> DataFrame:
    """Backward as-of join: the last value on or before the index date, with no lower limit.

    Ties on the date go to the higher value, then the smaller unit text, nulls
    last in both.  Adds ``{prefix}_date``, ``_value``, ``_unit`` and ``_flag``
    (1 if a row exists, even with a null value).  The pick is a per-person
    ``min`` of an ordering struct, which aggregates map-side.
    """
    anchor = anchors(index, index_col, key=key)
    v = values.select(key, date_col, value_col, unit_col).join(anchor, key, "inner")
    v = v.where(F.col(date_col) <= F.col(index_col))
    order = F.struct(
        (-F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date"))).alias("o1"),
        F.col(value_col).isNull().alias("o2"),
        (-F.col(value_col)).alias("o3"),
        F.col(unit_col).isNull().alias("o4"),
        F.col(unit_col).alias("o5"),
        F.col(date_col).alias("d"),
        F.col(value_col).alias("v"),
        F.col(unit_col).alias("u"),
    )
    best = v.groupBy(key).agg(F.min(order).alias("_b")).select(
        key,
        F.col("_b.d").alias(f"{prefix}_date"),
        F.col("_b.v").alias(f"{prefix}_value"),
        F.col("_b.u").alias(f"{prefix}_unit"),
        F.lit(1).alias(f"{prefix}_flag"),
    )
    out = index.join(best, key, "left")
    return out.withColumn(f"{prefix}_flag", F.coalesce(F.col(f"{prefix}_flag"), F.lit(0)))


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of each key group by ``order`` (ascending, nulls last), as a whole row.

    A per-key ``min`` over a struct of the order columns followed by the rest
    of the row: it aggregates map-side, so a key holding many rows is never
    gathered into one window partition.  Fully identical rows tie harmlessly;
    rows equal on ``order`` are broken by the remaining columns.
    """
    rest = [c for c in df.columns if c not in keys]
    parts = []
    for i, c in enumerate(order):
        parts += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_o{i}")]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*parts, *[F.col(c) for c in rest])).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def collapse_eras(
    df: DataFrame,
    keys: list[str],
    start_col: str,
    end_col: str,
    pad: int = 0,
) -> DataFrame:
    """Merge each group's overlapping intervals into eras.

    Intervals are taken in start order; one starts a new era when its start
    is after the largest end seen so far plus ``pad`` days.  Returns one row
    per era with ``era_start_date``, ``era_end_date`` and ``n_exposures``.
    Rows must have an end on or after their start, and ``pad`` must not be
    negative.

    Rows sharing a group and a start date always fall into one era, so they
    are first reduced to their largest end and their count -- an aggregate
    combined map-side.  The window partitioned by the group keys then holds
    at most one row per distinct start date, however many exposures one
    person has.
    """
    if pad < 0:
        raise ValueError("pad must not be negative")
    per_start = df.groupBy(*keys, start_col).agg(
        F.max(end_col).alias("_end"), F.count(F.lit(1)).alias("_n")
    )
    w = W.partitionBy(*keys).orderBy(start_col)
    prev_end = F.max("_end").over(w.rowsBetween(W.unboundedPreceding, -1))
    opens = prev_end.isNull() | (F.col(start_col) > F.date_add(prev_end, pad))
    flagged = per_start.withColumn("_open", F.when(opens, F.col(start_col)))
    numbered = flagged.withColumn("_era", F.max("_open").over(w.rowsBetween(W.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_era").agg(
        F.min(start_col).alias("era_start_date"),
        F.max("_end").alias("era_end_date"),
        F.sum("_n").alias("n_exposures"),
    ).drop("_era")
