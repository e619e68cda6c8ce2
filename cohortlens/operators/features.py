"""Row-level feature operators: bins, indicators, dummies and lookups.

All are native column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_column(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` labelled ``labels[i]``; out of range is null."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > lo) & (col <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def indicator(predicate: Column) -> Column:
    """1 where ``predicate`` holds, else 0 (null counts as 0)."""
    return F.when(predicate, 1).otherwise(0)


def one_hot(
    df: DataFrame,
    col: str,
    reference: str | None,
    levels: Sequence[str] | None = None,
    names: Mapping[str, str] | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """0/1 columns for every level but the reference; null gives all zeros.

    ``levels`` lists the levels (declared but unseen ones still get a column);
    if the reference is not among them, the first one is dropped instead.  Or
    ``names`` maps output column names to levels; otherwise ``{prefix}_{level}``.
    """
    if names is not None:
        return df.withColumns({out: indicator(F.col(col) == lvl) for out, lvl in names.items()})
    if levels is None:
        raise ValueError("levels or names must be given")
    kept = [lvl for lvl in levels if lvl != reference]
    if reference not in levels:
        kept = list(levels[1:])
    prefix = prefix or col
    return df.withColumns({f"{prefix}_{lvl}": indicator(F.col(col) == lvl) for lvl in kept})


def map_values(col: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Look ``col`` up in a literal map; missing keys and nulls give ``default``."""
    lit_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lit_map, col), F.lit(default))


def count_flags(cols: Iterable[str]) -> Column:
    """Row-wise sum of 0/1 columns, nulls as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total.cast("int")
