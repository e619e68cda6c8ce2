"""Date expressions.

Spark's ``datediff(end, start)`` takes its arguments in the opposite order to
T-SQL's ``DATEDIFF(day, start, end)``; ``days_between`` names them plainly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_edges

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd`` (edge space removed), else null."""
    s = strip_edges(text)
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(end, start)


def add_days(date: Column, days: int) -> Column:
    return F.date_add(date, days)


# Packing two dates into one long that sorts like the pair lets a per-key
# "earliest row" be a plain ``min`` of a long, which Spark aggregates with a
# hash table; a ``min`` of a struct falls back to a sort-based aggregate.
# Days from 1970-01-01 are shifted by 2^22 so that every year from -9000 to
# 9999 fits a 23-bit field; the second field carries a null bit above it.
_DAY_SHIFT = 1 << 22
_FIELD_BITS = 24


def date_pair_key(first: Column, second: Column) -> Column:
    """A long ordered like ``(first, second)`` with a null ``second`` last; null if ``first`` is null."""
    low = F.when(second.isNull(), F.lit(1 << 23)).otherwise(F.unix_date(second) + F.lit(_DAY_SHIFT))
    high = (F.unix_date(first) + F.lit(_DAY_SHIFT)).cast("long")
    return F.shiftleft(high, _FIELD_BITS) + low.cast("long")


def first_of_pair(key: Column) -> Column:
    """The first date of a :func:`date_pair_key`."""
    return F.date_from_unix_date((F.shiftright(key, _FIELD_BITS) - F.lit(_DAY_SHIFT)).cast("int"))


def second_of_pair(key: Column) -> Column:
    """The second date of a :func:`date_pair_key` (null if it was null)."""
    low = key.bitwiseAND(F.lit((1 << _FIELD_BITS) - 1))
    return F.when(low != F.lit(1 << 23), F.date_from_unix_date((low - F.lit(_DAY_SHIFT)).cast("int")))
