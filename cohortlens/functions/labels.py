"""Display strings: ``median (q1–q3)``, ``12.3%`` and ``Label=level``.

Spark's ``round`` and ``format_string`` round half up; the labels use
``bround`` so that halves go to the even neighbour, as Python's formatting
does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "–"


def whole(x: Column) -> Column:
    """Half-even rounding to a whole number, as digits."""
    return F.bround(x, 0).cast("bigint").cast("string")


def one_decimal(x: Column) -> Column:
    """Half-even rounding to one decimal, always showing the decimal."""
    return F.format_string("%.1f", F.bround(x, 1))


def median_iqr_text(median: Column, q1: Column, q3: Column) -> Column:
    return F.concat(whole(median), F.lit(" ("), whole(q1), F.lit(EN_DASH), whole(q3), F.lit(")"))


def median_mean_text(median: Column, mean: Column) -> Column:
    return F.concat(whole(median), F.lit(" ("), one_decimal(mean), F.lit(")"))


def percent_text(percent: Column) -> Column:
    return F.when(percent.isNotNull(), F.concat(one_decimal(percent), F.lit("%")))


def level_label(label: str, level: Column) -> Column:
    return F.concat(F.lit(f"{label}="), level.cast("string"))
