"""Text cleaning.  ``F.trim`` removes spaces only, so edge tabs need a regex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def clean_lower(text: Column) -> Column:
    return F.lower(strip_edges(text))


def clean_upper(text: Column) -> Column:
    return F.upper(strip_edges(text))
