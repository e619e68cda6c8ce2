"""Size-checked broadcast.

Code sets and ingredient roll-ups are small by construction (they are cut
from the vocabulary by a handful of roots), but a vocabulary can be large.
``broadcast_if_small`` counts the rows once and hints a broadcast only under
the bound; above it the join stays a shuffle join and adaptive execution
(skew-join splitting, runtime broadcast conversion) takes over.  Broadcasting
the small side matters here: one product code can hold a tenth of all drug
rows, which would otherwise land in a single shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup table is not broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
