"""Broadcast of lookup tables behind a size check.

A lookup side is broadcast only when it holds at most ``max_rows`` rows,
counted before the join (the count stops reading after ``max_rows + 1``
rows of a plain scan). Above the bound the plain DataFrame is returned, so
the join falls back to a shuffle join and adaptive execution picks the
strategy from the runtime sizes. Lookup tables derived by aggregating a
large table are not passed through here, to avoid a second pass over
that table; adaptive execution makes their broadcast decision at runtime
from the aggregated size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow lookup table (a few keys and codes) that is safe to ship
# to every executor: about 100 MB at 100 bytes per row.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
