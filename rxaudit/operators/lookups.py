"""Broadcasting small lookup tables behind a size check.

A lookup is broadcast only when it has at most ``LOOKUP_MAX_ROWS`` rows; the
check reads at most that many rows plus one and is cached per query plan, so it
costs one small job per distinct lookup. Beyond the bound the join is left to
the planner (shuffle join, or a runtime broadcast by adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_MAX_ROWS = 200_000

_ROWS: dict[int, int] = {}


def small(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    key = df.semanticHash()
    n = _ROWS.get(key)
    if n is None:
        n = df.limit(max_rows + 1).count()
        _ROWS[key] = n
    return F.broadcast(df) if n <= max_rows else df
