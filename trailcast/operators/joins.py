"""Dimension joins with a checked broadcast.

Dimension tables (airports, aircraft snapshots, vocabularies) are small, but
their size is checked before they are broadcast: above the bound the join
falls back to a shuffle join, where adaptive execution splits skewed keys
such as a hub airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim``.

    The row count is an action over the dimension alone, which is cheap next
    to the fact table it joins.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
