"""Seeded, value-based random numbers for repeatable splits and samples.

The value depends only on the row's columns and the seed, never on
partitioning or row order, so reruns assign every row the same way and
identical rows always share a side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def unit_hash(columns: Sequence[Column | str], seed: int) -> Column:
    """A number in [0, 1) from a 64-bit hash of the seed and the columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    h = F.xxhash64(F.lit(f"seed:{seed}"), *cols)
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / _BUCKETS


def hash_bucket(columns: Sequence[Column | str], seed: int, buckets: int) -> Column:
    """An integer bucket 0..buckets-1 from the seeded hash."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.pmod(F.xxhash64(F.lit(f"fold:{seed}"), *cols), F.lit(buckets)).cast("int")
