"""Missing-value handling for delivered text and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the airport source writes for an absent code.  Matching is exact and
# case-sensitive: 'NAN' is a real airport code and is kept.
MISSING_TEXT = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "None"]


def is_present_text(c: Column) -> Column:
    """True when ``c`` is neither null nor one of the missing-text tokens."""
    return c.isNotNull() & ~c.isin(MISSING_TEXT)


def present_text(c: Column) -> Column:
    """``c`` with missing-text tokens turned into null."""
    return F.when(is_present_text(c), c)


def nan_to_null(c: Column) -> Column:
    """A double column with NaN turned into null."""
    return F.when(~F.isnan(c), c)


def is_complete_number(c: Column) -> Column:
    """True when a double is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)
