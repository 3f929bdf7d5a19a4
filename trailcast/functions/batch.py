"""Batch months: the ``YYYY_MM`` a delivered file belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_MONTH_PATTERN = r"([0-9]{4}_[0-9]{2})"


def batch_month_of_file(file_name: Column) -> Column:
    """The first ``YYYY_MM`` in a file name, or null when there is none."""
    return F.nullif(F.regexp_extract(file_name, FILE_MONTH_PATTERN, 1), F.lit(""))


def month_start(batch_month: Column) -> Column:
    """First day of a batch month as a date."""
    return F.try_to_date(F.concat(batch_month, F.lit("_01")), "yyyy_MM_dd")


def run_date(batch_month: Column) -> Column:
    """The date a month is scored: the first day of the following month."""
    return F.add_months(month_start(batch_month), 1)


def month_index(batch_month: Column) -> Column:
    """year * 12 + month of a batch month, for month arithmetic."""
    return (F.substring(batch_month, 1, 4).try_cast("int") * 12
            + F.substring(batch_month, 6, 2).try_cast("int"))


def batch_month_of_date(d: Column) -> Column:
    """``YYYY_MM`` of a date or timestamp."""
    return F.date_format(d, "yyyy_MM")
