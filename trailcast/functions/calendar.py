"""Calendar features from the delivered date and take-off time text.

Dates are valid only as ``YYYY-MM-DD`` naming a real day; times only as
``H:MM``, ``HH:MM`` or ``HH:MM:SS`` with hour 0-23.  Nothing is trimmed, so
a blank anywhere makes the value invalid and the feature null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end: '$' would also accept a trailing line break.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^(?:[0-9]{1,2}:[0-5][0-9]|[0-9]{2}:[0-5][0-9]:[0-5][0-9])\z"


def parse_flight_date(c: Column) -> Column:
    """The calendar date named by ``c``, or null when invalid.

    Behind the pattern a cast reads the same dates as a date format, several times as fast.
    """
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def takeoff_hour(c: Column) -> Column:
    """Hour of day 0-23 of a take-off time text, or null when invalid."""
    hour = F.substring_index(c, ":", 1).try_cast("int")
    return F.when(c.rlike(TIME_PATTERN) & (hour <= 23), hour)


def calendar_parts(date_text: Column, time_text: Column) -> list[Column]:
    """month, day, weekday (Monday 0) and takeoff_hour, as integer columns."""
    d = parse_flight_date(date_text)
    return [
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("weekday"),
        takeoff_hour(time_text).alias("takeoff_hour"),
    ]
