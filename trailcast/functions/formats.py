"""Dates and times in formats given by the caller, such as ``DD/MM/YYYY`` or ``HHMM``.

Each letter stands for one digit and every other character for itself; the
whole text must fit, without trimming.  A format is compiled to column
expressions, so that any number of formats is tried in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_LETTERS, TIME_LETTERS = "YMD", "HMS"


def pattern(fmt: str, letters: str) -> str:
    """Regular expression of a format, from start to end."""
    return "^" + "".join("[0-9]" if c in letters else re.escape(c) for c in fmt) + r"\z"


def places(fmt: str, letter: str) -> tuple[int, int]:
    """Position from 1 and number of a letter's digits, which stand together; none are (0, 0)."""
    found = re.findall(f"{letter}+", fmt)
    if len(found) > 1:
        raise ValueError(f"the letters {letter} don't stand together in {fmt}")
    return (fmt.index(letter) + 1, len(found[0])) if found else (0, 0)


def _digits(text: Column, fmt: str, letter: str) -> Column:
    at, size = places(fmt, letter)
    return F.substring(text, at, size) if size else F.lit("00")


def _first_fit(text: Column, formats: Sequence[str], letters: str, value) -> Column:
    """``format`` and ``value`` by the first format that fits and gives a value, else null."""
    tries = [F.when(text.rlike(pattern(f, letters)) & value(f).isNotNull(), F.struct(F.lit(f).alias("format"), value(f).alias("value"))) for f in formats]
    return F.coalesce(*tries)


def date_by_format(text: Column, formats: Sequence[str]) -> Column:
    """The real calendar date that a text names in the first fitting format, and that format."""
    for f in formats:
        if any(places(f, c)[1] != n for c, n in zip(DATE_LETTERS, (4, 2, 2))):
            raise ValueError(f"a date format needs YYYY, MM and DD: {f}")
    return _first_fit(text, formats, DATE_LETTERS,
                      lambda f: F.try_to_date(F.concat_ws("-", *[_digits(text, f, c) for c in DATE_LETTERS]), "yyyy-MM-dd"))


def hour_by_format(text: Column, formats: Sequence[str]) -> Column:
    """The hour of a time from 00:00:00 to 23:59:59 in the first fitting format, and that format."""
    def hour(f: str) -> Column:
        h, m, s = (_digits(text, f, c).try_cast("int") for c in TIME_LETTERS)
        return F.when((h <= 23) & (m <= 59) & (s <= 59), h)

    for f in formats:
        if not places(f, "H")[1]:
            raise ValueError(f"a time format needs hours: {f}")
    return _first_fit(text, formats, TIME_LETTERS, hour)
