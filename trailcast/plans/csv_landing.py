"""Landing of the monthly CSV deliveries: flight files and aircraft snapshots, chosen by the month in their names."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions.batch import FILE_MONTH_PATTERN
from trailcast.functions.text import nan_to_null, present_text
from trailcast.operators.aircraft import land_aircraft_snapshots
from trailcast.operators.landing import current_flights, with_batch_month
from trailcast.plans.context import JobContext
from trailcast.plans.flights import AIRCRAFT_DIMENSION, STAGED_FLIGHTS
from trailcast.sources.csv_files import read_aircraft_csv, read_flight_csv
from trailcast.sources.store import Folder


def files_by_month(names: Iterable[str], prefix: str) -> dict[str, list[str]]:
    """Files of one kind by the ``YYYY_MM`` in their names, restatements included."""
    found = defaultdict(list)
    for name in names:
        month = re.search(FILE_MONTH_PATTERN, name)
        if month and name.startswith(prefix):
            found[month[1]].append(name)
    return found


def without_missing(rows: DataFrame) -> DataFrame:
    """Texts that stand for a missing value, and NaN, as null."""
    return rows.select(*[(nan_to_null if kind == "double" else present_text)(F.col(c)).alias(c) for c, kind in rows.dtypes])


def land_monthly_csv(ctx: JobContext, files_dir: str, months: Iterable[str] | None = None) -> DataFrame:
    """Land the CSV files of some batch months, by default of all that have flight files; returns the staging table.

    All versions of a month's rows are kept in a table of landed files, from
    which each flight's latest version is staged.  So months can land in any
    order, and again.  The same months' aircraft snapshots land beside them.  A
    month without a flight file is an error.
    """
    names = Folder(ctx.spark, files_dir).names()
    flights, aircraft = files_by_month(names, "flight"), files_by_month(names, "aircraft")
    months = sorted(flights if months is None else set(months))
    if missing := [m for m in months if m not in flights]:
        raise ValueError(f"no flight file for batch month {', '.join(missing)}")

    def paths(files: dict[str, list[str]]) -> list[str]:
        return [f"{files_dir}/{name}" for m in months for name in files.get(m, [])]

    landed = ctx.versioned(STAGED_FLIGHTS, "csv", "landed")
    landed.replace(with_batch_month(without_missing(read_flight_csv(ctx.spark, paths(flights)))), months)
    if snapshots := paths(aircraft):
        rows = land_aircraft_snapshots(without_missing(read_aircraft_csv(ctx.spark, snapshots)))
        ctx.versioned(AIRCRAFT_DIMENSION, "csv", "aircraft").replace(rows, months)
    staging = ctx.versioned(STAGED_FLIGHTS, "csv", "flights")
    staging.replace(current_flights(landed.read(), ctx.table("source_arrivals")))
    return staging.read()
