"""The eleven model features, for scoring and for training.

Features, in model order: aircraft_type, engine, seats, origin_icao,
destination_icao, distance_km, co2_kg, month, day, weekday, takeoff_hour.
The four text features are categories encoded through a vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.functions import sql
from trailcast.functions.calendar import calendar_parts, parse_flight_date, takeoff_hour
from trailcast.functions.formats import date_by_format, hour_by_format
from trailcast.functions.text import is_complete_number
from trailcast.operators.enrich import ENRICH_FLIGHTS_SQL
from trailcast.sources.tables import require_columns

FEATURES = ["aircraft_type", "engine", "seats", "origin_icao", "destination_icao", "distance_km",
            "co2_kg", "month", "day", "weekday", "takeoff_hour"]
CATEGORY_COLUMNS = ["aircraft_type", "engine", "origin_icao", "destination_icao"]
NUMERIC_FEATURES = [c for c in FEATURES if c not in CATEGORY_COLUMNS]
DOUBLE_FEATURES = ["seats", "distance_km", "co2_kg"]
LABEL = "contrail_kg"
PREDICTION = "predicted_contrail_kg"
FEATURE_KEY = ["batch_month", *FEATURES]

# Raw training columns; role and cargo capacity are dropped before cleaning.
TRAINING_DROPPED = ["role", "cargo_capacity_t"]
TRAINING_KEPT = ["flight_number", "registration", "flight_date", "takeoff_time", "aircraft", "engine",
                 "origin_airport", "destination_airport", "seats", "distance_od_km",
                 "distance_flown_km", "co2_kgco2e", "contrails_kgco2e"]


def calendar_features(flights: DataFrame) -> DataFrame:
    """month, day, weekday and take-off hour of every flight row, repeats kept."""
    return flights.select("source_file", "flight_id", "flight_date", "takeoff_time",
                          *calendar_parts(F.col("flight_date"), F.col("takeoff_time")))


def calendar_features_by_format(flights: DataFrame, date_formats: Sequence[str], time_formats: Sequence[str]) -> DataFrame:
    """Calendar features of every flight row by the first format that fits its date and its time, and these formats."""
    rows = flights.select("source_file", "flight_id", "flight_date", "takeoff_time",
                          date_by_format(F.col("flight_date"), date_formats).alias("d"), hour_by_format(F.col("takeoff_time"), time_formats).alias("t"))
    day = F.col("d.value")
    return rows.select("source_file", "flight_id", "flight_date", "takeoff_time", F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
                       F.weekday(day).alias("weekday"), F.col("t.value").alias("takeoff_hour"),
                       F.col("d.format").alias("date_format"), F.col("t.format").alias("time_format"))


def scoring_feature_rows(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched flight rows under feature names, one per row, incomplete ones included."""
    return enriched.select(
        "batch_month", *keep,
        F.col("aircraft_df_type").alias("aircraft_type"),
        F.col("engine_model").alias("engine"),
        F.col("nb_seats").alias("seats"),
        "origin_icao", "destination_icao",
        F.col("distance_flown_km").alias("distance_km"),
        F.col("co2_emission").alias("co2_kg"),
        *calendar_parts(F.col("flight_date"), F.col("takeoff_time")))


def is_complete(columns: list[str] = FEATURES) -> Column:
    """True when every listed feature is non-null and no double is NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (is_complete_number(F.col(c)) if c in DOUBLE_FEATURES or c == LABEL
                       else F.col(c).isNotNull())
    return cond


def complete_feature_rows(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows with all eleven features present."""
    return scoring_feature_rows(enriched, keep).where(is_complete())


def flight_features(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct complete feature rows per batch month.

    Flights that differ only in id, minute or file collapse into one row;
    ``keep`` adds columns (for instance ``flight_id``) to the dedupe key.
    The dedupe is one hash aggregate with a map-side partial step, keyed on
    all features, so even a hub airport spreads over many tasks.
    """
    return complete_feature_rows(enriched, keep).select(*FEATURE_KEY[:1], *keep, *FEATURES).distinct()


def duplicate_feature_groups(enriched: DataFrame) -> DataFrame:
    """Feature rows produced by two or more enriched rows within a month."""
    rows = complete_feature_rows(enriched, ("flight_id",))
    return (rows.groupBy(*FEATURE_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("flight_id").alias("n_flight_ids"))
            .where(F.col("n_rows") >= 2))


def drop_reason() -> Column:
    """First reason an enriched row fails to become a complete feature row."""
    d = parse_flight_date(F.col("flight_date"))
    h = takeoff_hour(F.col("takeoff_time"))
    return (F.when(F.col("origin_icao").isNull(), "unresolved_origin")
            .when(F.col("destination_icao").isNull(), "unresolved_destination")
            .when(F.col("aircraft_df_type").isNull() | F.col("engine_model").isNull()
                  | F.col("nb_seats").isNull() | F.isnan("nb_seats"), "unmatched_aircraft")
            .when(d.isNull(), "bad_date")
            .when(h.isNull(), "bad_time")
            .when(~is_complete_number(F.col("distance_flown_km")), "missing_distance")
            .when(~is_complete_number(F.col("co2_emission")), "missing_co2")
            .otherwise("complete"))


def clean_training(training: DataFrame) -> DataFrame:
    """Drop role and cargo capacity, then every row missing any other value.

    Empty or invalid text counts as present; NaN counts as missing.  Repeated
    rows stay.
    """
    require_columns(training, TRAINING_DROPPED + TRAINING_KEPT, "training table")
    doubles = {f.name for f in training.schema.fields if f.dataType.typeName() in ("double", "float")}
    cond = F.lit(True)
    for c in TRAINING_KEPT:
        cond = cond & (is_complete_number(F.col(c)) if c in doubles else F.col(c).isNotNull())
    return training.drop(*TRAINING_DROPPED).select(*TRAINING_KEPT).where(cond)


def training_features(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean training rows as the eleven features plus the label, repeats kept; ``keep`` names further columns."""
    return clean.select(
        *keep,
        F.col("aircraft").alias("aircraft_type"),
        "engine", "seats",
        F.col("origin_airport").alias("origin_icao"),
        F.col("destination_airport").alias("destination_icao"),
        F.col("distance_flown_km").alias("distance_km"),
        F.col("co2_kgco2e").alias("co2_kg"),
        *calendar_parts(F.col("flight_date"), F.col("takeoff_time")),
        F.col("contrails_kgco2e").alias(LABEL))


def complete_training_rows(features: DataFrame) -> DataFrame:
    """Labelled feature rows with no null feature or label (fit-ready)."""
    return features.where(is_complete([*FEATURES, LABEL]))


# ---- reference SQL -------------------------------------------------------

CALENDAR_FEATURES_SQL = f"""
SELECT source_file, flight_id, flight_date, takeoff_time, {sql.calendar('flight_date', 'takeoff_time')}
FROM flight_records
"""


def _by_format_sql(cases: dict[str, str], value: str) -> str:
    """First format whose case gives a value."""
    whens = " ".join(f"WHEN ({case}) IS NOT NULL THEN {value.format(case=case, name=name)}" for name, case in cases.items())
    return f"CASE {whens} END"


_DATE_CASES = {
    "YYYY-MM-DD": sql.flight_date("flight_date"),
    "DD/MM/YYYY": "CASE WHEN regexp_full_match(flight_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(flight_date, '%d/%m/%Y')::DATE END",
}
_TIME_CASES = {
    name: f"CASE WHEN regexp_full_match(takeoff_time, '{match}') THEN try_cast({digits} AS INTEGER) END"
    for name, match, digits in [
        ("H:MM", "[0-9]:[0-5][0-9]", "takeoff_time[1:1]"),
        ("HH:MM", "([01][0-9]|2[0-3]):[0-5][0-9]", "takeoff_time[1:2]"),
        ("HH:MM:SS", "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", "takeoff_time[1:2]"),
        ("HHMM", "([01][0-9]|2[0-3])[0-5][0-9]", "takeoff_time[1:2]")]}

CALENDAR_FEATURES_BY_FORMAT_SQL = f"""
WITH f AS (SELECT *, {_by_format_sql(_DATE_CASES, "({case})")} AS d FROM flight_records)
SELECT source_file, flight_id, flight_date, takeoff_time, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) - 1 AS INTEGER) AS weekday, {_by_format_sql(_TIME_CASES, "({case})")} AS takeoff_hour,
       {_by_format_sql(_DATE_CASES, "'{name}'")} AS date_format, {_by_format_sql(_TIME_CASES, "'{name}'")} AS time_format
FROM f
"""


def feature_rows_sql(enriched_sql: str) -> str:
    return f"""
SELECT batch_month, flight_id, aircraft_df_type AS aircraft_type, engine_model AS engine,
       nb_seats AS seats, origin_icao, destination_icao, distance_flown_km AS distance_km,
       co2_emission AS co2_kg, {sql.calendar('flight_date', 'takeoff_time')}
FROM ({enriched_sql})
"""


def complete_rows_sql(enriched_sql: str) -> str:
    cond = " AND ".join(sql.complete_number(c) if c in DOUBLE_FEATURES else f"{c} IS NOT NULL"
                        for c in FEATURES)
    return f"SELECT * FROM ({feature_rows_sql(enriched_sql)}) WHERE {cond}"


_COLS = ", ".join(FEATURE_KEY)

FLIGHT_FEATURES_SQL = f"SELECT DISTINCT {_COLS} FROM ({complete_rows_sql(ENRICH_FLIGHTS_SQL)})"

DUPLICATE_FEATURE_GROUPS_SQL = f"""
SELECT {_COLS}, count(*) AS n_rows, count(DISTINCT flight_id) AS n_flight_ids
FROM ({complete_rows_sql(ENRICH_FLIGHTS_SQL)})
GROUP BY {_COLS} HAVING count(*) >= 2
"""

_TRAINING_DOUBLES = ["seats", "distance_od_km", "distance_flown_km", "co2_kgco2e", "contrails_kgco2e"]

CLEAN_TRAINING_SQL = "SELECT {cols} FROM training_flights WHERE {cond}".format(
    cols=", ".join(TRAINING_KEPT),
    cond=" AND ".join(sql.complete_number(c) if c in _TRAINING_DOUBLES else f"{c} IS NOT NULL"
                      for c in TRAINING_KEPT))

TRAINING_FEATURES_SQL = f"""
SELECT aircraft AS aircraft_type, engine, seats, origin_airport AS origin_icao,
       destination_airport AS destination_icao, distance_flown_km AS distance_km,
       co2_kgco2e AS co2_kg, {sql.calendar('flight_date', 'takeoff_time')},
       contrails_kgco2e AS contrail_kg
FROM ({CLEAN_TRAINING_SQL})
"""
