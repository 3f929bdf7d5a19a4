"""Readers for the raw monthly CSV deliveries.

Files are read as text columns (never inferred: ``06:40`` would become a
timestamp), headers are bound to our column names through a replaceable
mapping, and numbers are converted with ``try_cast`` so a bad value becomes
null instead of failing the job.  The delivering file's name is kept in
``source_file`` because a file's batch month comes from its name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.sources import schemas
from trailcast.sources.csv_records import read_columns
from trailcast.sources.tables import conform

# CSV header -> landed column name, as the monthly flight files deliver them.
FLIGHT_HEADERS = {
    "flight_id": "flight_id",
    "aircraft_df_type": "aircraft_df_type",
    "origin": "origin",
    "destination": "destination",
    "Date": "flight_date",
    "Take-off Time (UTC)": "takeoff_time",
    "CO2_emission": "co2_emission",
    "distance_flown_km": "distance_flown_km",
    "remarks": "remarks",
}

# CSV header -> landed column name for the monthly aircraft snapshots.
AIRCRAFT_HEADERS = {
    "aircraft_df_type": "aircraft_df_type",
    "engine_model": "engine_model",
    "manufacturer": "manufacturer",
    "nb_seats": "nb_seats",
}

# CSV header -> landed column name for the airport registry export.
AIRPORT_HEADERS = {
    "id": "airport_id",
    "ident": "ident",
    "type": "airport_type",
    "name": "name",
    "iso_country": "iso_country",
    "latitude_deg": "latitude_deg",
    "longitude_deg": "longitude_deg",
    "elevation_ft": "elevation_ft",
    "scheduled_service": "scheduled_service",
    "iata_code": "iata_code",
    "icao_code": "icao_code",
}

# CSV header -> landed column name for the labelled training extract.
TRAINING_HEADERS = {
    "Flight Number": "flight_number",
    "Registration": "registration",
    "Date": "flight_date",
    "Take-off Time (UTC)": "takeoff_time",
    "Aircraft": "aircraft",
    "Engine": "engine",
    "Origin Airport": "origin_airport",
    "Destination Airport": "destination_airport",
    "Seats": "seats",
    "Distance OD (km)": "distance_od_km",
    "Distance Flown (km)": "distance_flown_km",
    "CO2 (kgCO2e)": "co2_kgco2e",
    "Role": "role",
    "Cargo Capacity (t)": "cargo_capacity_t",
    "Contrails (kgCO2e)": "contrails_kgco2e",
}


def _read(spark: SparkSession, paths: str | Sequence[str], headers: Mapping[str, str], table: str, what: str,
          optional: Sequence[str] = ()) -> DataFrame:
    """Files whose mapped headers are all required, but for the ``optional`` ones, as rows of a table."""
    required = [h for h in headers if h not in optional]
    text = read_columns(spark, paths, required, optional, what)
    return _typed(text.select("source_file", *[F.col(f"`{h}`").alias(c) for h, c in headers.items()]), table)


def _typed(df: DataFrame, table: str) -> DataFrame:
    cols = []
    for field in schemas.SCHEMAS[table].fields:
        if field.name not in df.columns:
            continue
        c = F.col(field.name)
        cols.append((c if field.dataType.typeName() == "string" else c.try_cast(field.dataType)).alias(field.name))
    return conform(df.select(*cols), table)


def read_flight_csv(spark: SparkSession, paths, headers: Mapping[str, str] = FLIGHT_HEADERS) -> DataFrame:
    """Monthly flight files as ``flight_records`` rows; notes are optional."""
    return _read(spark, paths, headers, "flight_records", "flight file", ["remarks"])


def read_aircraft_csv(spark: SparkSession, paths, headers: Mapping[str, str] = AIRCRAFT_HEADERS) -> DataFrame:
    """Monthly aircraft snapshot files as ``aircraft_catalog`` rows."""
    return _read(spark, paths, headers, "aircraft_catalog", "aircraft file")


def read_airport_csv(spark: SparkSession, paths, headers: Mapping[str, str] = AIRPORT_HEADERS) -> DataFrame:
    """A landed airport registry export as ``airport_registry`` rows.

    Only the two code columns are required; other registry fields are
    optional descriptive data.
    """
    return _read(spark, paths, headers, "airport_registry", "airport file", [h for h in headers if h not in ("iata_code", "icao_code")])


def read_training_csv(spark: SparkSession, paths, headers: Mapping[str, str] = TRAINING_HEADERS) -> DataFrame:
    """The labelled training extract as ``training_flights`` rows."""
    return _read(spark, paths, headers, "training_flights", "training file")
