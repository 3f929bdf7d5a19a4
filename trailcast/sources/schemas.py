"""Fixed schemas of the service's tables.

Tables are always read with these types and bound to columns by name, so a
file with reordered or extra columns still lands correctly and a missing
column fails with an error that names it.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHT_RECORDS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("aircraft_df_type", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("flight_date", T.StringType()),
    T.StructField("takeoff_time", T.StringType()),
    T.StructField("co2_emission", T.DoubleType()),
    T.StructField("distance_flown_km", T.DoubleType()),
    T.StructField("remarks", T.StringType()),
])

AIRCRAFT_CATALOG = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("aircraft_df_type", T.StringType()),
    T.StructField("engine_model", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("nb_seats", T.DoubleType()),
])

AIRPORT_REGISTRY = T.StructType([
    T.StructField("airport_id", T.LongType()),
    T.StructField("ident", T.StringType()),
    T.StructField("airport_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("iso_country", T.StringType()),
    T.StructField("latitude_deg", T.DoubleType()),
    T.StructField("longitude_deg", T.DoubleType()),
    T.StructField("elevation_ft", T.IntegerType()),
    T.StructField("scheduled_service", T.StringType()),
    T.StructField("iata_code", T.StringType()),
    T.StructField("icao_code", T.StringType()),
])

TRAINING_FLIGHTS = T.StructType([
    T.StructField("flight_number", T.StringType()),
    T.StructField("registration", T.StringType()),
    T.StructField("flight_date", T.StringType()),
    T.StructField("takeoff_time", T.StringType()),
    T.StructField("aircraft", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("origin_airport", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("seats", T.DoubleType()),
    T.StructField("distance_od_km", T.DoubleType()),
    T.StructField("distance_flown_km", T.DoubleType()),
    T.StructField("co2_kgco2e", T.DoubleType()),
    T.StructField("role", T.StringType()),
    T.StructField("cargo_capacity_t", T.DoubleType()),
    T.StructField("contrails_kgco2e", T.DoubleType()),
])

SOURCE_ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_month", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

AIRPORT_COMMITS = T.StructType([
    T.StructField("commit_sha", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Columns a table must carry; other schema columns are filled with nulls
# when absent (free-text notes, descriptive registry fields).
REQUIRED = {
    "flight_records": ["source_file", "flight_id", "aircraft_df_type", "origin",
                       "destination", "flight_date", "takeoff_time",
                       "co2_emission", "distance_flown_km"],
    "aircraft_catalog": ["source_file", "aircraft_df_type", "engine_model",
                         "manufacturer", "nb_seats"],
    "airport_registry": ["iata_code", "icao_code"],
    "training_flights": [f.name for f in TRAINING_FLIGHTS.fields],
    "source_arrivals": ["source", "batch_month", "file_name", "arrived_at"],
    "airport_commits": ["commit_sha", "path", "payload"],
}

SCHEMAS = {
    "flight_records": FLIGHT_RECORDS,
    "aircraft_catalog": AIRCRAFT_CATALOG,
    "airport_registry": AIRPORT_REGISTRY,
    "training_flights": TRAINING_FLIGHTS,
    "source_arrivals": SOURCE_ARRIVALS,
    "airport_commits": AIRPORT_COMMITS,
}
