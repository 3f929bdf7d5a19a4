"""The monthly merge: flights joined with airports and aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions import sql
from trailcast.operators.aircraft import attach_aircraft
from trailcast.operators.airports import RESOLVE_AIRPORT_CODES_SQL, VALID_AIRPORTS_SQL, resolve_airport_codes
from trailcast.operators.landing import with_batch_month

ENRICHED_COLUMNS = ["batch_month", "flight_id", "aircraft_df_type", "origin_icao", "destination_icao",
                    "flight_date", "takeoff_time", "co2_emission", "distance_flown_km",
                    "engine_model", "manufacturer", "nb_seats"]


def enrich_flights(flights: DataFrame, airports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """One wide row per (flight row, origin match, destination match, aircraft match).

    ``flights`` are raw or landed flight rows; ``airports`` the valid
    airports; ``aircraft`` the month-keyed aircraft rows.  The IATA codes are
    replaced by ICAO codes; unmatched parts are null.  All three dimension
    joins are broadcast hash joins, so flight rows are never shuffled here.
    """
    rows = flights if "batch_month" in flights.columns else with_batch_month(flights)
    resolved = resolve_airport_codes(rows, airports)
    return attach_aircraft(resolved, aircraft).select(*ENRICHED_COLUMNS)


def enrich_sql(flights_sql: str) -> str:
    """Reference SQL of the merge over a flight-row relation with batch_month."""
    return f"""
WITH a AS ({VALID_AIRPORTS_SQL}),
c AS (SELECT {sql.batch_month('source_file')} AS batch_month, aircraft_df_type,
             engine_model, manufacturer, nb_seats FROM aircraft_catalog),
f AS ({flights_sql})
SELECT f.batch_month, f.flight_id, f.aircraft_df_type, o.icao_code AS origin_icao,
       d.icao_code AS destination_icao, f.flight_date, f.takeoff_time, f.co2_emission,
       f.distance_flown_km, c.engine_model, c.manufacturer, c.nb_seats
FROM f
LEFT JOIN a o ON f.origin = o.iata_code
LEFT JOIN a d ON f.destination = d.iata_code
LEFT JOIN c ON f.batch_month = c.batch_month AND f.aircraft_df_type = c.aircraft_df_type
"""


RAW_FLIGHTS_SQL = f"SELECT *, {sql.batch_month('source_file')} AS batch_month FROM flight_records"

ENRICH_FLIGHTS_SQL = enrich_sql(RAW_FLIGHTS_SQL)

__all__ = ["enrich_flights", "enrich_sql", "ENRICH_FLIGHTS_SQL", "RAW_FLIGHTS_SQL",
           "RESOLVE_AIRPORT_CODES_SQL", "VALID_AIRPORTS_SQL"]
