"""Airport dimension: valid code pairs and IATA-to-ICAO resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions import sql
from trailcast.functions.text import is_present_text
from trailcast.operators.joins import bounded_broadcast
from trailcast.sources.tables import require_columns


def require_airport_codes(registry: DataFrame) -> None:
    """Fail, naming what is missing, unless both code columns exist."""
    require_columns(registry, ["iata_code", "icao_code"], "airport registry")


def valid_airports(registry: DataFrame) -> DataFrame:
    """Registry rows usable for code translation: both codes present.

    Codes stay exactly as stored (case-sensitive, untrimmed); an IATA code
    held by two rows keeps both rows.
    """
    require_airport_codes(registry)
    return (registry
            .where(is_present_text(F.col("iata_code")) & is_present_text(F.col("icao_code")))
            .select("airport_id", "iata_code", "icao_code"))


def resolve_airport_codes(flights: DataFrame, airports: DataFrame,
                          origin: str = "origin", destination: str = "destination") -> DataFrame:
    """Add ``origin_icao`` and ``destination_icao`` by exact IATA match.

    Left joins: an unknown or null code keeps the row with a null ICAO code;
    a code held by k airports yields k rows.
    """
    codes = bounded_broadcast(airports.select("iata_code", "icao_code"))
    o = codes.select(F.col("iata_code").alias("_o_iata"), F.col("icao_code").alias("origin_icao"))
    d = codes.select(F.col("iata_code").alias("_d_iata"), F.col("icao_code").alias("destination_icao"))
    return (flights
            .join(o, F.col(origin) == F.col("_o_iata"), "left")
            .join(d, F.col(destination) == F.col("_d_iata"), "left")
            .drop("_o_iata", "_d_iata"))


VALID_AIRPORTS_SQL = f"""
SELECT airport_id, iata_code, icao_code
FROM airport_registry
WHERE {sql.present('iata_code')} AND {sql.present('icao_code')}
"""

RESOLVE_AIRPORT_CODES_SQL = f"""
WITH a AS ({VALID_AIRPORTS_SQL})
SELECT f.source_file, f.flight_id, f.origin, f.destination,
       o.icao_code AS origin_icao, d.icao_code AS destination_icao
FROM flight_records f
LEFT JOIN a o ON f.origin = o.iata_code
LEFT JOIN a d ON f.destination = d.iata_code
"""
