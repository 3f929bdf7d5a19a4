"""Landing of raw flight files: batch months, delivery order, restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions import sql
from trailcast.functions.batch import batch_month_of_file
from trailcast.functions.text import nan_to_null
from trailcast.operators.joins import bounded_broadcast

RAW_FLIGHT_COLUMNS = ["source_file", "flight_id", "aircraft_df_type", "origin", "destination",
                      "flight_date", "takeoff_time", "co2_emission", "distance_flown_km", "remarks"]

RESTATEMENT_SUFFIX = "_r1.csv"


def with_batch_month(flights: DataFrame) -> DataFrame:
    """Flight rows with the batch month taken from their file name."""
    return flights.withColumn("batch_month", batch_month_of_file(F.col("source_file")))


def file_deliveries(arrivals: DataFrame) -> DataFrame:
    """Latest delivery time per landed file (one row per file name)."""
    return arrivals.groupBy("file_name").agg(F.max("arrived_at").alias("delivered_at"))


def current_flights(flights: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep each flight's latest delivered version.

    For every non-null ``flight_id`` only rows from the file with the latest
    delivery among the files holding it survive (ties: the greater file
    name); exact repeats inside that file stay.  Rows without an id are all
    kept.  NaN CO2 becomes null.

    Ids that several files hold are found from narrow columns; these few are
    sent to the rows, which are not shuffled themselves.
    """
    deliveries = bounded_broadcast(file_deliveries(arrivals))
    rows = (with_batch_month(flights)
            .join(deliveries, F.col("source_file") == F.col("file_name"), "left")
            .drop("file_name"))
    rank = F.struct(F.col("delivered_at"), F.col("source_file"))
    contested = (rows.where(F.col("flight_id").isNotNull()).groupBy(F.col("flight_id").alias("_id"))
                 .agg(F.max(rank).alias("_best"), F.min(rank).alias("_least")).where(~F.col("_best").eqNullSafe(F.col("_least"))))
    kept = rows.join(bounded_broadcast(contested.drop("_least")), F.col("flight_id") == F.col("_id"), "left").where(
        F.col("_id").isNull() | rank.eqNullSafe(F.col("_best")))
    return kept.select("batch_month", *RAW_FLIGHT_COLUMNS).withColumn("co2_emission", nan_to_null(F.col("co2_emission")))


def restatement_changes(flights: DataFrame) -> DataFrame:
    """Original against restated values for each flight id in both files.

    A restatement file is named like its original with ``_r1`` before
    ``.csv``.  A flight repeated inside a file uses its one distinct row
    (the smallest, if a file disagrees with itself).  ``changed`` compares
    CO2, take-off time and distance with nulls equal.
    """
    vals = F.struct("co2_emission", "takeoff_time", "distance_flown_km")
    per_file = (flights.where(F.col("flight_id").isNotNull())
                .groupBy("flight_id", "source_file").agg(F.min(vals).alias("v")))
    restated = (per_file.where(F.col("source_file").endswith(RESTATEMENT_SUFFIX))
                .select("flight_id",
                        F.regexp_replace("source_file", r"_r1\.csv$", ".csv").alias("original_file"),
                        F.col("v").alias("new")))
    original = per_file.select("flight_id", F.col("source_file").alias("original_file"), F.col("v").alias("old"))
    joined = restated.join(original, ["flight_id", "original_file"])
    changed = ~(F.col("old.co2_emission").eqNullSafe(F.col("new.co2_emission"))
                & F.col("old.takeoff_time").eqNullSafe(F.col("new.takeoff_time"))
                & F.col("old.distance_flown_km").eqNullSafe(F.col("new.distance_flown_km")))
    return joined.select("flight_id", "original_file",
                         F.col("old.co2_emission").alias("old_co2"), F.col("new.co2_emission").alias("new_co2"),
                         F.col("old.takeoff_time").alias("old_time"), F.col("new.takeoff_time").alias("new_time"),
                         changed.alias("changed"))


CURRENT_FLIGHTS_SQL = f"""
WITH d AS (SELECT file_name, max(arrived_at) AS delivered_at FROM source_arrivals GROUP BY file_name),
f AS (SELECT r.*, {sql.batch_month('r.source_file')} AS batch_month, d.delivered_at
      FROM flight_records r LEFT JOIN d ON r.source_file = d.file_name),
w AS (SELECT flight_id, source_file,
             row_number() OVER (PARTITION BY flight_id ORDER BY delivered_at DESC NULLS LAST, source_file DESC) AS rn
      FROM (SELECT DISTINCT flight_id, source_file, delivered_at FROM f WHERE flight_id IS NOT NULL))
SELECT f.batch_month, f.source_file, f.flight_id, f.aircraft_df_type, f.origin, f.destination,
       f.flight_date, f.takeoff_time, {sql.nan_null('f.co2_emission')} AS co2_emission,
       f.distance_flown_km, f.remarks
FROM f LEFT JOIN w ON f.flight_id = w.flight_id AND f.source_file = w.source_file
WHERE f.flight_id IS NULL OR w.rn = 1
"""
