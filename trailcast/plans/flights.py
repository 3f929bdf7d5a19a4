"""Flight-side jobs: landing, dimensions, the monthly merge and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcast.operators import aircraft as ac
from trailcast.operators import airports as ap
from trailcast.operators import enrich as en
from trailcast.operators import features as ft
from trailcast.operators import landing as ld
from trailcast.plans.context import JobContext, context
from trailcast.sources.sinks import write_table
from trailcast.sources.versions import VersionedTable

STAGED_FLIGHTS = T.StructType([
    T.StructField("batch_month", T.StringType()),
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

AIRCRAFT_DIMENSION = T.StructType([
    T.StructField("batch_month", T.StringType()),
    T.StructField("aircraft_df_type", T.StringType()),
    T.StructField("engine_model", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("nb_seats", T.DoubleType()),
])


#: What a flight's prediction depends on.
SCORED_COLUMNS = ["aircraft_df_type", "origin", "destination", "flight_date", "takeoff_time", "co2_emission", "distance_flown_km"]


# ---- building blocks shared by the jobs ------------------------------------

def valid_airport_table(ctx: JobContext) -> DataFrame:
    return ap.valid_airports(ctx.table("airport_registry"))


def aircraft_rows(ctx: JobContext) -> DataFrame:
    """Month-keyed aircraft catalog lines (repeated lines kept)."""
    return ac.catalog_rows(ctx.table("aircraft_catalog"))


def staging_table(ctx: JobContext, refresh: bool = False) -> VersionedTable:
    """The staging table of current flights, landed again whenever flight files or deliveries changed.

    Each month is marked by the contents that its predictions depend on.
    """
    table = ctx.versioned(STAGED_FLIGHTS, "staging", "flights")
    source = ctx.identity("flight_records", "source_arrivals")
    if refresh or not table.exists() or table.manifest()["source"] != source:
        current = ld.current_flights(ctx.table("flight_records"), ctx.table("source_arrivals"))
        table.replace(current, marks=SCORED_COLUMNS, source=source)
    return table


def staged_flights(ctx: JobContext) -> DataFrame:
    return staging_table(ctx).read()


def enriched_rows(ctx: JobContext, flights: DataFrame | None = None) -> DataFrame:
    rows = ctx.table("flight_records") if flights is None else flights
    return en.enrich_flights(rows, valid_airport_table(ctx), aircraft_rows(ctx))


# ---- queries ----------------------------------------------------------------

def land_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land flight rows into the staging table, keeping each flight's latest delivered version.

    A rerun replaces the staging table's months, and those that lost all
    their rows are gone.
    """
    return staging_table(context(spark, tables_dir), refresh=True).read()


def land_aircraft_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed aircraft dimension keyed by batch month and type, written partitioned by month."""
    ctx = context(spark, tables_dir)
    table = ctx.versioned(AIRCRAFT_DIMENSION, "dimensions", "aircraft")
    table.replace(ac.land_aircraft_snapshots(ctx.table("aircraft_catalog")))
    return table.read()


def land_airport_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport code dimension: both code columns required, valid rows written and returned."""
    ctx = context(spark, tables_dir)
    path = ctx.work("dimensions", "airports")
    write_table(valid_airport_table(ctx), path)
    return spark.read.parquet(path).select("airport_id", "iata_code", "icao_code")


def valid_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport rows usable for code translation: both IATA and ICAO codes present."""
    return valid_airport_table(context(spark, tables_dir))


def resolve_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight row's origin and destination IATA codes resolved to ICAO codes."""
    ctx = context(spark, tables_dir)
    return (ap.resolve_airport_codes(ctx.table("flight_records"), valid_airport_table(ctx))
            .select("source_file", "flight_id", "origin", "destination", "origin_icao", "destination_icao"))


def attach_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine, manufacturer and seats attached from the same month's aircraft snapshot."""
    ctx = context(spark, tables_dir)
    flights = ld.with_batch_month(ctx.table("flight_records"))
    return (ac.attach_aircraft(flights, aircraft_rows(ctx))
            .select("batch_month", "flight_id", "aircraft_df_type", "engine_model", "manufacturer", "nb_seats"))


def enrich_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight row joined with airports and aircraft into one wide row."""
    return enriched_rows(context(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, day, weekday and take-off hour of every flight row."""
    return ft.calendar_features(context(spark, tables_dir).table("flight_records"))


#: Formats that flight files use.
DATE_FORMATS, TIME_FORMATS = ["YYYY-MM-DD", "DD/MM/YYYY"], ["H:MM", "HH:MM", "HH:MM:SS", "HHMM"]


def calendar_features_by_format(spark: SparkSession, tables_dir: str, date_formats: list[str] = DATE_FORMATS,
                                time_formats: list[str] = TIME_FORMATS) -> DataFrame:
    """Calendar features of every flight row from dates and times in several formats, and the formats used."""
    return ft.calendar_features_by_format(context(spark, tables_dir).table("flight_records"), date_formats, time_formats)


def flight_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete eleven-feature rows per batch month."""
    return ft.flight_features(enriched_rows(context(spark, tables_dir)))


def duplicate_feature_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows that several flight rows collapse into, with row and id counts."""
    return ft.duplicate_feature_groups(enriched_rows(context(spark, tables_dir)))


def aircraft_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity ranges of each aircraft type's attributes across snapshot months."""
    ctx = context(spark, tables_dir)
    return ac.aircraft_history(ac.land_aircraft_snapshots(ctx.table("aircraft_catalog")))


def restatement_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original and restated values side by side for each restated flight."""
    return ld.restatement_changes(context(spark, tables_dir).table("flight_records"))


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys matching several rows: shared IATA codes and multi-engine types."""
    ctx = context(spark, tables_dir)
    airports = valid_airport_table(ctx)
    shared = (airports.groupBy("iata_code")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.array_join(F.array_sort(F.collect_set("icao_code")), "|").alias("values"))
              .where(F.col("n_rows") >= 2)
              .select(F.lit("airport").alias("kind"), F.lit(None).cast("string").alias("batch_month"),
                      F.col("iata_code").alias("key"), "n_rows", "values"))
    types = ac.aircraft_key_conflicts(ac.land_aircraft_snapshots(ctx.table("aircraft_catalog")))
    return shared.unionByName(types)
