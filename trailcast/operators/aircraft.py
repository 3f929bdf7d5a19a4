"""Aircraft dimension: monthly snapshots, attachment to flights, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions import sql
from trailcast.functions.batch import batch_month_of_file
from trailcast.operators.joins import bounded_broadcast

ATTRIBUTES = ["engine_model", "manufacturer", "nb_seats"]


def catalog_rows(catalog: DataFrame) -> DataFrame:
    """Every catalog line with the batch month of its snapshot file."""
    return catalog.select(batch_month_of_file(F.col("source_file")).alias("batch_month"),
                          "aircraft_df_type", *ATTRIBUTES)


def land_aircraft_snapshots(catalog: DataFrame) -> DataFrame:
    """The typed aircraft dimension keyed by batch month and type.

    Exact repeated lines collapse; a type listed with two engines keeps both
    rows; types are neither trimmed nor case-folded.
    """
    return catalog_rows(catalog).distinct()


def attach_aircraft(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Left-join flights (with ``batch_month``) to the same month's aircraft rows.

    ``aircraft`` holds ``batch_month, aircraft_df_type`` and the attributes;
    k matching rows give k output rows, no match one row with null
    attributes.  A null type never matches.
    """
    dim = bounded_broadcast(aircraft.select(
        F.col("batch_month").alias("_a_month"), F.col("aircraft_df_type").alias("_a_type"), *ATTRIBUTES))
    cond = (F.col("batch_month") == F.col("_a_month")) & (F.col("aircraft_df_type") == F.col("_a_type"))
    return flights.join(dim, cond, "left").drop("_a_month", "_a_type")


def aircraft_history(snapshots: DataFrame) -> DataFrame:
    """Validity ranges of each type's attribute rows across snapshot months.

    Snapshot months are numbered in order (a month without any snapshot is
    skipped, not a break).  A version is a maximal run of consecutive
    numbered months in which the type's set of attribute rows is unchanged.
    The windows are per type over at most one row per month, so they stay
    small however many flights there are.
    """
    rows = snapshots.where(F.col("aircraft_df_type").isNotNull())
    months = rows.select("batch_month").distinct()
    seq = months.withColumn("month_seq", F.dense_rank().over(Window.orderBy("batch_month")))
    latest_seq = seq.agg(F.max("month_seq")).scalar()
    attrs = F.struct(*[F.col(c) for c in ATTRIBUTES])
    per_month = (rows.groupBy("aircraft_df_type", "batch_month")
                 .agg(F.array_sort(F.collect_set(attrs)).alias("attrs"))
                 .join(F.broadcast(seq), "batch_month"))
    w = Window.partitionBy("aircraft_df_type").orderBy("month_seq")
    starts = (F.lag("attrs").over(w).isNull()
              | (F.lag("attrs").over(w) != F.col("attrs"))
              | (F.lag("month_seq").over(w) != F.col("month_seq") - 1))
    versions = (per_month
                .withColumn("is_start", starts.cast("int"))
                .withColumn("version", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("aircraft_df_type", "version")
                .agg(F.min("batch_month").alias("valid_from"), F.max("batch_month").alias("valid_to"),
                     F.max("month_seq").alias("last_seq"), F.first("attrs").alias("attrs")))
    return (versions
            .select("aircraft_df_type", F.explode("attrs").alias("a"), "valid_from", "valid_to",
                    (F.col("last_seq") == latest_seq).alias("is_current"))
            .select("aircraft_df_type", "a.engine_model", "a.manufacturer", "a.nb_seats",
                    "valid_from", "valid_to", "is_current"))


def merge_month_into_history(history: DataFrame, month_rows: DataFrame, batch_month: str) -> DataFrame:
    """Merge one new snapshot month into an aircraft history table.

    A type whose attribute set is unchanged extends its current version to
    the new month; a changed type closes its current version and opens a new
    one; a type absent from the new month is closed.  Merging months one by
    one in order gives the same table as :func:`aircraft_history`.
    """
    attrs = F.struct(*[F.col(c) for c in ATTRIBUTES])
    new = (month_rows.where(F.col("aircraft_df_type").isNotNull())
           .groupBy("aircraft_df_type").agg(F.array_sort(F.collect_set(attrs)).alias("new_attrs")))
    current = (history.where("is_current")
               .groupBy("aircraft_df_type", "valid_from")
               .agg(F.array_sort(F.collect_set(attrs)).alias("cur_attrs")))
    same = (current.join(new, "aircraft_df_type")
            .where(F.col("cur_attrs") == F.col("new_attrs"))
            .select("aircraft_df_type", "valid_from", F.lit(True).alias("_extend")))
    old = (history.join(F.broadcast(same), ["aircraft_df_type", "valid_from"], "left")
           .select("aircraft_df_type", *ATTRIBUTES, "valid_from",
                   F.when(F.col("is_current") & F.col("_extend"), F.lit(batch_month))
                    .otherwise(F.col("valid_to")).alias("valid_to"),
                   (F.col("is_current") & F.coalesce(F.col("_extend"), F.lit(False))).alias("is_current")))
    opened = (new.join(same.select("aircraft_df_type"), "aircraft_df_type", "left_anti")
              .select("aircraft_df_type", F.explode("new_attrs").alias("a"))
              .select("aircraft_df_type", "a.engine_model", "a.manufacturer", "a.nb_seats",
                      F.lit(batch_month).alias("valid_from"), F.lit(batch_month).alias("valid_to"),
                      F.lit(True).alias("is_current")))
    return old.unionByName(opened)


def aircraft_key_conflicts(snapshots: DataFrame) -> DataFrame:
    """(batch_month, type) keys listed with two or more distinct attribute rows."""
    rows = snapshots.where(F.col("aircraft_df_type").isNotNull()).select(
        "batch_month", "aircraft_df_type", *ATTRIBUTES).distinct()
    return (rows.groupBy("batch_month", "aircraft_df_type")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_join(F.array_sort(F.collect_set("engine_model")), "|").alias("values"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit("aircraft").alias("kind"), "batch_month",
                    F.col("aircraft_df_type").alias("key"), "n_rows", "values"))


LAND_AIRCRAFT_SNAPSHOTS_SQL = f"""
SELECT DISTINCT {sql.batch_month('source_file')} AS batch_month,
       aircraft_df_type, engine_model, manufacturer, nb_seats
FROM aircraft_catalog
"""

ATTACH_AIRCRAFT_SQL = f"""
WITH f AS (SELECT {sql.batch_month('source_file')} AS batch_month, flight_id, aircraft_df_type FROM flight_records),
     a AS (SELECT {sql.batch_month('source_file')} AS batch_month, aircraft_df_type,
                  engine_model, manufacturer, nb_seats FROM aircraft_catalog)
SELECT f.batch_month, f.flight_id, f.aircraft_df_type, a.engine_model, a.manufacturer, a.nb_seats
FROM f LEFT JOIN a ON f.batch_month = a.batch_month AND f.aircraft_df_type = a.aircraft_df_type
"""

AIRCRAFT_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT {sql.batch_month('source_file')} AS batch_month, aircraft_df_type,
                  engine_model, manufacturer, nb_seats
           FROM aircraft_catalog WHERE aircraft_df_type IS NOT NULL),
m AS (SELECT batch_month, dense_rank() OVER (ORDER BY batch_month) AS seq FROM (SELECT DISTINCT batch_month FROM s)),
g AS (SELECT s.aircraft_df_type, s.batch_month, m.seq,
             list_sort(list(DISTINCT {{'e': engine_model, 'm': manufacturer, 's': nb_seats}})) AS attrs
      FROM s JOIN m USING (batch_month) GROUP BY ALL),
l AS (SELECT *, lag(attrs) OVER w AS pa, lag(seq) OVER w AS ps FROM g
      WINDOW w AS (PARTITION BY aircraft_df_type ORDER BY seq)),
v AS (SELECT *, sum(CASE WHEN pa IS NULL OR pa <> attrs OR ps <> seq - 1 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY aircraft_df_type ORDER BY seq ROWS UNBOUNDED PRECEDING) AS version FROM l),
r AS (SELECT aircraft_df_type, version, min(batch_month) AS valid_from, max(batch_month) AS valid_to,
             max(seq) AS last_seq, any_value(attrs) AS attrs FROM v GROUP BY ALL)
SELECT aircraft_df_type, u.a.e AS engine_model, u.a.m AS manufacturer, u.a.s AS nb_seats,
       valid_from, valid_to, last_seq = (SELECT max(seq) FROM m) AS is_current
FROM r, LATERAL (SELECT unnest(r.attrs) AS a) u
"""
