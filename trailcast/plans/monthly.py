"""Monthly scoring: readiness, airport freshness, scoring and backfill, audit, drift.

A batch month is scored when both its flight and aircraft files have
arrived and the airport registry changed on or after the month's run date
(the first day of the following month).  Scoring reads the month's current
flights from the staging table (partition pruning), derives and dedupes the
features, keeps known categories, applies the saved model once, and
replaces only that month of the predictions table, so reruns and backfills
are idempotent.  A month is scored again only if its flights, its aircraft, the
airports or the model changed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcast.functions import sql
from trailcast.functions.batch import run_date
from trailcast.functions.text import is_complete_number
from trailcast.operators import features as ft
from trailcast.operators import profile as prf
from trailcast.operators import vocabulary as vc
from trailcast.operators.aircraft import ATTRIBUTES
from trailcast.operators.enrich import ENRICHED_COLUMNS, enrich_flights
from trailcast.operators.landing import CURRENT_FLIGHTS_SQL
from trailcast.operators.quantiles import percentile, percentiles
from trailcast.plans.context import JobContext, context
from trailcast.plans.flights import aircraft_rows, staging_table, valid_airport_table
from trailcast.plans.training import feature_table, known_features, model_path, score_rows, vocabulary_table
from trailcast.sources.versions import VersionedTable, content_marks

WAIT_DAYS = 31
AIRPORT_FILE = "airports.csv"
COMMIT_TIME_PATH = "$.commit.committer.date"

SCORED = T.StructType([
    T.StructField("batch_month", T.StringType()),
    T.StructField("aircraft_type", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("seats", T.DoubleType()),
    T.StructField("origin_icao", T.StringType()),
    T.StructField("destination_icao", T.StringType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("co2_kg", T.DoubleType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("takeoff_hour", T.IntegerType()),
    T.StructField("predicted_contrail_kg", T.DoubleType()),
])

STAGED_FEATURES = T.StructType([*SCORED.fields[:-1], T.StructField("is_known", T.BooleanType())])

STAGED_ENRICHED = T.StructType([
    T.StructField(c, T.DoubleType() if c in ("co2_emission", "distance_flown_km", "nb_seats") else T.StringType())
    for c in [*ENRICHED_COLUMNS, "reason"]])

STAGE_COUNTS = T.StructType([
    T.StructField("batch_month", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("n", T.LongType()),
])

STAGE_ORDER = ["landed", "enriched", "unresolved_origin", "unresolved_destination", "unmatched_aircraft",
               "bad_date", "bad_time", "missing_distance", "missing_co2", "complete", "distinct",
               "unknown_category", "scored"]


# ---- readiness and freshness --------------------------------------------------

def latest_arrival(arrivals: DataFrame) -> Column:
    """The latest arrival time, as a scalar subquery (the default ``as_of``)."""
    return arrivals.agg(F.max("arrived_at")).scalar()


def readiness(arrivals: DataFrame, as_of: Column) -> DataFrame:
    """Status of each batch month as of ``as_of``: ready, waiting or expired."""
    seen = arrivals.where(F.col("arrived_at") <= as_of)
    firsts = seen.groupBy("batch_month").agg(
        F.min(F.when(F.col("source") == "flights", F.col("arrived_at"))).alias("flights_arrived"),
        F.min(F.when(F.col("source") == "aircraft", F.col("arrived_at"))).alias("aircraft_arrived"))
    months = arrivals.select("batch_month").distinct()
    deadline = F.to_timestamp(F.date_add(run_date(F.col("batch_month")), WAIT_DAYS))
    status = (F.when(F.col("flights_arrived").isNotNull() & F.col("aircraft_arrived").isNotNull(), "ready")
              .when(as_of > deadline, "expired").otherwise("waiting"))
    return (months.join(firsts, "batch_month", "left")
            .select("batch_month", "flights_arrived", "aircraft_arrived", status.alias("status")))


def airport_changes(commits: DataFrame) -> DataFrame:
    """Changes of the airport file with their UTC commit time."""
    ts = F.try_to_timestamp(F.get_json_object(F.col("payload"), COMMIT_TIME_PATH))
    return commits.where(F.col("path") == AIRPORT_FILE).select(ts.alias("changed_at")).where(
        F.col("changed_at").isNotNull())


def freshness(months: DataFrame, commits: DataFrame) -> DataFrame:
    """Per batch month: run date, first airport change dated on or after it, fresh flag.

    Run dates and change dates are merged into one timeline ordered by date
    (a run date before a change of the same date); the first change at or
    after each run date is a minimum over the rest of the timeline.  Both
    inputs are calendars of months and registry changes, small by nature.
    """
    runs = months.select("batch_month", run_date(F.col("batch_month")).alias("run_date"),
                         F.lit(None).cast("timestamp").alias("changed_at"), F.lit(0).alias("kind"))
    changes = airport_changes(commits).select(
        F.lit(None).cast("string").alias("batch_month"), F.to_date("changed_at").alias("run_date"),
        "changed_at", F.lit(1).alias("kind"))
    w = Window.orderBy("run_date", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    timeline = runs.unionByName(changes).withColumn("first_change", F.min("changed_at").over(w))
    return (timeline.where(F.col("kind") == 0)
            .select("batch_month", "run_date", "first_change", F.col("first_change").isNotNull().alias("fresh")))


def runnable_table(arrivals: DataFrame, commits: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Months ready as of ``as_of`` (default: latest arrival) with a fresh airport registry."""
    when = latest_arrival(arrivals) if as_of is None else as_of
    ready = readiness(arrivals, when).where(F.col("status") == "ready").select("batch_month")
    fresh = freshness(arrivals.select("batch_month").distinct(), commits).where("fresh")
    return ready.join(fresh.select("batch_month"), "batch_month")


def runnable_months(ctx: JobContext, as_of: Column | None = None) -> list[str]:
    """Months that are ready as of ``as_of`` and have a fresh airport registry.

    The list is one entry per calendar month, so it is safe to bring to the
    driver to plan the scoring writes.
    """
    rows = runnable_table(ctx.table("source_arrivals"), ctx.table("airport_commits"), as_of) \
        .orderBy("batch_month").collect()
    return [r["batch_month"] for r in rows]


def month_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each batch month as of the latest arrival."""
    arrivals = context(spark, tables_dir).table("source_arrivals")
    return readiness(arrivals, latest_arrival(arrivals))


def airport_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each batch month's run date, the first airport change on or after it, and freshness."""
    ctx = context(spark, tables_dir)
    return freshness(ctx.table("source_arrivals").select("batch_month").distinct(), ctx.table("airport_commits"))


# ---- scoring -------------------------------------------------------------------------

def predictions_table(ctx: JobContext) -> VersionedTable:
    return ctx.versioned(SCORED, "predictions")


def audit_table(ctx: JobContext) -> VersionedTable:
    """Stage counts of the months that were scored."""
    return ctx.versioned(STAGE_COUNTS, "stage_audit")


def stage_tables(ctx: JobContext) -> tuple[VersionedTable, VersionedTable]:
    """Enriched flights with the reason that stops each, and distinct feature rows with whether their labels are known."""
    return ctx.versioned(STAGED_ENRICHED, "stages", "enriched"), ctx.versioned(STAGED_FEATURES, "stages", "features")


def source_marks(ctx: JobContext, months: Iterable[str]) -> dict[str, str]:
    """For each month, a mark of all that its predictions are made from: flights, aircraft, airports and model."""
    flights = staging_table(ctx).marks()
    aircraft = content_marks(aircraft_rows(ctx), ["aircraft_df_type", *ATTRIBUTES])
    airports = content_marks(valid_airport_table(ctx).withColumn("batch_month", F.lit("all")), ["iata_code", "icao_code"])
    return {m: f"{flights.get(m)} {aircraft.get(m)} {airports.get('all')} {model_path(ctx)}" for m in months}


def refresh_stages(ctx: JobContext, marks: dict[str, str], force: bool = False) -> None:
    """Join and prepare the flights of the months whose sources changed; others keep their stage tables."""
    enriched, features = stage_tables(ctx)
    done = features.marks()
    stale = [m for m, mark in marks.items() if force or done.get(m) != mark]
    if stale:
        rows = enrich_flights(staging_table(ctx).read(stale), valid_airport_table(ctx), aircraft_rows(ctx))
        enriched.replace(rows.withColumn("reason", ft.drop_reason()), stale)
        complete = enriched.read(stale).where("reason = 'complete'")
        flagged = vc.flag_known_labels(ft.flight_features(complete), vocabulary_table(ctx))
        features.replace(flagged.withColumn("is_known", vc.all_known()), stale, {m: marks[m] for m in stale})


def score_flights(ctx: JobContext, flights: DataFrame) -> DataFrame:
    """Scored known-category feature rows of the given current flights."""
    features = ft.flight_features(enrich_flights(flights, valid_airport_table(ctx), aircraft_rows(ctx)))
    return score_rows(ctx, known_features(ctx, features))


def write_scores(ctx: JobContext, marks: dict[str, str], force: bool = False) -> None:
    """Score the given months in one job and replace exactly these, those without any rows included."""
    if not marks:
        return
    refresh_stages(ctx, marks, force)
    known = stage_tables(ctx)[1].read(marks).where("is_known").drop("is_known")
    predictions_table(ctx).replace(score_rows(ctx, known), marks, marks)
    audit_table(ctx).replace(count_stages(ctx, marks), marks)


def score_month(spark: SparkSession, tables_dir: str, month: str | None = None,
                as_of: Column | None = None) -> DataFrame:
    """Score one batch month (default: the latest ready, fresh month) and write its partition.

    Fails when the month is not ready or the airport registry is stale.
    """
    ctx = context(spark, tables_dir)
    runnable = runnable_months(ctx, as_of)
    if month is None:
        if not runnable:
            return spark.createDataFrame([], SCORED)
        month = runnable[-1]
    if month not in runnable:
        raise ValueError(f"batch month {month} is not ready with a fresh airport registry")
    write_scores(ctx, source_marks(ctx, [month]))
    return predictions_table(ctx).read([month])


def score_all_months(spark: SparkSession, tables_dir: str, as_of: Column | None = None,
                     force: bool = False) -> DataFrame:
    """Backfill: score every ready, fresh month that isn't scored yet or whose sources changed (all of them if ``force``)."""
    ctx = context(spark, tables_dir)
    months = runnable_months(ctx, as_of)
    done = {} if force else predictions_table(ctx).marks()
    write_scores(ctx, {m: mark for m, mark in source_marks(ctx, months).items() if done.get(m) != mark}, force)
    return predictions_table(ctx).read(months)


# ---- audit and drift ---------------------------------------------------------------------

def count_stages(ctx: JobContext, months: Iterable[str]) -> DataFrame:
    """Rows surviving each stage per batch month, with the first reason for each drop, from the stage tables."""
    enriched, features = stage_tables(ctx)
    count = F.count(F.lit(1)).alias("n")
    landed = staging_table(ctx).read(months).groupBy("batch_month").agg(count).withColumn("stage", F.lit("landed"))
    reasons = enriched.read(months).groupBy("batch_month", F.col("reason").alias("stage")).agg(count)
    joined = reasons.groupBy("batch_month").agg(F.sum("n").alias("n")).withColumn("stage", F.lit("enriched"))
    known = F.sum(F.col("is_known").cast("long"))
    stages = {"distinct": F.count(F.lit(1)), "unknown_category": F.count(F.lit(1)) - known, "scored": known}
    last = features.read(months).groupBy("batch_month").agg(
        F.array(*[F.struct(F.lit(s).alias("stage"), n.alias("n")) for s, n in stages.items()]).alias("s")).select("batch_month", F.inline("s"))
    return landed.unionByName(joined).unionByName(reasons).unionByName(last).where("n > 0").select("batch_month", "stage", "n")


def stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch month, rows surviving each stage and why the others were dropped."""
    ctx = context(spark, tables_dir)
    months = staging_table(ctx).months()
    refresh_stages(ctx, source_marks(ctx, months))
    return count_stages(ctx, months)


def predicted_impact_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted impact per route and month with each route's share of the month's total."""
    scored = score_all_months(spark, tables_dir)
    per = (scored.groupBy("batch_month", "origin_icao", "destination_icao")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(ft.PREDICTION).alias("total_pred")))
    totals = per.groupBy("batch_month").agg(F.sum("total_pred").alias("_month_total"))
    return (per.join(F.broadcast(totals), "batch_month")
            .withColumn("share", F.try_divide(F.col("total_pred"), F.col("_month_total"))).drop("_month_total"))


def prediction_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch month, the predicted-impact distribution against the training label's 97th percentile."""
    ctx = context(spark, tables_dir)
    from trailcast.plans.training import score_features
    scored = score_features(spark, tables_dir)
    label_p97 = percentile(prf.values_of(feature_table(ctx), ft.LABEL), 0.97)
    p = F.col(ft.PREDICTION)
    spread = percentiles(scored.select("batch_month", p.alias("v")), [0.5, 0.97], by="batch_month")
    return (scored.groupBy("batch_month")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_pred"),
                 F.avg((p > label_p97).cast("double")).alias("share_above"))
            .join(spread, "batch_month")
            .select("batch_month", "n", "mean_pred", F.col("q")[0].alias("p50_pred"),
                    F.col("q")[1].alias("p97_pred"), "share_above"))


PSI_FEATURES = ["seats", "distance_km", "co2_kg", "month", "day", "weekday", "takeoff_hour"]


def population_stability(reference: DataFrame, current: DataFrame, features: list[str],
                         group: str = "batch_month", bins: int = 10, floor: float = 0.0001) -> DataFrame:
    """PSI of each feature in each group of ``current`` against ``reference``.

    Bins are equal-width over the reference range, values outside clamped to
    the end bins; shares get ``floor`` added before the log ratio.  Only
    per-bin counts are shuffled.
    """
    def stack(df, keys):
        return df.select(*keys, F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("p")
        ).select(*keys, "p.*").where(is_complete_number(F.col("x")))
    ref = stack(reference, [])
    ranges = ref.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.greatest(F.least(F.floor((F.col("x") - F.col("lo")) / w).cast("int") + 1, F.lit(bins)), F.lit(1)))
    r = F.broadcast(ranges)
    e = (ref.join(r, "feature").groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("ne"))
         .withColumn("e", F.col("ne") / F.sum("ne").over(Window.partitionBy("feature"))))
    cur = stack(current, [group]).join(r, "feature")
    a = (cur.groupBy(group, "feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("na")))
    totals = a.groupBy(group, "feature").agg(F.sum("na").alias("ta"))
    grid = totals.select(group, "feature", "ta", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    joined = (grid.join(a, [group, "feature", "bin"], "left")
              .join(F.broadcast(e.select("feature", "bin", "e")), ["feature", "bin"], "left"))
    sa = F.coalesce(F.col("na"), F.lit(0)) / F.col("ta") + floor
    se = F.coalesce(F.col("e"), F.lit(0.0)) + floor
    return joined.groupBy(group, "feature").agg(F.sum((sa - se) * F.log(sa / se)).alias("psi"))


def feature_drift_psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability of each numeric feature per batch month against the training features."""
    ctx = context(spark, tables_dir)
    reference = ft.complete_training_rows(feature_table(ctx))
    from trailcast.plans.flights import enriched_rows
    current = ft.flight_features(enriched_rows(ctx))
    return population_stability(reference, current, PSI_FEATURES)


#: Features whose drift is watched: all but the month, since a batch holds mostly one calendar month.
WATCHED_FEATURES = [f for f in PSI_FEATURES if f != "month"]


def model_drift_alerts(spark: SparkSession, tables_dir: str, psi_limit: float = 0.2, share_limit: float = 0.03) -> DataFrame:
    """Batch months whose features, or share of very high predictions, have drifted beyond a limit from the training data."""
    nothing = F.lit(None).cast("double")
    features = feature_drift_psi(spark, tables_dir).where(F.col("feature").isin(WATCHED_FEATURES) & (F.col("psi") > psi_limit)).select(
        "batch_month", F.col("feature").alias("measure"), "psi", nothing.alias("share_above"), F.lit(psi_limit).alias("threshold"))
    predictions = prediction_drift_by_month(spark, tables_dir).where(F.col("share_above") > share_limit).select(
        "batch_month", F.lit("prediction").alias("measure"), nothing.alias("psi"), "share_above", F.lit(share_limit).alias("threshold"))
    return features.unionByName(predictions)


# ---- reference SQL ---------------------------------------------------------------------

_RUN_DATE = "CAST(strptime(batch_month || '_01', '%Y_%m_%d') + INTERVAL 1 MONTH AS DATE)"

MONTH_READINESS_SQL = f"""
WITH a AS (SELECT * FROM source_arrivals WHERE arrived_at <= (SELECT max(arrived_at) FROM source_arrivals)),
m AS (SELECT DISTINCT batch_month FROM source_arrivals),
f AS (SELECT batch_month, min(CASE WHEN source = 'flights' THEN arrived_at END) AS flights_arrived,
             min(CASE WHEN source = 'aircraft' THEN arrived_at END) AS aircraft_arrived FROM a GROUP BY batch_month)
SELECT m.batch_month, f.flights_arrived, f.aircraft_arrived,
       CASE WHEN f.flights_arrived IS NOT NULL AND f.aircraft_arrived IS NOT NULL THEN 'ready'
            WHEN (SELECT max(arrived_at) FROM source_arrivals) > CAST({_RUN_DATE} + INTERVAL 31 DAY AS TIMESTAMP)
            THEN 'expired' ELSE 'waiting' END AS status
FROM m LEFT JOIN f USING (batch_month)
"""

AIRPORT_FRESHNESS_SQL = f"""
WITH m AS (SELECT DISTINCT batch_month, {_RUN_DATE} AS run_date FROM source_arrivals),
c AS (SELECT try_cast(json_extract_string(payload, '$.commit.committer.date') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts
      FROM airport_commits WHERE path = 'airports.csv')
SELECT batch_month, run_date, (SELECT min(ts) FROM c WHERE ts IS NOT NULL AND CAST(ts AS DATE) >= run_date) AS first_change,
       (SELECT min(ts) FROM c WHERE ts IS NOT NULL AND CAST(ts AS DATE) >= run_date) IS NOT NULL AS fresh
FROM m
"""


def _stage_audit_sql() -> str:
    from trailcast.operators.enrich import enrich_sql
    vocab = vc.fit_vocabulary_sql(ft.TRAINING_FEATURES_SQL)
    enriched = enrich_sql(CURRENT_FLIGHTS_SQL)
    feats = f"SELECT DISTINCT {', '.join(ft.FEATURE_KEY)} FROM ({ft.complete_rows_sql(enriched)})"
    known = vc.known_sql(feats, vocab)
    reason = f"""CASE WHEN origin_icao IS NULL THEN 'unresolved_origin'
      WHEN destination_icao IS NULL THEN 'unresolved_destination'
      WHEN aircraft_df_type IS NULL OR engine_model IS NULL OR nb_seats IS NULL OR isnan(nb_seats) THEN 'unmatched_aircraft'
      WHEN {sql.flight_date('flight_date')} IS NULL THEN 'bad_date'
      WHEN {sql.takeoff_hour('takeoff_time')} IS NULL THEN 'bad_time'
      WHEN NOT {sql.complete_number('distance_flown_km')} THEN 'missing_distance'
      WHEN NOT {sql.complete_number('co2_emission')} THEN 'missing_co2' ELSE 'complete' END"""
    return f"""
WITH e AS ({enriched}), d AS ({feats}), k AS ({known})
SELECT batch_month, stage, CAST(n AS BIGINT) AS n FROM (
  SELECT batch_month, 'landed' AS stage, count(*) AS n FROM ({CURRENT_FLIGHTS_SQL}) GROUP BY 1
  UNION ALL SELECT batch_month, 'enriched', count(*) FROM e GROUP BY 1
  UNION ALL SELECT batch_month, {reason}, count(*) FROM e GROUP BY 1, 2
  UNION ALL SELECT batch_month, 'distinct', count(*) FROM d GROUP BY 1
  UNION ALL SELECT d.batch_month, 'unknown_category', (SELECT count(*) FROM d d2 WHERE d2.batch_month = d.batch_month)
            - (SELECT count(*) FROM k WHERE k.batch_month = d.batch_month) FROM (SELECT DISTINCT batch_month FROM d) d
  UNION ALL SELECT batch_month, 'scored', count(*) FROM k GROUP BY 1
) WHERE n > 0
"""


STAGE_AUDIT_SQL = _stage_audit_sql()


def _psi_sql() -> str:
    ref = f"SELECT * FROM ({ft.TRAINING_FEATURES_SQL}) WHERE " + " AND ".join(
        sql.complete_number(c) if c in ft.DOUBLE_FEATURES or c == ft.LABEL else f"{c} IS NOT NULL"
        for c in [*ft.FEATURES, ft.LABEL])
    stack_ref = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM r WHERE {f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))"
        for f in PSI_FEATURES)
    stack_cur = " UNION ALL ".join(
        f"SELECT batch_month, '{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM c "
        f"WHERE {f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))" for f in PSI_FEATURES)
    b = ("CASE WHEN g.hi = g.lo THEN 1 ELSE greatest(least(CAST(floor((x - g.lo) / ((g.hi - g.lo) / 10.0)) AS INTEGER) + 1, 10), 1) END")
    return f"""
WITH r AS ({ref}), c AS ({ft.FLIGHT_FEATURES_SQL}),
sr AS ({stack_ref}), sc AS ({stack_cur}),
g AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM sr GROUP BY feature),
e AS (SELECT sr.feature, {b} AS bin, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY sr.feature) AS e
      FROM sr JOIN g ON sr.feature = g.feature GROUP BY 1, 2),
a AS (SELECT batch_month, sc.feature, {b} AS bin, count(*) AS na FROM sc JOIN g ON sc.feature = g.feature GROUP BY 1, 2, 3),
t AS (SELECT batch_month, feature, sum(na) AS ta FROM a GROUP BY 1, 2),
grid AS (SELECT t.*, b.bin FROM t, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) b)
SELECT grid.batch_month, grid.feature,
       sum(((coalesce(a.na, 0) * 1.0 / grid.ta + 0.0001) - (coalesce(e.e, 0) + 0.0001))
           * ln((coalesce(a.na, 0) * 1.0 / grid.ta + 0.0001) / (coalesce(e.e, 0) + 0.0001))) AS psi
FROM grid LEFT JOIN a ON grid.batch_month = a.batch_month AND grid.feature = a.feature AND grid.bin = a.bin
LEFT JOIN e ON grid.feature = e.feature AND grid.bin = e.bin
GROUP BY 1, 2
"""


FEATURE_DRIFT_PSI_SQL = _psi_sql()
