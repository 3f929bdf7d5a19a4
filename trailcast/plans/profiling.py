"""Profiling jobs over the labelled training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions import sql
from trailcast.functions.hashing import unit_hash
from trailcast.functions.text import is_complete_number
from trailcast.operators import features as ft
from trailcast.operators import profile as pr
from trailcast.operators import vocabulary as vc
from trailcast.operators.quantiles import percentile
from trailcast.plans.context import context
from trailcast.plans.training import clean_rows, feature_table, raw_training, vocabulary_table
from trailcast.sources import schemas
from trailcast.sources.sinks import write_table

ENCODED_COLUMNS = [*ft.FEATURES, ft.LABEL]
PREVIEW_ORDER = ["flight_number", "flight_date", "takeoff_time", "registration"]
PREVIEW_COLUMNS = ["flight_number", "registration", "flight_date", "takeoff_time", "aircraft", "contrails_kgco2e"]


def _label_values(spark, tables_dir) -> DataFrame:
    return pr.values_of(feature_table(context(spark, tables_dir)), ft.LABEL)


def encoded_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = context(spark, tables_dir)
    return vc.encode_categories(feature_table(ctx), vocabulary_table(ctx))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw training column's position, type and non-null count, with the row count."""
    return pr.column_profile(raw_training(context(spark, tables_dir)))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max per numeric column, raw and clean."""
    ctx = context(spark, tables_dir)
    return (pr.describe_numeric(raw_training(ctx), "raw")
            .unionByName(pr.describe_numeric(clean_rows(ctx), "clean")))


def target_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 equal-width bins of the contrail impact label."""
    return pr.histogram(_label_values(spark, tables_dir), spark, 100)


def target_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of the label on 200 points from min to max."""
    return pr.density(_label_values(spark, tables_dir), 200)


def target_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of the label."""
    return pr.box_summary(_label_values(spark, tables_dir))


def target_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training feature rows whose label lies beyond the box-plot fences."""
    return pr.outliers(feature_table(context(spark, tables_dir)), ft.LABEL)


def target_violin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violin profile of the label: density reaching two bandwidths past each end, with quartiles."""
    return pr.violin(_label_values(spark, tables_dir), 100)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the encoded features and the label."""
    return pr.correlation_matrix(encoded_training(spark, tables_dir), ENCODED_COLUMNS)


def feature_target_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 x 50 bin counts of each encoded feature against the label."""
    return pr.feature_target_grid(encoded_training(spark, tables_dir), ft.FEATURES, ft.LABEL, 50)


def impact_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and total label per month and per take-off hour."""
    return pr.impact_by_time(feature_table(context(spark, tables_dir)), ft.LABEL)


def impact_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of net impact carried by the top 1%, 3% and 10% of clean flights."""
    return pr.impact_concentration(pr.values_of(clean_rows(context(spark, tables_dir)), "contrails_kgco2e"))


def approx_impact_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impact concentration with sketch thresholds, for very large label tables."""
    return pr.impact_concentration(pr.values_of(clean_rows(context(spark, tables_dir)), "contrails_kgco2e"),
                                   approximate=True)


def approx_label_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch percentiles of the label and of CO2 over the raw training table."""
    return pr.approx_quantiles(raw_training(context(spark, tables_dir)), ["contrails_kgco2e", "co2_kgco2e"],
                               [0.01, 0.25, 0.5, 0.75, 0.97, 0.99])


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five training rows in a stable order."""
    return pr.preview(raw_training(context(spark, tables_dir)), PREVIEW_ORDER, 5).select(*PREVIEW_COLUMNS)


def season_hour_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean label per (month, take-off hour) and the share above the label's 97th percentile."""
    rows = feature_table(context(spark, tables_dir)).where(
        F.col("month").isNotNull() & F.col("takeoff_hour").isNotNull() & is_complete_number(F.col(ft.LABEL)))
    t = percentile(rows.select(F.col(ft.LABEL).alias("v")), 0.97)
    return (rows.groupBy("month", "takeoff_hour")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(ft.LABEL).alias("mean_impact"),
                 F.avg((F.col(ft.LABEL) >= t).cast("double")).alias("share_large")))


def label_impact_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed impact per route and aircraft type with each group's share of the net total."""
    rows = raw_training(context(spark, tables_dir)).where(is_complete_number(F.col("contrails_kgco2e")))
    total = rows.agg(F.sum("contrails_kgco2e")).scalar()
    return (rows.groupBy("origin_airport", "destination_airport", "aircraft")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("contrails_kgco2e").alias("total"),
                 F.avg("contrails_kgco2e").alias("mean"))
            .withColumn("share", F.try_divide(F.col("total"), total)))


def sample_training_by_month(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                             seed: int = 42) -> DataFrame:
    """A month-stratified 10% sample of training rows for quick profiling.

    The stratum is the month of a valid flight date (invalid dates form one
    stratum); every row is kept independently with the same probability, so
    each stratum keeps about ``fraction`` of its rows.  A row's place in its
    file decides, so the same files give the same sample on any cluster.
    """
    rows = context(spark, tables_dir).tables.raw("training_flights")
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return (rows.where(unit_hash(place, seed) < fraction)
            .select("flight_number", "flight_date", "takeoff_time", "aircraft", "contrails_kgco2e"))


def training_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profiling job: every profile table written under the work folder.

    Returns one row per written table with its row count.
    """
    ctx = context(spark, tables_dir)
    parts = {
        "column_profile": column_profile, "describe_numeric": describe_numeric,
        "target_histogram": target_histogram, "target_density": target_density,
        "target_box_summary": target_box_summary, "target_violin": target_violin,
        "target_outliers": target_outliers, "correlation_matrix": correlation_matrix,
        "feature_target_grid": feature_target_grid, "impact_by_time": impact_by_time,
        "impact_concentration": impact_concentration,
    }
    counts = []
    for name, job in parts.items():
        path = ctx.work("profile", name)
        write_table(job(spark, tables_dir), path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("part"), F.lit(path).alias("path"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---- reference SQL -------------------------------------------------------

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    "SELECT '{n}' AS column_name, {i} AS position, '{t}' AS data_type, "
    "CAST(count({v}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS rows FROM training_flights".format(
        n=f.name, i=i + 1, t=f.dataType.simpleString(),
        v=sql.nan_null(f.name) if f.dataType.simpleString() == "double" else f.name)
    for i, f in enumerate(schemas.TRAINING_FLIGHTS.fields))


def _describe_sql(stage: str, relation: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f"(CASE WHEN {sql.complete_number(c)} THEN {c} END)"
        parts.append(
            f"SELECT '{stage}' AS stage, '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS count, "
            f"avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, "
            f"max({v}) AS max FROM ({relation})")
    return " UNION ALL ".join(parts)


_RAW_NUMERIC = [f.name for f in schemas.TRAINING_FLIGHTS.fields if f.dataType.simpleString() == "double"]
_CLEAN_NUMERIC = [c for c in _RAW_NUMERIC if c != "cargo_capacity_t"]

DESCRIBE_NUMERIC_SQL = (_describe_sql("raw", "SELECT * FROM training_flights", _RAW_NUMERIC) + " UNION ALL "
                        + _describe_sql("clean", ft.CLEAN_TRAINING_SQL, _CLEAN_NUMERIC))

_LABEL_VALUES_SQL = f"SELECT contrail_kg AS v FROM ({ft.TRAINING_FEATURES_SQL}) WHERE {sql.complete_number('contrail_kg')}"

TARGET_HISTOGRAM_SQL = f"""
WITH v AS ({_LABEL_VALUES_SQL}), s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((v - s.lo) / ((s.hi - s.lo) / 100.0)) AS INTEGER) + 1, 100) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 101), s WHERE s.hi > s.lo OR (s.hi = s.lo AND range = 1))
SELECT g.bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 100.0) AS lo,
       CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + g.bin * ((s.hi - s.lo) / 100.0) END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin
"""


def _density_sql(points: int, start: str, stop: str) -> str:
    return f"""
WITH v AS ({_LABEL_VALUES_SQL}),
s AS (SELECT min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(v), -0.2) AS h FROM v),
g AS (SELECT CAST(range AS INTEGER) AS k, ({start}) + (range - 1) * ((({stop}) - ({start})) / {points - 1}.0) AS x
      FROM range(1, {points + 1}), s)
SELECT g.k, g.x, avg(exp(-(((g.x - v.v) / s.h) * ((g.x - v.v) / s.h)) / 2) / (s.h * sqrt(2 * pi()))) AS density
FROM g, v, s WHERE s.h > 0 GROUP BY g.k, g.x
"""


TARGET_DENSITY_SQL = _density_sql(200, "s.lo", "s.hi")

_QUARTILES_SQL = f"""SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
quantile_cont(v, 0.75) AS q3 FROM ({_LABEL_VALUES_SQL})"""

TARGET_VIOLIN_SQL = f"""
WITH d AS ({_density_sql(100, 's.lo - 2 * s.h', 's.hi + 2 * s.h')}), q AS ({_QUARTILES_SQL})
SELECT d.k, d.x, d.density, q.q1, q.median, q.q3 FROM d, q
"""

TARGET_BOX_SUMMARY_SQL = f"""
WITH v AS ({_LABEL_VALUES_SQL}), q AS ({_QUARTILES_SQL}),
f AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT CAST(count(*) AS BIGINT) AS n, any_value(f.q1) AS q1, any_value(f.median) AS median, any_value(f.q3) AS q3,
       min(CASE WHEN v >= f.lf THEN v END) AS lower_whisker, max(CASE WHEN v <= f.hf THEN v END) AS upper_whisker,
       CAST(count(CASE WHEN v < f.lf THEN 1 END) AS BIGINT) AS n_low,
       CAST(count(CASE WHEN v > f.hf THEN 1 END) AS BIGINT) AS n_high
FROM v, f
"""

TARGET_OUTLIERS_SQL = f"""
WITH q AS ({_QUARTILES_SQL}), f AS (SELECT q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT t.*, CASE WHEN contrail_kg < f.lf THEN 'low' ELSE 'high' END AS side
FROM ({ft.TRAINING_FEATURES_SQL}) t, f
WHERE {sql.complete_number('contrail_kg')} AND (contrail_kg < f.lf OR contrail_kg > f.hf)
"""

IMPACT_BY_TIME_SQL = f"""
WITH t AS (SELECT * FROM ({ft.TRAINING_FEATURES_SQL}) WHERE {sql.complete_number('contrail_kg')})
SELECT 'month' AS grouping, month AS value, CAST(count(*) AS BIGINT) AS n, avg(contrail_kg) AS mean_impact,
       sum(contrail_kg) AS total_impact FROM t WHERE month IS NOT NULL GROUP BY month
UNION ALL
SELECT 'takeoff_hour', takeoff_hour, CAST(count(*) AS BIGINT), avg(contrail_kg), sum(contrail_kg)
FROM t WHERE takeoff_hour IS NOT NULL GROUP BY takeoff_hour
"""

IMPACT_CONCENTRATION_SQL = f"""
WITH v AS (SELECT contrails_kgco2e AS v FROM ({ft.CLEAN_TRAINING_SQL}) WHERE {sql.complete_number('contrails_kgco2e')}),
q AS (SELECT quantile_cont(v, [0.99, 0.97, 0.9]) AS t FROM v),
t AS (SELECT 0.01 AS top_share, (SELECT t[1] FROM q) AS threshold
      UNION ALL SELECT 0.03, (SELECT t[2] FROM q) UNION ALL SELECT 0.1, (SELECT t[3] FROM q))
SELECT CAST(t.top_share AS DOUBLE) AS top_share, t.threshold,
       CAST((SELECT count(*) FROM v WHERE v >= t.threshold) AS BIGINT) AS n_top,
       (SELECT sum(v) FROM v WHERE v >= t.threshold) / nullif((SELECT sum(v) FROM v), 0) AS impact_share
FROM t WHERE t.threshold IS NOT NULL
"""

PREVIEW_ROWS_SQL = """
SELECT flight_number, registration, flight_date, takeoff_time, aircraft, contrails_kgco2e
FROM training_flights
ORDER BY flight_number COLLATE "C" NULLS LAST, flight_date COLLATE "C" NULLS LAST,
         takeoff_time COLLATE "C" NULLS LAST, registration COLLATE "C" NULLS LAST,
         aircraft COLLATE "C" NULLS LAST, engine COLLATE "C" NULLS LAST, origin_airport COLLATE "C" NULLS LAST,
         destination_airport COLLATE "C" NULLS LAST, seats NULLS LAST, distance_od_km NULLS LAST,
         distance_flown_km NULLS LAST, co2_kgco2e NULLS LAST, role COLLATE "C" NULLS LAST,
         cargo_capacity_t NULLS LAST, contrails_kgco2e NULLS LAST
LIMIT 5
"""

SEASON_HOUR_IMPACT_SQL = f"""
WITH t AS (SELECT * FROM ({ft.TRAINING_FEATURES_SQL})
           WHERE month IS NOT NULL AND takeoff_hour IS NOT NULL AND {sql.complete_number('contrail_kg')}),
q AS (SELECT quantile_cont(contrail_kg, 0.97) AS p FROM t)
SELECT month, takeoff_hour, CAST(count(*) AS BIGINT) AS n, avg(contrail_kg) AS mean_impact,
       avg(CASE WHEN contrail_kg >= q.p THEN 1.0 ELSE 0.0 END) AS share_large
FROM t, q GROUP BY month, takeoff_hour
"""

LABEL_IMPACT_BY_ROUTE_SQL = f"""
WITH t AS (SELECT * FROM training_flights WHERE {sql.complete_number('contrails_kgco2e')})
SELECT origin_airport, destination_airport, aircraft, CAST(count(*) AS BIGINT) AS n,
       sum(contrails_kgco2e) AS total, avg(contrails_kgco2e) AS mean,
       sum(contrails_kgco2e) / nullif((SELECT sum(contrails_kgco2e) FROM t), 0) AS share
FROM t GROUP BY origin_airport, destination_airport, aircraft
"""


def _encoded_sql() -> str:
    vocab = vc.fit_vocabulary_sql(ft.TRAINING_FEATURES_SQL)
    joins = " ".join(
        f"JOIN (SELECT label, code FROM v WHERE column_name = '{c}') v_{c} ON t.{c} = v_{c}.label"
        for c in ft.CATEGORY_COLUMNS)
    cols = ", ".join(f"v_{c}.code AS {c}" if c in ft.CATEGORY_COLUMNS else f"t.{c}" for c in ENCODED_COLUMNS)
    return f"WITH v AS ({vocab}) SELECT {cols} FROM ({ft.TRAINING_FEATURES_SQL}) t {joins}"


ENCODED_TRAINING_SQL = _encoded_sql()

CORRELATION_MATRIX_SQL = "WITH e AS ({e}) ".format(e=ENCODED_TRAINING_SQL) + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 "
    f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r, "
    f"CAST(regr_count({a}, {b}) AS BIGINT) AS n FROM e"
    for a in ENCODED_COLUMNS for b in ENCODED_COLUMNS)

FEATURE_TARGET_GRID_SQL = "WITH e AS ({e}), p AS ({p}), r AS ({r}) {q}".format(
    e=ENCODED_TRAINING_SQL,
    p=" UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS x, contrail_kg AS y FROM e "
        f"WHERE {f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE)) AND contrail_kg IS NOT NULL AND NOT isnan(contrail_kg)"
        for f in ft.FEATURES),
    r="SELECT feature, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p GROUP BY feature",
    q="""SELECT p.feature,
       CASE WHEN x1 = x0 THEN 1 ELSE least(CAST(floor((x - x0) / ((x1 - x0) / 50.0)) AS INTEGER) + 1, 50) END AS x_bin,
       CASE WHEN y1 = y0 THEN 1 ELSE least(CAST(floor((y - y0) / ((y1 - y0) / 50.0)) AS INTEGER) + 1, 50) END AS y_bin,
       CAST(count(*) AS BIGINT) AS n
FROM p JOIN r ON p.feature = r.feature GROUP BY ALL""")
