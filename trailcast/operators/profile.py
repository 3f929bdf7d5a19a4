"""Profiling of the labelled table: summaries, distributions, correlations.

Each statistic is one or two Spark aggregates.  Whole-table values (min,
max, bandwidth, quartiles) are computed once and used as scalar subqueries,
so rows are never gathered in one place: grids are generated per row and
summed with map-side partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcast.functions.text import is_complete_number
from trailcast.operators.quantiles import percentiles

QUARTILES = [0.25, 0.5, 0.75]
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _present(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    return is_complete_number(F.col(c)) if isinstance(dt, (T.FloatType, T.DoubleType)) else F.col(c).isNotNull()


def _rows(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs)).alias("r")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark type, non-null count, total rows.

    NaN counts as null; empty text counts as present.  One pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.sum(_present(df, c).cast("long")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.coalesce(F.col(f"_nn{i}"), F.lit(0)).cast("long").alias("non_null"),
                        F.col("_rows").alias("rows"))
               for i, f in enumerate(df.schema.fields)]
    return wide.select(_rows(structs)).select("r.*")


def describe_numeric(df: DataFrame, stage: str, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Over non-null, non-NaN values; everything is null for an empty column
    and std is null below two values.  All columns but the quartiles are
    summarised in one aggregate over the table.
    """
    cols = columns or numeric_columns(df)
    aggs, entries = [], []
    for i, c in enumerate(cols):
        v = F.when(_present(df, c), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        entries.append(F.struct(F.lit(c).alias("column_name"), v.alias("v")))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(cols)]
    q = percentiles(df.select(_rows(entries)).select("r.*"), QUARTILES, by="column_name")
    return (wide.select(_rows(structs)).select("r.*").join(q, "column_name", "left")
            .select("stage", "column_name", "count", "mean", "std", "min", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max"))


def values_of(df: DataFrame, c: str) -> DataFrame:
    """The non-null, non-NaN values of one column as ``v``."""
    return df.select(F.col(c).cast("double").alias("v")).where(is_complete_number(F.col("v")))


def histogram(values: DataFrame, spark: SparkSession, bins: int = 100) -> DataFrame:
    """``bins`` equal-width bins from min to max of ``v``; all bins returned.

    The maximum falls in the last bin; a constant column gives one bin with
    lo = hi; no values give no rows.
    """
    lo = values.agg(F.min("v")).scalar()
    hi = values.agg(F.max("v")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .where((hi > lo) | ((hi == lo) & (F.col("bin") == 1))))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("lo"),
                    F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def bandwidth(values: DataFrame) -> Column:
    """Scott's rule: sample std times n^(-1/5), as a scalar subquery."""
    return values.agg(F.stddev_samp("v") * F.pow(F.count("v").cast("double"), F.lit(-0.2))).scalar()


#: Bandwidths beyond which a Gaussian kernel is zero in double precision.
KERNEL_REACH = 39.0


def kernel_density(values: DataFrame, start: Column, stop: Column, points: int, h: Column) -> DataFrame:
    """Gaussian kernel density of ``v`` at ``points`` equally spaced x values.

    Every value emits its kernel at those grid points only that it reaches:
    the more values, the narrower the kernel and the fewer the points.  The
    sums are aggregated per point with a partial aggregate, so the shuffle
    carries ``points`` rows per task at most.
    """
    step = (stop - start) / F.lit(float(points - 1))
    first = F.greatest(F.ceil((F.col("v") - h * KERNEL_REACH - start) / step).cast("int") + 1, F.lit(1))
    last = F.least(F.floor((F.col("v") + h * KERNEL_REACH - start) / step).cast("int") + 1, F.lit(points))
    x = start + (F.col("k") - 1) * step
    z = (x - F.col("v")) / h
    sums = (values.where(h > 0).select("v", F.explode(F.when(first <= last, F.sequence(first, last))).alias("k"))
            .groupBy("k").agg(F.sum(F.exp(-(z * z) / 2)).alias("total")))
    norm = h * F.lit(math.sqrt(2 * math.pi)) * values.agg(F.count("v")).scalar()
    grid = values.sparkSession.range(1, points + 1).select(F.col("id").cast("int").alias("k")).where(h > 0)
    return grid.join(F.broadcast(sums), "k", "left").select("k", x.alias("x"), (F.coalesce("total", F.lit(0.0)) / norm).alias("density"))


def density(values: DataFrame, points: int = 200) -> DataFrame:
    """Kernel density on ``points`` from min to max; no rows when n < 2 or std = 0."""
    lo = values.agg(F.min("v")).scalar()
    hi = values.agg(F.max("v")).scalar()
    return kernel_density(values, lo, hi, points, bandwidth(values))


def quartiles(values: DataFrame) -> DataFrame:
    """One row: q1, median and q3 of ``v`` by linear interpolation."""
    return percentiles(values, QUARTILES).select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def box_summary(values: DataFrame) -> DataFrame:
    """Box-plot numbers: quartiles, whiskers within 1.5 IQR, counts beyond."""
    q = quartiles(values)
    q1, q3 = q.select("q1").scalar(), q.select("q3").scalar()
    low_fence = q1 - (q3 - q1) * 1.5
    high_fence = q3 + (q3 - q1) * 1.5
    v = F.col("v")
    return values.agg(
        F.count(F.lit(1)).alias("n"), q1.alias("q1"), q.select("median").scalar().alias("median"),
        q3.alias("q3"),
        F.min(F.when(v >= low_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= high_fence, v)).alias("upper_whisker"),
        F.sum((v < low_fence).cast("long")).alias("n_low"),
        F.sum((v > high_fence).cast("long")).alias("n_high"))


def outliers(rows: DataFrame, label: str) -> DataFrame:
    """Rows whose ``label`` lies strictly beyond the box-plot fences, with the side."""
    q = quartiles(values_of(rows, label))
    q1, q3 = q.select("q1").scalar(), q.select("q3").scalar()
    low_fence = q1 - (q3 - q1) * 1.5
    high_fence = q3 + (q3 - q1) * 1.5
    side = F.when(F.col(label) < low_fence, "low").when(F.col(label) > high_fence, "high")
    return rows.where(is_complete_number(F.col(label))).withColumn("side", side).where(F.col("side").isNotNull())


def violin(values: DataFrame, points: int = 100) -> DataFrame:
    """Density on ``points`` from min - 2h to max + 2h, with the quartiles."""
    h = bandwidth(values)
    lo = values.agg(F.min("v")).scalar() - h * 2
    hi = values.agg(F.max("v")).scalar() + h * 2
    q = quartiles(values)
    return kernel_density(values, lo, hi, points, h).select(
        "k", "x", "density", q.select("q1").scalar().alias("q1"),
        q.select("median").scalar().alias("median"), q.select("q3").scalar().alias("q3"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair of ``columns``.

    Each row emits one (pair, a, b) entry per unordered pair and a small
    aggregate per pair computes the co-moments over rows where both values
    are present; the result is mirrored.  r is null below two rows or when
    either side is constant.  Keeping four aggregates per group (instead of
    four per pair in one wide row) keeps the plan inside whole-stage codegen.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    entries = F.explode(F.array(*[
        F.struct(F.lit(columns[i]).alias("a"), F.lit(columns[j]).alias("b"),
                 F.col(columns[i]).cast("double").alias("x"), F.col(columns[j]).cast("double").alias("y"))
        for i, j in pairs])).alias("p")
    stats = (df.select(entries).select("p.*")
             .groupBy("a", "b")
             .agg(F.regr_count("x", "y").cast("long").alias("n"),
                  F.try_divide(F.regr_sxy("x", "y"), F.sqrt(F.regr_sxx("x", "y") * F.regr_syy("x", "y"))).alias("r")))
    r = F.when(F.col("n") >= 2, F.col("r"))
    mirrored = stats.select(F.explode(F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b"), r.alias("r"), F.col("n").alias("n")),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"), r.alias("r"), F.col("n").alias("n")))).alias("m"))
    return mirrored.select("m.*").dropDuplicates(["a", "b"])


def feature_target_grid(df: DataFrame, features: list[str], label: str, bins: int = 50) -> DataFrame:
    """2-D counts of each feature against ``label`` in ``bins`` x ``bins`` equal-width bins.

    Rows are unpivoted to (feature, x, y), per-feature ranges come from a
    small aggregate joined back by broadcast (one row per feature).
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"),
                 F.col(label).cast("double").alias("y")) for f in features])).alias("p")).select("p.*")
    stacked = stacked.where(is_complete_number(F.col("x")) & is_complete_number(F.col("y")))
    ranges = stacked.groupBy("feature").agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                            F.min("y").alias("y0"), F.max("y").alias("y1"))

    def bin_of(v, lo, hi):
        w = (F.col(hi) - F.col(lo)) / F.lit(float(bins))
        return F.when(F.col(hi) == F.col(lo), F.lit(1)).otherwise(
            F.least(F.floor((F.col(v) - F.col(lo)) / w).cast("int") + 1, F.lit(bins)))
    return (stacked.join(F.broadcast(ranges), "feature")
            .groupBy("feature", bin_of("x", "x0", "x1").alias("x_bin"), bin_of("y", "y0", "y1").alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def impact_by_time(df: DataFrame, label: str) -> DataFrame:
    """Count, mean and sum of ``label`` per month and per take-off hour (one shuffle)."""
    keyed = df.where(is_complete_number(F.col(label))).select(
        F.explode(F.array(F.struct(F.lit("month").alias("grouping"), F.col("month").alias("value")),
                          F.struct(F.lit("takeoff_hour").alias("grouping"), F.col("takeoff_hour").alias("value"))
                          )).alias("g"), label)
    return (keyed.select("g.*", label).where(F.col("value").isNotNull())
            .groupBy("grouping", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean_impact"),
                 F.sum(label).alias("total_impact")))


def impact_concentration(values: DataFrame, shares: tuple[float, ...] = (0.01, 0.03, 0.1),
                         approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Share of the net total carried by values at or above the (1 - s) quantile.

    Exact thresholds use linear interpolation; approximate ones use a
    quantile sketch whose rank error is at most n / ``accuracy``.
    """
    qs = [1.0 - s for s in shares]
    t = (values.agg(F.percentile_approx("v", qs, accuracy)) if approximate else percentiles(values, qs)).scalar()
    v = F.col("v")
    aggs = [F.sum(v).alias("total")]
    for i in range(len(shares)):
        aggs += [F.sum((v >= t[i]).cast("long")).alias(f"n{i}"), F.sum(F.when(v >= t[i], v)).alias(f"s{i}")]
    wide = values.agg(*aggs)
    structs = [F.struct(F.lit(s).alias("top_share"), t[i].alias("threshold"),
                        F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("n_top"),
                        F.try_divide(F.col(f"s{i}"), F.col("total")).alias("impact_share"))
               for i, s in enumerate(shares)]
    return wide.select(_rows(structs)).select("r.*").where(F.col("threshold").isNotNull())


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` ascending, nulls last, ties by the other columns."""
    rest = [c for c in df.columns if c not in order]
    return df.orderBy(*[F.asc_nulls_last(c) for c in [*order, *rest]]).limit(n)


def approx_quantiles(df: DataFrame, columns: list[str], ps: list[float], accuracy: int = 10000) -> DataFrame:
    """Sketch-based quantiles: rank error at most n / ``accuracy`` per column."""
    aggs = [F.percentile_approx(F.when(_present(df, c), F.col(c).cast("double")), ps, accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("p"), F.col(f"q{i}")[j].alias("value"))
               for i, c in enumerate(columns) for j, p in enumerate(ps)]
    return wide.select(_rows(structs)).select("r.*").where(F.col("value").isNotNull())
