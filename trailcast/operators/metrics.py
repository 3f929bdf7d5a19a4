"""Regression error summaries computed as Spark aggregates.

All metrics take label and prediction columns, so they evaluate any model
(or fixed-formula predictions) the same way.  Division uses ``try_divide``
so a constant label gives a null R-squared or correlation instead of an
error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.operators.quantiles import percentile, percentiles


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation aggregate; null when either side is constant."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def _metric_aggs(label: str, pred: str) -> list[Column]:
    y, p = F.col(label), F.col(pred)
    err = y - p
    sse = F.sum(err * err)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(sse, F.regr_syy(y, y))).alias("r2"),
        pearson(y, p).alias("pearson"),
    ]


def regression_metrics(scored: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: n, rmse and r2 of ``pred`` against ``label``."""
    return scored.agg(*_metric_aggs(label, pred)).select("n", "rmse", "r2")


def evaluation_report(scored: DataFrame, label: str = "label", pred: str = "prediction",
                      model: str = "model") -> DataFrame:
    """Per model: n, rmse, mse, mae, r2, pearson r and median absolute error.

    ``scored`` is long: one row per (model, row) with label and prediction.
    Errors are positive numbers; the median of an even count is the mean of
    the two middle values.
    """
    errors = scored.select(F.col(model).alias("model"), F.abs(F.col(label) - F.col(pred)).alias("v"))
    medians = percentiles(errors, [0.5], by="model").select("model", F.col("q")[0].alias("median_ae"))
    return (scored.groupBy(F.col(model).alias("model")).agg(*_metric_aggs(label, pred)).join(medians, "model", "left")
            .select("model", "n", "rmse", "mse", "mae", "r2", "pearson", "median_ae"))


def compare_predictions(scored: DataFrame, label: str = "label", pred: str = "prediction",
                        model: str = "model", bins: int = 50) -> DataFrame:
    """Predictions against truth in ``bins`` equal-width bins of the truth.

    The maximum falls in the last bin; a constant truth gives one bin.  The
    bin edges come from one global min/max aggregate used as scalar
    subqueries, so no row leaves its partition except through the final
    small aggregation.
    """
    lo = scored.agg(F.min(label)).scalar()
    hi = scored.agg(F.max(label)).scalar()
    width = (hi - lo) / F.lit(bins)
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col(label) - lo) / width).cast("int") + 1, F.lit(bins)))
    y, p = F.col(label), F.col(pred)
    return (scored.withColumn("bin", b)
            .groupBy(F.col(model).alias("model"), "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_truth"), F.avg(p).alias("mean_pred"),
                 F.min(p).alias("min_pred"), F.max(p).alias("max_pred"),
                 F.sum((p > y).cast("long")).alias("n_over"))
            .select("model", "bin",
                    (lo + (F.col("bin") - 1) * width).alias("lo"),
                    F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width).alias("hi"),
                    "n", "mean_truth", "mean_pred", "min_pred", "max_pred", "n_over"))


def tail_report(scored: DataFrame, label: str = "label", pred: str = "prediction", model: str = "model",
                quantile: float = 0.97, truth: DataFrame | None = None) -> DataFrame:
    """How each model treats flights above the ``quantile`` of truth.

    The threshold is the linear-interpolation percentile of the label over
    ``truth`` (default: the distinct test rows of the first model).
    """
    base = truth if truth is not None else scored
    t = percentile(base.select(F.col(label).alias("v")), quantile)
    y, p = F.col(label), F.col(pred)
    tail = y >= t
    return (scored.groupBy(F.col(model).alias("model"))
            .agg(F.sum(tail.cast("long")).alias("n_tail"),
                 F.avg(F.when(tail, p - y)).alias("bias"),
                 F.try_divide(F.sum((tail & (p < y)).cast("long")), F.sum(tail.cast("long"))).alias("under_rate"),
                 F.try_divide(F.sum((tail & (p >= t)).cast("long")), F.sum(tail.cast("long"))).alias("recall"),
                 F.avg(p - y).alias("overall_bias"))
            .select("model", t.alias("threshold"), "n_tail", "bias", "under_rate", "recall", "overall_bias"))
