"""Exact percentiles against a sorted list, with ties, tiny groups and more values than a sketch holds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailcast.operators.quantiles import percentile, percentiles

WANTED = [0.99, 0.0, 0.25, 0.5, 0.97, 1.0]


def _groups():
    rng = np.random.default_rng(3)
    return {
        "one": [4.0], "two": [1.0, 2.0], "ties": [1.0] * 50 + [2.0] * 3 + [7.0], "ten": [float(i * i) for i in range(10)],
        "many": rng.lognormal(0, 2, 60_000).tolist(), "rounded": rng.normal(0, 3, 40_000).round().tolist(),
    }


def test_percentiles_equal_brute_force(spark):
    groups = _groups()
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("two", None), ("two", float("nan")), ("none", None), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.q for r in percentiles(df, WANTED, by="g").collect()}
    assert got.keys() == {*groups, None} and got[None] == [5.0] * len(WANTED)
    for g, values in groups.items():
        assert got[g] == pytest.approx(np.quantile(values, WANTED).tolist(), rel=1e-12), g
    whole = percentiles(df.where("g = 'many'"), WANTED).first().q
    assert whole == pytest.approx(got["many"], rel=1e-12)


def test_percentile_as_a_threshold_and_without_values(spark):
    df = spark.range(101).select(F.col("id").cast("double").alias("v"))
    assert df.where(F.col("v") >= percentile(df, 0.9)).count() == 11
    assert percentiles(df.limit(0), [0.5, 0.9]).first().q == [None, None]
