"""Jobs whose result no reference SQL states."""

import pytest
from pyspark.sql import functions as F

from trailcast.plans import monthly, profiling, training
from trailcast.plans.context import context


def test_strict_encoding_fails_on_unseen_labels(spark, sf001):
    with pytest.raises(ValueError, match="outside the vocabulary"):
        training.encode_categories(spark, sf001, strict=True)


def test_sample_does_not_depend_on_how_files_are_split(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/training_flights.parquet").count()
    first = profiling.sample_training_by_month(spark, sf01).collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        again = profiling.sample_training_by_month(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert 0.09 * rows < len(first) < 0.11 * rows


def test_each_scored_month_keeps_its_audit(spark, sf001):
    months = {r.batch_month for r in monthly.score_all_months(spark, sf001, force=True).select("batch_month").distinct().collect()}
    monthly.score_month(spark, sf001)
    audits = monthly.audit_table(context(spark, sf001)).read()
    scored = audits.where("stage = 'scored'").groupBy("batch_month").agg(F.count("*").alias("n")).collect()
    assert {r.batch_month: r.n for r in scored} == {m: 1 for m in months}
