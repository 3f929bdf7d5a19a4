"""Model invariants: persistence, curve, metrics, scoring, quality against the mean."""

import math

from pyspark.sql import functions as F

from tests.helpers import data_dir
from trailcast.operators import features as ft
from trailcast.plans import monthly as pm
from trailcast.plans import training as pt
from trailcast.plans.context import context


def test_boosted_trees_invariants(spark):
    tables = data_dir("sf0.01")
    trees = pt.train_boosted_trees(spark, tables).collect()
    assert [t.tree for t in trees] == list(range(1, 51))
    assert all(t.num_leaves >= 1 for t in trees)

    ctx = context(spark, tables)
    test = pt.test_side(ctx)
    train = pt.train_side(ctx)
    mean = train.agg(F.avg(ft.LABEL)).first()[0]
    baseline = test.agg(F.sqrt(F.avg(F.pow(F.col(ft.LABEL) - mean, 2)))).first()[0]
    metrics = pt.holdout_metrics(spark, tables).first()
    assert metrics.rmse < baseline

    curve = {r["round"]: r.rmse for r in pt.validation_curve(spark, tables).collect()}
    assert len(curve) == 50 and math.isclose(curve[50], metrics.rmse, rel_tol=1e-9)

    rt = pt.model_roundtrip(spark, tables)
    assert rt.count() == metrics.n
    assert rt.where(~F.col("prediction_before").eqNullSafe(F.col("prediction_after"))).count() == 0

    imp = pt.feature_importance(spark, tables).collect()
    assert 1 <= len(imp) <= 11 and [r["rank"] for r in imp] == list(range(1, len(imp) + 1))

    job = pt.train_contrail_model(spark, tables).first()
    assert job.n_train + job.n_test == job.n_complete <= job.n_clean <= job.n_raw


def test_scoring_one_finite_prediction_per_known_row(spark):
    tables = data_dir("sf0.001")
    known = pt.known_category_features(spark, tables)
    scored = pt.score_features(spark, tables)
    assert scored.count() == known.count()
    assert scored.where(F.col(ft.PREDICTION).isNull() | F.isnan(ft.PREDICTION)).count() == 0
    assert scored.select(*ft.FEATURE_KEY).exceptAll(known).count() == 0
    dup = scored.groupBy(*ft.FEATURE_KEY).agg(F.countDistinct(ft.PREDICTION).alias("k")).where("k > 1")
    assert dup.count() == 0


def test_backfill_is_idempotent_and_covers_runnable_months(spark):
    tables = data_dir("sf0.001")
    first = pm.score_all_months(spark, tables)
    rows1 = sorted(first.collect())
    again = sorted(pm.score_all_months(spark, tables).collect())
    forced = sorted(pm.score_all_months(spark, tables, force=True).collect())
    assert rows1 == again == forced
    months = set(pm.runnable_months(context(spark, tables)))
    assert {r.batch_month for r in rows1} <= months
    one = pm.score_month(spark, tables, sorted(months)[-1])
    assert sorted(one.collect()) == sorted(r for r in rows1 if r.batch_month == sorted(months)[-1])


def test_stage_audit_reasons_add_up(spark):
    tables = data_dir("sf0.001")
    audit = {(r.batch_month, r.stage): r.n for r in pm.stage_audit(spark, tables).collect()}
    reasons = ["unresolved_origin", "unresolved_destination", "unmatched_aircraft", "bad_date", "bad_time",
               "missing_distance", "missing_co2", "complete"]
    for month in {m for m, _ in audit}:
        assert sum(audit.get((month, r), 0) for r in reasons) == audit[(month, "enriched")]
