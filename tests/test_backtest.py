"""The test on later years, and alerts."""

from trailcast.operators import features as ft
from trailcast.operators.model import BoostedTreeSettings
from trailcast.plans import monthly, training
from trailcast.plans.context import context


def test_alerts_are_the_values_beyond_their_limits(spark, sf001):
    found = {(r.batch_month, r.measure): (r.psi, r.share_above, r.threshold) for r in monthly.model_drift_alerts(spark, sf001, 0.5, 0.01).collect()}
    wanted = {(r.batch_month, r.feature): (r.psi, None, 0.5) for r in monthly.feature_drift_psi(spark, sf001).collect()
              if r.feature != "month" and r.psi > 0.5}
    scored = training.score_features(spark, sf001).toPandas()
    labels = training.feature_table(context(spark, sf001)).select(ft.LABEL).dropna().toPandas()[ft.LABEL]
    above = (scored[ft.PREDICTION] > labels.quantile(0.97)).groupby(scored["batch_month"]).mean()
    wanted |= {(m, "prediction"): (None, s, 0.01) for m, s in above.items() if s > 0.01}
    assert found == wanted and found
