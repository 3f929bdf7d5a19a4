"""Reports without reference SQL against plain counts."""

from collections import defaultdict

import pandas as pd
import pytest

from trailcast.operators import metrics
from trailcast.plans import flights, monthly

MISSING = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "None"]


def table(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").toPandas()


def test_restated_flights_side_by_side(spark, sf001):
    rows = table(spark, sf001, "flight_records")
    values = defaultdict(list)
    for r in rows[rows.flight_id.notna()].itertuples():
        values[r.flight_id, r.source_file].append(tuple(None if pd.isna(v) else v for v in (r.co2_emission, r.takeoff_time, r.distance_flown_km)))
    wanted = {}
    for (flight, file), new in values.items():
        old = values.get((flight, file.replace("_r1.csv", ".csv"))) if file.endswith("_r1.csv") else None
        if old and len(set(old)) == len(set(new)) == 1:
            wanted[flight, file.replace("_r1.csv", ".csv")] = (old[0][:2], new[0][:2], old[0] != new[0])
    found = {(r.flight_id, r.original_file): ((r.old_co2, r.old_time), (r.new_co2, r.new_time), r.changed)
             for r in flights.restatement_changes(spark, sf001).toPandas().astype(object).where(lambda d: d.notna(), None).itertuples()}
    assert wanted and {k: found[k] for k in wanted} == wanted


def test_keys_that_match_several_rows(spark, sf001):
    found = {(r.kind, r.batch_month, r.key): (r.n_rows, r["values"]) for r in flights.dimension_key_conflicts(spark, sf001).collect()}
    airports = table(spark, sf001, "airport_registry")
    valid = airports[airports.iata_code.notna() & airports.icao_code.notna() & ~airports.iata_code.isin(MISSING) & ~airports.icao_code.isin(MISSING)]
    wanted = {("airport", None, code): (len(g), "|".join(sorted(set(g.icao_code)))) for code, g in valid.groupby("iata_code") if len(g) > 1}
    aircraft = table(spark, sf001, "aircraft_catalog")
    aircraft["month"] = aircraft.source_file.str.extract(r"(\d{4}_\d{2})")
    distinct = aircraft.drop(columns="source_file").drop_duplicates()
    wanted |= {("aircraft", month, kind): (len(g), "|".join(sorted(set(g.engine_model.dropna()))))
               for (month, kind), g in distinct.groupby(["month", "aircraft_df_type"]) if len(g) > 1}
    assert found == wanted and len({k[0] for k in found}) == 2


def test_routes_share_the_months_total(spark, sf001):
    scored = monthly.score_all_months(spark, sf001).toPandas()
    total = scored.groupby("batch_month").predicted_contrail_kg.sum()
    sums = scored.groupby(["batch_month", "origin_icao", "destination_icao"]).predicted_contrail_kg.agg(["size", "sum"])
    found = monthly.predicted_impact_by_route(spark, sf001).collect()
    assert len(found) == len(sums)
    for r in found:
        n, value = sums.loc[r.batch_month, r.origin_icao, r.destination_icao]
        assert (r.n, r.total_pred, r.share) == pytest.approx((n, value, value / total[r.batch_month]))


def test_models_compared_by_truth_and_in_the_tail(spark):
    """Made-up truths 0 to 100 and a model that says half of them."""
    scored = spark.createDataFrame([("m", float(v), v / 2 + 10) for v in range(101)], "model string, label double, prediction double")
    bins = {r.bin: r for r in metrics.compare_predictions(scored, bins=10).collect()}
    assert (bins[1].n, bins[10].n, bins[1].lo, bins[10].hi) == (10, 11, 0.0, 100.0)
    assert (bins[2].mean_truth, bins[2].mean_pred, bins[2].n_over, bins[3].n_over) == (14.5, 17.25, 10, 0)
    tail = metrics.tail_report(scored, quantile=0.9).first()
    assert (tail.threshold, tail.n_tail, tail.bias, tail.under_rate, tail.recall, tail.overall_bias) == (90.0, 11, -37.5, 1.0, 0.0, -15.0)
