"""Column rules and operators on small rows built by the tests, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from trailcast.functions.calendar import calendar_parts, parse_flight_date
from trailcast.functions.text import present_text
from trailcast.operators import airports as ap
from trailcast.operators import features as ft
from trailcast.operators import landing as ld
from trailcast.operators import metrics as mt
from trailcast.operators import model as md
from trailcast.operators import profile as pr
from trailcast.operators import vocabulary as vc
from trailcast.sources.tables import require_columns


def test_calendar_rules(spark):
    rows = [("2025-01-19", "06:40"), ("2025-02-30", "24:00"), ("31/12/2024", "x"), ("2024-02-29", "6:40"),
            ("2025-01-19 ", "06:40:15"), (None, "0640"), ("N/A", ""), ("2025-01-09", "15:40\n")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select("d", "t", *calendar_parts(F.col("d"), F.col("t"))).collect()
    by = {(r.d, r.t): (r.month, r.day, r.weekday, r.takeoff_hour) for r in got}
    assert by[("2025-01-19", "06:40")] == (1, 19, 6, 6)
    assert by[("2025-02-30", "24:00")] == (None, None, None, None)
    assert by[("31/12/2024", "x")] == (None, None, None, None)
    assert by[("2024-02-29", "6:40")] == (2, 29, 3, 6)
    assert by[("2025-01-19 ", "06:40:15")] == (None, None, None, 6)
    assert by[(None, "0640")] == (None, None, None, None)
    assert by[("N/A", "")] == (None, None, None, None)
    assert by[("2025-01-09", "15:40\n")] == (1, 9, 3, None)


def test_missing_text_keeps_nan_code(spark):
    df = spark.createDataFrame([("NAN",), ("NaN",), ("",), ("NA",), (None,), ("LHR",), ("nan",)], "c string")
    kept = {r.c for r in df.select(present_text(F.col("c")).alias("c")).where("c is not null").collect()}
    assert kept == {"NAN", "LHR"}


def test_required_columns_error_names_all(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="iata_code, icao_code"):
        ap.valid_airports(df)
    with pytest.raises(ValueError, match="x, y"):
        require_columns(df, ["a", "x", "y"], "t")


def test_airport_resolution_multiplies_and_keeps_unmatched(spark):
    airports = spark.createDataFrame(
        [(1, "LHR", "EGLL"), (2, "LHR", "EGLX"), (3, "NAN", "NFFN"), (4, "", "XXXX"), (5, "CDG", "NA")],
        "airport_id long, iata_code string, icao_code string")
    valid = ap.valid_airports(airports)
    assert sorted(r.airport_id for r in valid.collect()) == [1, 2, 3]
    flights = spark.createDataFrame([("f1", "LHR", "NAN"), ("f2", "lhr", None), ("f3", "CDG", "LHR")],
                                    "flight_id string, origin string, destination string")
    out = ap.resolve_airport_codes(flights, valid).collect()
    assert len([r for r in out if r.flight_id == "f1"]) == 2
    f2 = [r for r in out if r.flight_id == "f2"]
    assert len(f2) == 1 and f2[0].origin_icao is None and f2[0].destination_icao is None
    assert len([r for r in out if r.flight_id == "f3"]) == 2


def test_latest_delivery_wins_and_null_ids_stay(spark):
    flights = spark.createDataFrame([
        ("flight_2025_05_0000.csv", "A", 1.0), ("flight_2025_05_0000.csv", "A", 1.0),
        ("flight_2025_05_0000_r1.csv", "A", 2.0), ("flight_2025_05_0000.csv", "B", 3.0),
        ("flight_2025_05_0000.csv", None, float("nan")), ("flight_2025_05_0000.csv", None, 4.0)],
        "source_file string, flight_id string, co2_emission double")
    for c in ld.RAW_FLIGHT_COLUMNS:
        if c not in flights.columns:
            flights = flights.withColumn(c, F.lit(None).cast("string"))
    arrivals = spark.createDataFrame([
        ("flight_2025_05_0000.csv", "2025-06-02 00:00:00"), ("flight_2025_05_0000_r1.csv", "2025-07-01 00:00:00")],
        "file_name string, arrived_at string").withColumn("arrived_at", F.to_timestamp("arrived_at"))
    got = ld.current_flights(flights, arrivals).collect()
    a = [r for r in got if r.flight_id == "A"]
    assert len(a) == 1 and a[0].co2_emission == 2.0
    assert len([r for r in got if r.flight_id is None]) == 2
    assert any(r.flight_id is None and r.co2_emission is None for r in got)
    assert all(r.batch_month == "2025_05" for r in got)


def test_vocabulary_code_point_order_and_roundtrip(spark):
    rows = [("b", "e", "O1", "D1"), ("A320", "e", "O1", "D1"), ("A20N", "e", "O2", "D1"), ("Z", "e", "O1", None)]
    feats = spark.createDataFrame(rows, "aircraft_type string, engine string, origin_icao string, destination_icao string")
    vocab = vc.fit_vocabulary(feats)
    codes = {r.label: r.code for r in vocab.where("column_name = 'aircraft_type'").collect()}
    assert codes == {"A20N": 0, "A320": 1, "Z": 2, "b": 3}
    known = feats.where("destination_icao is not null")
    enc = vc.encode_categories(known, vocab)
    dec = vc.decode_categories(enc, vocab)
    assert sorted(dec.collect()) == sorted(known.collect())
    unseen = spark.createDataFrame([("Q", "e", "O1", "D1")], feats.schema)
    assert vc.encode_categories(unseen, vocab).count() == 0
    with pytest.raises(ValueError, match="aircraft_type"):
        vc.encode_categories(unseen, vocab, strict=True)


def test_split_is_value_based_and_about_a_fifth(spark):
    df = spark.range(20000).select(
        *[(F.col("id") % 7).cast("string").alias(c) for c in ft.CATEGORY_COLUMNS],
        *[(F.col("id") * 1.0).alias(c) for c in ft.DOUBLE_FEATURES],
        *[(F.col("id") % 12).cast("int").alias(c) for c in ["month", "day", "weekday", "takeoff_hour"]],
        (F.col("id") * 0.5).alias(ft.LABEL))
    a = md.split_train_test(df)
    b = md.split_train_test(df.repartition(13).union(df.limit(5)))
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.19 <= share <= 0.21
    diff = a.alias("x").join(b.alias("y"), [*ft.FEATURES, ft.LABEL]).where(F.col("x.is_test") != F.col("y.is_test"))
    assert diff.count() == 0


def test_histogram_constant_and_edges(spark):
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = pr.histogram(const, spark, 100).collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in rows] == [(1, 5.0, 5.0, 2)]
    vals = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    h = {r.bin: r.n for r in pr.histogram(vals, spark, 10).collect()}
    assert len(h) == 10 and h[1] == 1 and h[2] == 1 and h[10] == 1
    assert pr.histogram(spark.createDataFrame([], "v double"), spark, 10).count() == 0


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 2.0, 1.0), (3.0, 2.0, None)], "a double, b double, c double")
    r = {(x.a, x.b): (x.r, x.n) for x in pr.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(r[("a", "a")][0], 1.0)
    assert r[("a", "b")][0] is None and r[("b", "b")][0] is None
    assert r[("a", "c")] == (pytest.approx(-1.0), 2)
    assert len(r) == 9


def test_box_summary_and_density_against_brute_force(spark):
    data = [1.0, 2.0, 3.0, 4.0, 100.0, -50.0, 2.5]
    vals = spark.createDataFrame([(v,) for v in data], "v double")
    box = pr.box_summary(vals).first()
    assert box.median == 2.5 and box.n_high == 1 and box.n_low == 1
    n = len(data)
    mean = sum(data) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in data) / (n - 1))
    h = s * n ** -0.2
    dens = {r.k: r.density for r in pr.density(vals, 5).collect()}
    lo, hi = min(data), max(data)
    for k in range(1, 6):
        x = lo + (k - 1) * (hi - lo) / 4
        want = sum(math.exp(-(((x - v) / h) ** 2) / 2) / (h * math.sqrt(2 * math.pi)) for v in data) / n
        assert dens[k] == pytest.approx(want, rel=1e-9)


def test_metrics_match_brute_force(spark):
    ys = [1.0, 2.0, 3.0, 10.0]
    ps = [1.5, 2.0, 2.0, 4.0]
    df = spark.createDataFrame([("m", y, p) for y, p in zip(ys, ps)], "model string, label double, prediction double")
    r = mt.evaluation_report(df).first()
    errs = [y - p for y, p in zip(ys, ps)]
    mean_y = sum(ys) / 4
    assert r.rmse == pytest.approx(math.sqrt(sum(e * e for e in errs) / 4))
    assert r.r2 == pytest.approx(1 - sum(e * e for e in errs) / sum((y - mean_y) ** 2 for y in ys))
    assert r.median_ae == pytest.approx((0.5 + 1.0) / 2)
    const = spark.createDataFrame([("m", 1.0, 2.0), ("m", 1.0, 3.0)], df.schema)
    assert mt.evaluation_report(const).first().r2 is None


def test_empty_batch_keeps_schema(spark):
    schema = "batch_month string, flight_id string, aircraft_df_type string, origin_icao string, destination_icao string, flight_date string, takeoff_time string, co2_emission double, distance_flown_km double, engine_model string, manufacturer string, nb_seats double"
    empty = spark.createDataFrame([], schema)
    out = ft.flight_features(empty)
    assert out.count() == 0 and out.columns == ft.FEATURE_KEY


def test_dates_are_cast_and_named_days_only(spark):
    day = parse_flight_date(F.col("d"))
    assert "to_date" not in str(day)  # a date format takes several times as long
    texts = ["0001-01-01", "1582-10-10", "1900-02-29", "2000-02-29", "2024-13-01", "2024-1-1", "2024-01-01\n", "9999-12-31"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string").select(day.cast("string")).collect()]
    assert got == ["0001-01-01", "1582-10-10", None, "2000-02-29", None, None, None, "9999-12-31"]
