"""CSV readers: header binding by name, quoting, missing columns, file names."""

import csv
import os
import random
import tempfile

import pytest

from trailcast.operators.landing import with_batch_month
from trailcast.sources.csv_files import read_aircraft_csv, read_airport_csv, read_flight_csv, read_training_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_flight_csv_binds_by_name_and_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up flight rows for the test; columns reordered, one extra column.
    path = _write(folder, "flight_2025_05_0000.csv",
                  'note,Take-off Time (UTC),flight_id,origin,destination,aircraft_df_type,Date,CO2_emission,distance_flown_km\n'
                  '"a, ""quoted"" note",06:40,TEST-1,AAA,BBB,TYPE9,2025-03-04,1234.5,678\n'
                  'x,0640,TEST-2,NAN,AAA,b777 ,31/12/2024,oops,\n')
    rows = with_batch_month(read_flight_csv(spark, path)).orderBy("flight_id").collect()
    assert rows[0].takeoff_time == "06:40" and rows[0].origin == "AAA" and rows[0].co2_emission == 1234.5
    assert rows[0].distance_flown_km == 678.0 and rows[0].source_file == "flight_2025_05_0000.csv"
    assert rows[0].batch_month == "2025_05"
    assert rows[1].takeoff_time == "0640" and rows[1].origin == "NAN" and rows[1].aircraft_df_type == "b777 "
    assert rows[1].co2_emission is None and rows[1].distance_flown_km is None


def test_missing_columns_named_together(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = _write(folder, "aircraft_2025_05.csv", "aircraft_df_type,manufacturer\nA320,Airbus\n")
    with pytest.raises(ValueError, match="engine_model, nb_seats"):
        read_aircraft_csv(spark, path).collect()


def test_missing_file_names_path(spark):
    with pytest.raises(Exception, match="does_not_exist"):
        read_flight_csv(spark, "/tmp/does_not_exist/flight_2025_05.csv").collect()


def test_training_csv_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ("Flight Number,Registration,Date,Take-off Time (UTC),Aircraft,Engine,Origin Airport,"
              "Destination Airport,Seats,Distance OD (km),Distance Flown (km),CO2 (kgCO2e),Role,"
              "Cargo Capacity (t),Contrails (kgCO2e)\n")
    # Made-up labelled flight for the test.
    path = _write(folder, "training.csv", header + "TEST-3,T-EST,2023-01-02,03:04,TYPE9,ENGINE9,AAAA,BBBB,"
                                                   "10,200,300,4000.5,Passenger,,-60.25\n")
    row = read_training_csv(spark, path).first()
    assert row.seats == 10.0 and row.cargo_capacity_t is None and row.contrails_kgco2e == -60.25
    assert row.flight_date == "2023-01-02"


def test_airport_csv_needs_only_the_codes(spark):
    path = _write(tempfile.mkdtemp(prefix="csv-"), "airports.csv", "iata_code,icao_code\nAAA,AAAA\n")
    row = read_airport_csv(spark, path).first()
    assert (row.iata_code, row.icao_code, row.airport_id, row.name) == ("AAA", "AAAA", None, None)


def test_split_files_keep_quoted_line_breaks_whole(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    rng = random.Random(4)
    # Made-up notes with everything that a field can hold.
    notes = ["".join(rng.choices(["a", "b ", "\n", '"', ",", "\r\n", "é"], k=rng.randrange(60))) for _ in range(400)] + ["x\n" * 900]
    for name, end in (("flight_2025_05_0001.csv", "\n"), ("flight_2025_05_0002.csv", "\r\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, lineterminator=end)
            out.writerow(["remarks", "Take-off Time (UTC)", "flight_id", "origin", "destination", "aircraft_df_type", "Date", "CO2_emission",
                          "distance_flown_km"])
            out.writerows([note, "06:40", f"{name}-{i}", "AAA", "BBB", "T", "2025-03-04", i, 0.1 * i] for i, note in enumerate(notes))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("300", "5000", before):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = read_flight_csv(spark, folder).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert len(rows) == 2 * len(notes)
        assert {(r.flight_id, r.remarks or "", r.co2_emission) for r in rows} == {
            (f"{name}-{i}", note, float(i)) for name in os.listdir(folder) for i, note in enumerate(notes)}
