"""Derived tables and models under changing inputs."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from trailcast.operators import landing as ld
from trailcast.operators import model as md
from trailcast.plans import flights, monthly, training
from trailcast.plans.context import context
from trailcast.sources.versions import VersionedTable

SCHEMA = "batch_month string, n int"


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_versions_switch_in_one_step(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), rows(spark).schema)
    assert not table.exists() and table.read().collect() == []
    table.replace(rows(spark, ("2024_01", 1), ("2024_01", 2), ("2024_02", 3), (None, 4)), marks=["n"])
    first = table.read()
    before = table.marks()
    table.replace(rows(spark, ("2024_02", 5)), ["2024_01", "2024_02"], marks=["n"])
    assert sorted(map(tuple, table.read().collect()), key=str) == [("2024_02", 5), (None, 4)]
    assert table.months() == {"2024_02", "none"} and table.marks()["none"] == before["none"] and table.marks()["2024_02"] != before["2024_02"]
    assert first.count() == 4  # a reader of the earlier version is not disturbed
    with pytest.raises(ValueError, match="2024_03"):
        table.replace(rows(spark, ("2024_03", 1)), ["2024_02"])
    with pytest.raises(Exception, match="made to fail"):  # an interrupted write
        table.replace(rows(spark, ("2024_02", 9)).withColumn("n", F.raise_error(F.lit("made to fail")).cast("int")))
    assert table.read(["2024_02"]).collect() == [("2024_02", 5)]
    table.replace(rows(spark))
    assert table.exists() and table.read().collect() == []


@pytest.fixture
def changing(spark, sf001, tmp_path):
    """A folder of tables whose flights can be changed, and a function that does so."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(sf001):
        os.symlink(os.path.join(sf001, name), folder / name)
    original = spark.read.parquet(f"{sf001}/flight_records.parquet")

    def change(flights):
        flights.coalesce(1).write.parquet(str(tmp_path / "next"))
        os.unlink(folder / "flight_records.parquet")
        os.rename(tmp_path / "next", folder / "flight_records.parquet")
    return str(folder), original, change


def test_new_flights_leave_the_model_alone_and_rescore_only_their_month(spark, changing, monkeypatch):
    folder, original, change = changing
    before = monthly.score_all_months(spark, folder).collect()
    model = training.model_path(context(spark, folder))
    months = sorted({r.batch_month for r in before})
    scored = []
    write = monthly.write_scores
    monkeypatch.setattr(monthly, "write_scores", lambda ctx, marks, force: (scored.append(sorted(marks)), write(ctx, marks, force)))
    month, emptied = months[3], months[5]
    extra = original.where(F.col("source_file").contains(f"flight_{month}")).limit(20).withColumn(
        "flight_id", F.concat(F.lit("new"), "flight_id")).withColumn("co2_emission", F.col("co2_emission") + 1)
    change(original.where(~F.col("source_file").contains(emptied)).union(extra))
    after = monthly.score_all_months(spark, folder).collect()
    assert emptied in {r.batch_month for r in before} - {r.batch_month for r in after}
    assert month in scored[0] and emptied in scored[0] and len(scored[0]) < len(months)
    assert training.model_path(context(spark, folder)) == model
    changed = {month, emptied, *scored[0]}
    assert sorted(r for r in before if r.batch_month not in changed) == sorted(r for r in after if r.batch_month not in changed)
    assert sum(r.batch_month == month for r in after) > sum(r.batch_month == month for r in before)
    assert_same_rows(flights.staged_flights(context(spark, folder)), duck_of(folder), ld.CURRENT_FLIGHTS_SQL)


def duck_of(folder):
    con = duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    con.execute(f"CREATE OR REPLACE VIEW flight_records AS SELECT * FROM read_parquet('{folder}/flight_records.parquet/*.parquet')")
    return con


def test_a_model_without_vocabulary_or_feature_order_is_refused(spark, sf001, tmp_path):
    model = training.trained_model(context(spark, sf001))
    for missing, message in ((0, "no vocabulary"), (2, "feature order")):
        path = str(tmp_path / str(missing))
        PipelineModel([s for i, s in enumerate(model.stages) if i != missing]).save(path)
        with pytest.raises(ValueError, match=message):
            md.load_model(path)


def test_dropped_labels_are_counted_on_the_way(spark, sf001):
    dropped = Observation("dropped")
    training.known_category_features(spark, sf001, dropped).collect()
    counts = {r.column_name: r.n_dropped for r in training.unknown_category_counts(spark, sf001).collect()}
    assert dropped.get == counts and counts["any_column"] > 0
