"""Aircraft history: month-by-month merging equals the full recompute."""

from pyspark.sql import functions as F

from trailcast.operators import aircraft as ac

ROWS = [
    ("2025_01", "A320", "E1", "Airbus", 180.0),
    ("2025_01", "B737", "E2", "Boeing", 160.0),
    ("2025_02", "A320", "E1", "Airbus", 180.0),
    ("2025_02", "B737", "E2", "Boeing", 160.0),
    ("2025_02", "B737", "E3", "Boeing", 160.0),
    ("2025_04", "A320", "E1", "Airbus", 186.0),
    ("2025_04", "B737", "E2", "Boeing", 160.0),
    ("2025_04", "B737", "E3", "Boeing", 160.0),
    ("2025_05", "A320", "E1", "Airbus", 186.0),
    ("2025_05", None, "E9", "Unknown", None),
]


def test_incremental_merge_equals_full_history(spark):
    snaps = spark.createDataFrame(ROWS, "batch_month string, aircraft_df_type string, engine_model string, "
                                        "manufacturer string, nb_seats double")
    full = ac.aircraft_history(snaps)
    months = sorted({r[0] for r in ROWS})
    history = None
    for m in months:
        month_rows = snaps.where(F.col("batch_month") == m)
        if history is None:
            history = (month_rows.where(F.col("aircraft_df_type").isNotNull())
                       .select("aircraft_df_type", "engine_model", "manufacturer", "nb_seats",
                               F.lit(m).alias("valid_from"), F.lit(m).alias("valid_to"),
                               F.lit(True).alias("is_current")))
        else:
            history = ac.merge_month_into_history(history, month_rows, m)
    assert sorted(history.collect()) == sorted(full.select(*history.columns).collect())
    rows = {(r.aircraft_df_type, r.engine_model, r.nb_seats): r for r in full.collect()}
    assert rows[("A320", "E1", 180.0)].valid_to == "2025_02" and not rows[("A320", "E1", 180.0)].is_current
    assert rows[("A320", "E1", 186.0)].valid_from == "2025_04" and rows[("A320", "E1", 186.0)].is_current
    assert rows[("B737", "E3", 160.0)].valid_from == "2025_02" and rows[("B737", "E3", 160.0)].valid_to == "2025_04"
    assert not rows[("B737", "E2", 160.0)].is_current
