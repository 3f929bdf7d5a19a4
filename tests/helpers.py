"""Shared helpers: reference-SQL evaluation and tolerant multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["flight_records", "aircraft_catalog", "airport_registry", "training_flights",
          "source_arrivals", "airport_commits"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_rows(con, query: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__)) + ((v,) if not isinstance(v, tuple) else v)
                 for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, con, query: str, rel: float = 1e-9, round_digits: int | None = 6) -> int:
    """Spark result equals the SQL result as a multiset of rows (floats within ``rel``)."""
    cols, expected = sql_rows(con, query)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"

    def key(row):
        return _sort_key(tuple(round(v, round_digits) if isinstance(v, float) and round_digits is not None
                               and math.isfinite(v) else v for v in row))
    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"\n spark: {g}\n   sql: {e}"
    return len(got)
