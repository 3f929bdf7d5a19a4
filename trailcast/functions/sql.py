"""SQL text for the same column rules, used by the reference SQL of each query.

The reference SQL states what a query returns in plain SQL over the landed
tables (DuckDB dialect) and is compared with the Spark result in tests.
"""

from __future__ import annotations

MISSING_TEXT_SQL = "('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')"


def batch_month(c: str) -> str:
    return f"nullif(regexp_extract({c}, '([0-9]{{4}}_[0-9]{{2}})', 1), '')"


def present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN {MISSING_TEXT_SQL})"


def flight_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END)")


def takeoff_hour(c: str) -> str:
    h = f"try_cast(split_part({c}, ':', 1) AS INTEGER)"
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-5][0-9]|[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]') "
            f"AND {h} <= 23 THEN {h} END)")


def calendar(date_col: str, time_col: str) -> str:
    d = flight_date(date_col)
    return (f"CAST(month({d}) AS INTEGER) AS month, CAST(day({d}) AS INTEGER) AS day, "
            f"CAST(isodow({d}) - 1 AS INTEGER) AS weekday, {takeoff_hour(time_col)} AS takeoff_hour")


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def complete_number(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"
