"""Typed access to the service's landed Parquet tables.

A folder holds one ``<name>.parquet`` per table.  Each read checks the
required columns by name (one error naming all that are missing) and casts
every column to its fixed type, so nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.sources import schemas


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise one ``ValueError`` naming every required column missing from ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check required columns, then select the fixed schema by name.

    Optional columns that are absent come back as typed nulls; extra columns
    are dropped.
    """
    require_columns(df, schemas.REQUIRED[table], table)
    cols = []
    for field in schemas.SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class TableSet:
    """The tables of one landing folder, read lazily and typed by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        return conform(self.raw(name), name)

    @property
    def flight_records(self) -> DataFrame:
        return self.table("flight_records")

    @property
    def aircraft_catalog(self) -> DataFrame:
        return self.table("aircraft_catalog")

    @property
    def airport_registry(self) -> DataFrame:
        return self.table("airport_registry")

    @property
    def training_flights(self) -> DataFrame:
        return self.table("training_flights")

    @property
    def source_arrivals(self) -> DataFrame:
        return self.table("source_arrivals")

    @property
    def airport_commits(self) -> DataFrame:
        return self.table("airport_commits")
