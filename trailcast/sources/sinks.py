"""Result tables that are written whole; tables by month are in :mod:`trailcast.sources.versions`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailcast.sources.store import Folder


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a result table, replacing a previous version."""
    df.write.mode("overwrite").format(fmt).save(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end at ``path``; what a failed job left behind doesn't count."""
    return Folder(spark, path).holds("_SUCCESS")
