"""Per-folder job context: typed tables and where derived tables and models live."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trailcast.session import configure, dataset_key, workspace
from trailcast.sources.tables import TableSet
from trailcast.sources.versions import VersionedTable


class JobContext:
    """Typed tables of one folder plus where its derived tables and models live.

    Derived tables have one place per folder and record what they were made
    from.  Models are kept by the training table's contents: other tables can
    change without touching them.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.tables = TableSet(spark, tables_dir)
        self.tables_dir = self.tables.base_dir

    def identity(self, *tables: str) -> str:
        """A key of the tables' present contents."""
        return dataset_key(self.spark, *[self.tables.path(t) for t in tables])

    def work(self, *parts: str) -> str:
        """A path in this folder's part of the shared work folder."""
        return workspace(self.spark, hashlib.sha1(self.tables_dir.encode()).hexdigest()[:12], *parts)

    def trained(self, *parts: str) -> str:
        """A path for what is fitted on the training table as it is now."""
        return self.work("training", self.identity("training_flights"), *parts)

    def versioned(self, schema: T.StructType, *parts: str) -> VersionedTable:
        """A derived table of this folder by batch month."""
        return VersionedTable(self.spark, self.work(*parts), schema)

    def table(self, name: str) -> DataFrame:
        return self.tables.table(name)


def context(spark: SparkSession, tables_dir: str) -> JobContext:
    """The context of a folder."""
    return JobContext(spark, tables_dir)
