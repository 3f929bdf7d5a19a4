"""Tables by batch month whose new versions take effect in one step.

Rows are written to a folder of their own, and then a small manifest names the
folder of every month.  Readers follow the latest manifest, so they see either
all of a write or nothing, and a job that dies halfway leaves no trace.  A
month that has no rows any more is named by no folder and is gone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcast.sources.store import Folder

#: Stands for rows without a month.
NO_MONTH = "none"


def content_marks(rows: DataFrame, columns: Sequence[str], month: str = "batch_month") -> dict[str, str]:
    """A short mark of each month's rows: equal rows in any order have equal marks.

    The result has one entry per calendar month.
    """
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    marks = rows.groupBy(F.coalesce(month, F.lit(NO_MONTH)).alias("m")).agg(F.count(F.lit(1)).alias("n"), total.alias("h")).collect()
    return {r["m"]: f"{r['n']}:{r['h']}" for r in marks}


class VersionedTable:
    """A Parquet table split by ``month``, with a mark of each month's contents or sources."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, month: str = "batch_month"):
        self.spark, self.path, self.schema, self.month = spark, path, schema, month
        self._folder = Folder(spark, f"{path}/manifests")

    def manifest(self) -> dict:
        """``parts`` (month to folder), ``marks`` (month to mark) and ``source`` of the latest version."""
        names = sorted(self._folder.names())
        return json.loads(self._folder.read_text(names[-1])) if names else {"parts": {}, "marks": {}, "source": None}

    def exists(self) -> bool:
        """Whether any version was written, be it an empty one."""
        return bool(self._folder.names())

    def months(self) -> set[str]:
        return set(self.manifest()["parts"])

    def marks(self) -> dict[str, str]:
        return self.manifest()["marks"]

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Rows of the latest version, of some months only if given; their other folders are not touched."""
        parts, wanted = self.manifest()["parts"], None if months is None else set(months)
        return self._load([f for m, f in parts.items() if wanted is None or m in wanted])

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def replace(self, rows: DataFrame, months: Iterable[str] | None = None, marks: dict[str, str] | Sequence[str] | None = None,
                source: str | None = None) -> None:
        """Write ``rows`` in place of the given months, or of the whole table.

        ``marks`` gives a mark for each month, or the columns to derive them
        from.  Rows of other months than those given are an error.
        """
        data = f"data/{uuid.uuid4().hex}"
        (rows.select(*self.schema.fieldNames()).withColumn("part", F.coalesce(F.col(self.month).cast("string"), F.lit(NO_MONTH)))
         .write.partitionBy("part").parquet(f"{self.path}/{data}"))
        written = {name.removeprefix("part="): f"{data}/{name}" for name in Folder(self.spark, f"{self.path}/{data}").names()
                   if name.startswith("part=")}
        scope = None if months is None else set(months)
        if scope is not None and (stray := written.keys() - scope):
            raise ValueError(f"rows of other months than those replaced: {', '.join(sorted(stray))}")
        if marks is not None and not isinstance(marks, dict):
            marks = content_marks(self._load(list(written.values())), marks, self.month)

        def merged(before: dict) -> dict:
            old = {} if scope is None else {k: {m: v for m, v in before[k].items() if m not in scope} for k in ("parts", "marks")}
            return {"parts": old.get("parts", {}) | written, "marks": old.get("marks", {}) | (marks or {}), "source": source}

        self._switch(merged)

    def _switch(self, change: Callable[[dict], dict]) -> None:
        """Add the manifest that follows the latest one; start over if another job was faster."""
        while True:
            names = sorted(self._folder.names())
            number = int(names[-1]) + 1 if names else 0
            if self._folder.add_text(f"{number:012d}", json.dumps(change(self.manifest()), indent=1, sort_keys=True)):
                return
