"""Reading the corpus and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trailcast.session import workspace


#: Bytes of a batch that goes to Python; a task holds several copies of it.
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Make batches of texts so small that tasks side by side have room for them; this stays set for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path of its own under the shared folder of ``spark.checkpoint.dir``."""
    return workspace(spark, "corpus", f"{name}-{uuid.uuid4().hex[:12]}")


#: With this setting, the shuffle files of a finished write are deleted at once.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage and fixes values that a retry could change.  All
    executors see the files, so losing one of them loses nothing, and the
    shuffle files that led to them are no longer needed.
    """
    small_batches(df.sparkSession)
    path, conf = shared_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
