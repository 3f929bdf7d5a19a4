"""Spark session settings and the shared work folder.

Jobs that persist intermediate tables, models or stream checkpoints write them
under the folder named by ``spark.checkpoint.dir``, which a cluster points at
shared storage.  Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from trailcast.sources.store import Folder

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trailcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session.

    Timestamps are UTC throughout and partition writes replace only the
    partitions present in the written data.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: callers (for instance tests) set it explicitly.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir or None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that persist tables or models")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for this package's persisted tables."""
    return "/".join([checkpoint_root(spark), "trailcast", *parts])


def dataset_key(spark: SparkSession, *paths: str) -> str:
    """A short key of the tables at ``paths`` as they are now.

    It combines each path with the size, number and time of change of its
    files in any store, so that what was derived from other contents is not
    taken for the same.
    """
    h = hashlib.sha1()
    for p in paths:
        h.update(f"{p}={Folder(spark, p).identity()};".encode())
    return h.hexdigest()[:12]
