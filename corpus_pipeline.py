"""Preparation of a training corpus, from raw documents to token ids.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)``
and works on all that the step before kept; ``run`` applies them, writing every
step's result to shared storage so that a failure never repeats earlier steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm import boilerplate, mixing, pieces, quality, simhash
from trailcast.llm.storage import documents, materialize, small_batches


#: Columns that the stages read or change.
USED = ("doc_id", "text", "lang", "source", "n_chars")


def _change(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` and keep the columns; those that no stage uses keep their values whatever their names."""
    small_batches(docs.sparkSession)
    apart = [c if c in USED else f"other_{i}_" for i, c in enumerate(docs.columns)]
    return change(docs.toDF(*apart)).select(*apart).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return _change(docs, lambda d: quality.assess(d, quality.fit_quality_model(d, labels)).where("kept"))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that recur across sources out of the texts, and bring ``n_chars`` up to date."""
    changed = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return _change(docs, lambda d: boilerplate.remove_boilerplate(d).withColumn("n_chars", changed))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates.

    It is the one with the least id; rows without an id come last, and any one
    of several rows with that id stays.
    """
    def first_rows(d: DataFrame) -> DataFrame:
        # written out, so that a retry gives every row the same key
        keyed = materialize(d.withColumn("row_key", F.monotonically_increasing_id()), "row-keys")
        groups = simhash.near_duplicates(keyed, doc_id="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
        firsts = (keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id")
                  .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")))
        return keyed.join(firsts.select("first.row_key"), "row_key", "left_semi")

    return _change(docs, first_rows)


def sample_towards_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources and languages get flatter shares; those of rare ones can come out repeatedly."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _change(docs, lambda d: mixing.mixed(d).where("sampled").withColumn("copy", copies))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every remaining document."""
    small_batches(spark)
    return pieces.encoded(docs, pieces.production_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", sample_towards_targets),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
