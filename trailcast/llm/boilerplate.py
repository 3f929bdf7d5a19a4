"""Removal of lines that recur across many sites, such as menus and licence notes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.rolling import bounded_slices
from trailcast.llm.storage import documents, materialize
from trailcast.operators.joins import bounded_broadcast

#: A line on this many distinct sites is boilerplate.
MIN_SITES = 10
#: Characters that make no difference at the ends of a line.
BLANKS = " \t\r\f\v"
#: Size of the sketches as a power of two, and its relative standard error.
SKETCH_BITS = 12
SKETCH_ERROR = 1.04 / math.sqrt(2**SKETCH_BITS)
#: Boilerplate lines whose keys, eight bytes each, every task gets; more of them are joined to the texts.
MAX_LISTED = 4_000_000
#: Spark's seed of ``xxhash64``.
KEY_SEED = 42


def _line_key(line: Column) -> Column:
    bare = F.trim(line, F.lit(BLANKS))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines that are on ``min_sites`` or more distinct sites, from rows ``(line, site, text_key)``.

    A text that several sites have counts as one site of its own, so that
    copies of a text do not make its lines widespread.  HyperLogLog sketches
    of each line's sites merge by aggregation and rule out most lines; those
    whose estimate is no more than four standard errors below the limit are counted exactly.
    """
    least = min_sites - 4 * SKETCH_ERROR * min_sites - 1
    likely = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")) \
        .where(F.col("sites") >= least)
    likely = materialize(likely.select("line"), "likely-boilerplate")
    rows = materialize(lines.join(bounded_broadcast(likely), "line", "left_semi"), "likely-boilerplate-rows")
    sites = rows.groupBy("line").agg(F.count_distinct("site").alias("sites"))
    origin = F.when(F.col("first") == F.col("last"), F.xxhash64("first")).when(F.col("first").isNotNull(), F.col("text_key"))
    origins = rows.groupBy("line", "text_key").agg(F.min("site").alias("first"), F.max("site").alias("last")) \
        .groupBy("line").agg(F.count_distinct(origin).alias("origins"))
    return sites.join(origins, "line").where(F.least("sites", "origins") >= min_sites).select("line")


def _cut_by_list(docs: DataFrame, text: str, found: np.ndarray) -> DataFrame:
    """Take the lines whose keys are in ``found``, in ascending order, out of the texts as they pass by."""
    shared = docs.sparkSession.sparkContext.broadcast(found)
    schema = docs.withColumn("removed_lines", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, digest, blanks = shared.value, xxhash.xxh64_intdigest, BLANKS.encode()
        for batch in bounded_slices(batches, text):
            lines = [t.split(b"\n") if t else [] for t in batch.column(text).cast(pa.binary()).to_pylist()]
            keys = np.array([digest(line.strip(blanks), KEY_SEED) for of_text in lines for line in of_text], dtype=np.uint64).view(np.int64)
            goes = found[np.minimum(np.searchsorted(found, keys), len(found) - 1)] == keys if len(found) else np.zeros(len(keys), dtype=bool)
            ends = np.cumsum([0, *map(len, lines)])
            removed = np.diff(np.concatenate(([0], np.cumsum(goes)))[ends])
            texts = batch.column(text).to_pylist()
            for i in np.flatnonzero(removed).tolist():
                texts[i] = b"\n".join(compress(lines[i], ~goes[ends[i] : ends[i + 1]])).decode()
            columns = [pa.array(texts, f.type) if f.name == text else batch.column(f.name) for f in batch.schema]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)


def _cut_by_join(docs: DataFrame, text: str, lines: DataFrame, found: DataFrame) -> DataFrame:
    """The same for any number of lines: each text gets the list of its own."""
    own = lines.join(found, "line").groupBy(F.col("text_key").alias("text_key_")).agg(F.collect_set("line").alias("boilerplate_"))
    split = F.split(text, "\n")
    kept = F.filter(split, lambda line: ~F.coalesce(F.array_contains("boilerplate_", _line_key(line)), F.lit(False)))
    joined = docs.withColumn("text_key_", F.xxhash64(text)).join(own, "text_key_", "left").withColumn("kept_", F.when(F.col("boilerplate_").isNotNull(), kept))
    applies = F.col("kept_").isNotNull()
    return (joined.withColumn("removed_lines", F.when(applies, F.size(split) - F.size("kept_")).otherwise(0).cast("long"))
            .withColumn(text, F.when(applies, F.array_join("kept_", "\n")).otherwise(F.col(text)))
            .select(*docs.columns, "removed_lines"))


def remove_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", min_sites: int = MIN_SITES) -> DataFrame:
    """Take boilerplate lines out of ``text``; all rows and other columns stay, and ``removed_lines`` counts them.

    Lines are compared without blanks at their ends; blank lines stay.  A text of nothing but
    boilerplate becomes empty.  Null texts stay null, a null site counts as
    none.  What is removed depends on a row's text alone, so repeated rows
    stay equal.  Only exact copies count as one text: lines that slightly
    changed copies share can be widespread.  An existing ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    lines = docs.select(F.xxhash64(text).alias("text_key"), F.col(site).cast("string").alias("site"),
                        F.explode(F.array_distinct(F.transform(F.split(text, "\n"), _line_key))).alias("line")) \
        .where("line is not null")
    found = materialize(widespread_lines(lines, min_sites), "boilerplate")
    if found.count() > MAX_LISTED:
        return _cut_by_join(docs, text, lines, found)
    return _cut_by_list(docs, text, np.sort(found.toArrow().column("line").to_numpy()))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across sources, and how many were removed."""
    return remove_boilerplate(documents(spark, tables_dir)).select("doc_id", "removed_lines", "text")
