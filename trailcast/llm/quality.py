"""Quality rules for documents: plain counts and an n-gram likelihood ratio.

Two multinomials over hashed word n-grams are compared: one of trusted target
documents, one of the whole raw corpus.  A document is kept if its words favour
the target enough, per n-gram, and no plain rule rejects it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.rolling import IS_SPACE, TextBuffer, WordBuffer, bounded_slices, mix, text_buffer, word_buffer, word_hashes
from trailcast.llm.storage import documents

#: Hash buckets that single words and word pairs share, as a power of two.
BUCKET_BITS = 18
#: Labelled documents used at most to learn the target and the threshold, chosen by the hash of their id.
MAX_LABELLED = 50_000
#: A document needs this many words, and at most this percentage of them in repeated three-word windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Poor documents kept that weigh as much as one good document lost, when the threshold is set.
GOOD_WEIGHT = 10
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


class QualityModel(NamedTuple):
    """Log-likelihood ratio of each bucket, and the least mean ratio of a good document (None: no verdict)."""

    ratios: np.ndarray
    threshold: float | None


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _ngrams(words: WordBuffer, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the text that each belongs to."""
    shift = np.uint64(64 - BUCKET_BITS)
    of = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    together = of[:-1] == of[1:]
    pairs = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])[together]
    return (np.concatenate((hashes, pairs)) >> shift).astype(np.int64), np.concatenate((of, of[:-1][together]))


def _repeated_words(words: WordBuffer, hashes: np.ndarray) -> np.ndarray:
    """Words of each text inside three-word windows that the text has more than once."""
    of = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    covered = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= 3:
        a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
        windows = mix(mix(hashes[:-2] * a + hashes[1:-1]) * b + hashes[2:]) ^ mix(of[2:].astype(np.uint64))
        at = np.flatnonzero(of[:-2] == of[2:])
        _, kind, times = np.unique(windows[at], return_inverse=True, return_counts=True)
        at = at[times[kind] > 1]
        for ahead in range(3):
            covered[at + ahead] = True
    return _per_text(covered, words.offsets)


def _repeated_lines(text: TextBuffer) -> list[int]:
    raw, counts = text.data.tobytes(), []
    for lo, hi in zip(text.offsets[:-1].tolist(), text.offsets[1:].tolist()):
        lines = [line for line in raw[lo:hi].split(b"\n") if line.strip()]
        counts.append(len(lines) - len(set(lines)))
    return counts


def _measure(text: TextBuffer, model: QualityModel) -> dict[str, np.ndarray]:
    words = word_buffer(text)
    hashes = word_hashes(text, words)
    buckets, of = _ngrams(words, hashes)
    n = len(words.offsets) - 1
    sums = np.bincount(of, model.ratios[buckets], minlength=n)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": _per_text(~IS_SPACE[text.data] & ((text.data & 0xC0) != 0x80), text.offsets),
        "n_symbols": _per_text(_IS_SYMBOL[text.data], text.offsets),
        "n_dup_lines": np.array(_repeated_lines(text), dtype=np.int64),
        "n_repeat_words": _repeated_words(words, hashes),
        "target_ratio": sums / np.maximum(np.bincount(of, minlength=n), 1),
    }


def assess(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add counts, ``target_ratio``, ``base_failed`` and ``kept`` to every row; other columns stay.

    A null text counts as empty, has no words and so fails.  Columns of these
    names are replaced.  Repeated rows get the same verdict.
    """
    names = [*COUNTS, "target_ratio"]
    docs = docs.drop(*names, "base_failed", "kept")
    schema = docs.select("*", *[F.lit(0).cast("long").alias(c) for c in COUNTS], F.lit(0.0).alias("target_ratio")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, text):
            found = _measure(text_buffer(batch.column(text)), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(found[c]) for c in names]], schema.names)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    good = F.lit(True) if model.threshold is None else F.col("target_ratio") >= model.threshold
    return docs.mapInArrow(run, schema).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good)


def _best_cut(good: list[float], bad: list[float]) -> float | None:
    """The threshold that gets most of both kinds right, midway between its neighbours.

    Losing a good document counts as much as keeping ``GOOD_WEIGHT`` poor ones.
    """
    if not good:
        return None
    if not bad:
        return min(good)
    values = np.array(good + bad)
    order = np.argsort(values, kind="stable")
    is_good = (np.arange(len(values)) < len(good))[order]
    right = np.cumsum(~is_good) / len(bad) - GOOD_WEIGHT * np.cumsum(is_good) / len(good)
    at, values = int(np.argmax(right)), values[order]
    return float(values[at] + values[at + 1]) / 2 if at + 1 < len(values) and right[at] > 0 else min(good)


def fit_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn the ratios from all documents and the target from the labelled good ones.

    ``labels`` has ``doc_id``, ``quality`` (1: good) and ``toxic`` (1: toxic); a
    good, non-toxic document is trusted.  Half of the labelled documents give
    the target's counts, the other half the threshold.  Without trusted
    documents there is no verdict and the plain rules decide alone.
    """
    chosen = (labels.where("quality is not null").select(F.col("doc_id").alias("labelled_id"),
                                                         ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("trusted"),
                                                         (F.col("quality") == 0).alias("poor"))
              .dropDuplicates(["labelled_id"]).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(MAX_LABELLED)
              .withColumn("learns", F.pmod(F.xxhash64("labelled_id", F.lit(1)), F.lit(2)) == 0))
    texts = docs.select(F.col(doc_id).alias("labelled_id"), F.col(text).alias("text"))
    marked = texts.join(F.broadcast(chosen), "labelled_id", "left") \
        .select("text", F.coalesce(F.col("trusted") & F.col("learns"), F.lit(False)).alias("target"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in bounded_slices(batches, "text"):
            buffer = text_buffer(batch.column("text"))
            words = word_buffer(buffer)
            buckets, of = _ngrams(words, word_hashes(buffer, words))
            target = batch.column("target").to_numpy(zero_copy_only=False)
            totals[0] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            totals[1] += np.bincount(buckets[target[of]], minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[:, used])], ["bucket", "raw", "target"])

    # one row for each bucket at most comes to the driver
    rows = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket") \
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    counts = np.full((2, 1 << BUCKET_BITS), 0.5)
    counts[:, rows["bucket"].to_numpy(dtype=np.int64)] += rows[["raw", "target"]].to_numpy(dtype=float).T
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    model = QualityModel((shares[1] - shares[0]).astype(np.float32), None)
    held_out = chosen.where(~F.col("learns") & (F.col("trusted") | F.col("poor")))
    scored = assess(texts.join(F.broadcast(held_out), "labelled_id"), model).where("not base_failed") \
        .select("trusted", "target_ratio").collect()
    return model._replace(threshold=_best_cut([r[1] for r in scored if r[0]], [r[1] for r in scored if not r[0]]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    assessed = assess(docs, fit_quality_model(docs, labels))
    return assessed.select("doc_id", *COUNTS, "base_failed", "kept", "target_ratio")
