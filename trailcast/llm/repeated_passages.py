"""Removal of word passages that an earlier document already has.

Windows of words are compared by 64-bit hashes.  Neighbouring windows travel
in runs that share the part with the least hash, and are compared one by one
only where runs with the same part differ.  The positions in their documents
then join the repeated windows into passages; equal hashes count as equal
words, and the texts themselves are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.repeats import Windows, covered, repeated_windows, word_symbols
from trailcast.llm.rolling import bounded_slices, text_buffer, word_buffer
from trailcast.llm.storage import documents

#: Words of a window, and of the part that a run of them shares.
WINDOW, SHARED_PART = 13, 4


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out every word covered by ``window`` words that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``kept`` (the remaining words joined by
    one blank) and ``passages`` (first and last-plus-one word of each removed
    run).  Null counts as a text without words.  A row without an id stays
    whole and repeats nothing; a row that occurs twice counts once.  Ids must
    otherwise be unique.
    """
    kind = Windows(word_symbols, window, min(SHARED_PART, window), across_texts=True)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    marked = texts.join(repeated_windows(texts.where("id is not null"), kind), "id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            buffer = text_buffer(batch.column("text"))
            offsets, raw = word_buffer(buffer).offsets, buffer.data.tobytes()
            gone, kept, spans = covered(batch, offsets, window), [], []
            for i, (lo, hi) in enumerate(zip(buffer.offsets[:-1].tolist(), buffer.offsets[1:].tolist())):
                own, words = gone[offsets[i] : offsets[i + 1]], raw[lo:hi].split()
                kept.append(b" ".join([w for w, g in zip(words, own.tolist()) if not g] if own.any() else words))
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                spans.append([{"begin": b, "end": e} for b, e in edges.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_words", "kept", "passages"])

    return marked.mapInArrow(run, "doc_id long, n_words long, kept string, passages array<struct<begin: long, end: long>>")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and the checksum of what is left."""
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
