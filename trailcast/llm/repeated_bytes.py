"""Removal of long byte strings that the corpus holds more than once.

Windows are compared by 64-bit hashes, not byte by byte.  They travel in runs
that share the part with the least hash, which are sorted by the hashes of
that part and of their content; windows with equal hashes count as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.repeats import Windows, byte_symbols, covered, repeated_windows
from trailcast.llm.rolling import bounded_slices, text_buffer
from trailcast.llm.storage import documents

#: Bytes of a string that counts as repeated, and of the part whose hash they are sorted by first.
WINDOW, FIRST_PART = 100, 32


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out every byte covered by a ``window``-byte string that also starts earlier.

    Earlier is a smaller id, or the same document further up.  Returns
    ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes, which may cut a
    character) and ``spans`` (``begin`` and ``end`` of each removed run).  Null
    counts as an empty text.  A row without an id stays whole and repeats
    nothing; a row that occurs twice counts once.  Ids must otherwise be unique.
    """
    kind = Windows(byte_symbols, window, min(FIRST_PART, window), across_texts=False)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    marked = texts.join(repeated_windows(texts.where("id is not null"), kind), "id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            buffer = text_buffer(batch.column("text"))
            gone, kept, spans = covered(batch, buffer.offsets, window), [], []
            for lo, hi in zip(buffer.offsets[:-1].tolist(), buffer.offsets[1:].tolist()):
                own = gone[lo:hi]
                kept.append(buffer.data[lo:hi][~own].tobytes())
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                spans.append([{"begin": b, "end": e} for b, e in edges.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(buffer.offsets)), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_bytes", "kept", "spans"])

    return marked.mapInArrow(run, "doc_id long, n_bytes long, kept binary, spans array<struct<begin: long, end: long>>")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return remove_repeated_bytes(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
