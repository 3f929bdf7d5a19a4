"""Token ids of documents in binary record files with an index for reads in any order.

A record is framed by its length and by masked checksums: eight bytes length,
four bytes checksum of those, the ids, four bytes checksum of the ids, all
little-endian.  Ids take two bytes where the vocabulary allows, else four.
The index, a Parquet table, says where each document's record begins.  It
names only files of tasks that succeeded, so a lost executor leaves no trace.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailcast.llm.rolling import bounded_slices, text_buffer, word_buffer, word_hashes
from trailcast.llm.storage import documents, shared_path

#: Added to the rotated checksum, so that a checksum of data that holds checksums is safe.
MASK = 0xA282EAD8
#: White space beyond ASCII, which can stand inside a word.
OTHER_BLANK = re.compile(r"[^\S ]")
#: Words, and parts of words, whose ids are remembered in a process: about 35 and 150 bytes each.
REMEMBERED, REMEMBERED_PARTS = 3_000_000, 400_000


def production_tokenizer() -> str:
    """The 49,408-piece word tokenizer from the folder named by ``TOKENIZER_DIR``, as JSON."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path is in, and the path there; Hadoop's names for S3 count as S3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering the ids of words.

    White space separates the words of such a tokenizer, so each word has the
    same ids in every text.  Words are known by their hashes, so that a whole
    batch is looked up at once.
    """

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        self.whole = Tokenizer.from_str(tokenizer)
        size = self.whole.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self._special = [t["content"] for t in config["added_tokens"]]
        split, *rest = config["pre_tokenizer"]["pretokenizers"]
        self._parts = regex.compile(split["pattern"]["Regex"])
        config["normalizer"], config["pre_tokenizer"] = None, {"type": "Sequence", "pretokenizers": rest}
        self._bare = Tokenizer.from_str(json.dumps(config))
        suffix = config["model"]["end_of_word_suffix"]
        self._ends_part = np.zeros(size, dtype=bool)
        self._ends_part[[i for piece, i in config["model"]["vocab"].items() if piece.endswith(suffix)]] = True
        self._part_ids: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        """No words known: hashes in ascending order, and where each word's ids begin and how many they are."""
        self._hashes, self._ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=self.dtype)
        self._begin, self._count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _learn_parts(self, parts: list[str]) -> None:
        ids = np.array(self._bare.encode(parts, is_pretokenized=True, add_special_tokens=False).ids, dtype=self.dtype)
        raw, size = ids.tobytes(), self.dtype.itemsize
        ends = ((np.flatnonzero(self._ends_part[ids]) + 1) * size).tolist()
        self._part_ids.update(zip(parts, (raw[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        joined = b" ".join(words).decode()
        if OTHER_BLANK.search(joined):
            return [self.encode_whole(w).tobytes() if OTHER_BLANK.search(w) else self._encode_words([w.encode()])[0] for w in joined.split(" ")]
        parts = [self._parts.findall(w) for w in self.whole.normalizer.normalize_str(joined).split(" ")]
        if len(self._part_ids) > REMEMBERED_PARTS:
            self._part_ids.clear()
        if new := list({p for ps in parts for p in ps} - self._part_ids.keys()):
            self._learn_parts(new)
        of = self._part_ids.__getitem__
        return [b"".join(map(of, ps)) for ps in parts]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        encoded = [i for lo in range(0, len(words), 500) for i in self._encode_words(words[lo : lo + 500])]
        count = np.array([len(e) // self.dtype.itemsize for e in encoded])
        at = np.searchsorted(self._hashes, hashes)
        self._begin = np.insert(self._begin, at, len(self._ids) + np.cumsum(count) - count)
        self._count, self._hashes = np.insert(self._count, at, count), np.insert(self._hashes, at, hashes)
        self._ids = np.concatenate((self._ids, np.frombuffer(b"".join(encoded), dtype=self.dtype)))

    def _is_known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._hashes, hashes)
        return np.append(self._hashes, np.uint64(0))[at] == hashes if len(self._hashes) else np.zeros(len(hashes), dtype=bool)

    def encode_whole(self, text: str) -> np.ndarray:
        """Ids straight from the library."""
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype=self.dtype)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; null counts as empty."""
        text = text_buffer(texts)
        words = word_buffer(text)
        distinct, first, which = np.unique(word_hashes(text, words), return_index=True, return_inverse=True)
        if len(self._hashes) + len(distinct) > REMEMBERED:
            self._forget()
        new = ~self._is_known(distinct)
        if new.any():
            at = first[new]
            self._learn(distinct[new], [text.data[a:b].tobytes() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])
        known = np.searchsorted(self._hashes, distinct)
        count = self._count[known][which]
        ends = np.cumsum(count)
        ids = self._ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._begin[known][which] - ends + count, count)]
        bounds = np.concatenate(([0], ends))[words.offsets].tolist()
        # the library looks for special tokens across words
        special = reduce(pc.or_, (pc.match_substring(texts, s) for s in self._special), pa.array([False] * len(texts)))
        for i, (lo, hi, whole) in enumerate(zip(bounds, bounds[1:], special.to_pylist())):
            yield self.encode_whole(texts[i].as_py()) if whole else ids[lo:hi]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write records and index below ``path``, in ascending order of ``doc_id``.

    Each document ends with ``end_id``; a null or empty text has only that.
    Repeated rows get a record each.  Rows without an id come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = ordered.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in ("part", "offset", "n_tokens", "id_bytes")], F.lit("").alias("file")).schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, name = _encoder(shared.value), TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.records"
        files, folder = file_system(f"{path}/records")
        files.create_dir(folder, recursive=True)
        end, size, sink, at = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize, None, 0
        for batch in bounded_slices(batches, "text"):
            sink = sink or files.open_output_stream(f"{folder}/{name}")
            offsets, counts = [], []
            for encoded in encoder.encode(batch.column("text")):
                ids = encoded.tobytes() + end
                length = struct.pack("<Q", len(ids))
                sink.write(b"".join((length, struct.pack("<I", masked_checksum(length)), ids, struct.pack("<I", masked_checksum(ids)))))
                offsets.append(at)
                counts.append(len(ids) // size)
                at += len(ids) + 16
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([part] * n), pa.array(offsets), pa.array(counts),
                                              pa.array([size] * n), pa.array([name] * n)], schema.names)
        if sink:
            sink.close()

    ordered.mapInArrow(write, schema).write.parquet(f"{path}/index")


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids from the record files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the ids
    as little-endian 32-bit numbers.  A record whose length or checksums don't
    fit raises an error.
    """
    index = spark.read.parquet(f"{path}/index")
    # one row for each file here: what all files before it hold
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total")) \
        .withColumn("before", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    in_file = Window.partitionBy("part").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.withColumn("inside", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))) \
        .join(F.broadcast(totals.select("part", "before")), "part") \
        .select("doc_id", (F.col("inside") + F.col("before")).alias("start"), "file", "offset", "n_tokens", "id_bytes")
    schema = placed.select("doc_id", "start", F.lit(b"").alias("ids")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(f"{path}/records")
        name = source = None
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part, found = batch.slice(lo, 500), []
                for file, offset, count, size in zip(*(part.column(c).to_pylist() for c in ("file", "offset", "n_tokens", "id_bytes"))):
                    if file != name:
                        name, source = file, files.open_input_file(f"{folder}/{file}")
                    record = source.read_at(count * size + 16, offset)
                    length, length_check = struct.unpack_from("<QI", record)
                    ids = record[12:-4]
                    if (length, length_check, *struct.unpack("<I", record[-4:])) != (len(ids), masked_checksum(record[:8]), masked_checksum(ids)):
                        raise ValueError(f"damaged record at byte {offset} of {file}")
                    found.append(np.frombuffer(ids, f"<u{size}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("start"), pa.array(found, pa.binary())], schema.names)

    return placed.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as records and report each document as read back from them."""
    path = shared_path(spark, "tokens")
    write_token_records(documents(spark, tables_dir), path, production_tokenizer(), end_id=1)
    return read_token_records(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
