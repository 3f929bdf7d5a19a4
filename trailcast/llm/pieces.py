"""SentencePiece encoding and decoding of texts of any length.

The encoding of a text is its split into vocabulary pieces with the highest
sum of piece scores.  Ordinary texts are encoded whole.  A giant text is cut
into chunks that are worked on in parallel: each yields a matrix of the best
score from every way to enter it to every way to leave it (how far a piece
hangs over the boundary).  Such matrices combine by the max-plus product,
which is associative: blocks of neighbouring chunks are combined in parallel,
the few blocks of a text give the best scores at their boundaries, and each
block those between its chunks.  With these every chunk knows how the best
split enters it for each way to leave it, and then finds its own part.  Of
equally good splits, the one whose last piece is longest counts, then the
piece before it and so on, in chunks as in whole texts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from trailcast.llm.rolling import bounded_slices
from trailcast.llm.storage import documents, materialize

#: Longer texts, in characters, are cut into chunks of this length.
CHUNK = 16_384
#: Neighbouring chunks that one task combines.
BLOCK = 256
#: Sentinel for "no split leads here"; scores are whole numbers far above it.
NONE = -(2**52)
#: Stands for a blank in pieces.
BLANK = "▁"
#: Whole steps in a unit of log probability, and what an unknown character costs beyond the worst piece.
SCORE_STEPS, UNKNOWN_COST = 64, 10
_UNIGRAM, _NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 1, 2, 4, 6


def production_model() -> bytes:
    """The 32,000-piece vocabulary from the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceCodec:
    """Best splits of text under a SentencePiece model's pieces.

    A unigram model's scores are log probabilities.  The scores of other models
    only rank the pieces, so a piece's probability is taken to fall with its
    rank, as word frequencies do.  Scores become whole numbers, whose sums are exact.
    """

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        ranked = proto.trainer_spec.model_type != _UNIGRAM
        plain = [p for p in proto.pieces if p.type in (_NORMAL, _USER_DEFINED)]
        ranks = {id(p): r for r, p in enumerate(sorted(plain, key=lambda p: -p.score))}
        for p in plain:
            p.score = round(SCORE_STEPS * (-np.log(1 + ranks[id(p)]) if ranked else p.score))
        proto.trainer_spec.model_type = _UNIGRAM
        proto.normalizer_spec.add_dummy_prefix = False  # chunks continue a text
        self._library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.pieces = {p.piece: (int(p.score), i) for i, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER_DEFINED)}
        self.longest = max(map(len, self.pieces))
        self._unknown = min(s for s, _ in self.pieces.values()) - UNKNOWN_COST
        byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self._unknown_id = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self._byte_ids = byte_ids if len(byte_ids) == 256 else None
        self._scores = np.zeros(len(proto.pieces), dtype=np.int64)
        self._bytes = [b""] * len(proto.pieces)
        for piece, (score, i) in self.pieces.items():
            self._scores[i], self._bytes[i] = score, piece.encode()
        for byte, i in byte_ids.items():
            self._scores[i] = self._unknown if byte & 0xC0 != 0x80 else 0  # once for each character
            self._bytes[i] = bytes([byte])
        self._scores[self._unknown_id] = self._unknown
        # a piece with a blank has it in front, so that no piece crosses the start of a word
        self._cuts_at_blanks = all(BLANK not in p.lstrip(BLANK) for p in self.pieces)

    @staticmethod
    def prepare(text: str) -> str:
        """Blanks made visible, and one in front of a text that isn't empty."""
        return BLANK + text.replace(" ", BLANK) if text else ""

    def encode_prepared(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text."""
        return self._library.encode(self.prepare(text or ""))

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded; a visible blank of the text itself comes back as a blank."""
        raw = b"".join(map(self._bytes.__getitem__, ids))
        return raw.decode("utf-8", "replace").replace(BLANK, " ")[1:]

    def _splits(self, text: str, entries: Sequence[int], last_start: int) -> tuple[list[int], list[tuple[int, list[int]] | None], list[int]]:
        """Best score to each position, the last piece on the way, and the position where that way began.

        ``entries`` has the scores with which the text can be entered at its
        first positions; pieces start before ``last_start``.
        """
        size = len(text) + 1
        best, back, origin = [*entries[:size], *[NONE] * (size - len(entries))], [None] * size, list(range(size))
        for at in range(last_start):
            if best[at] == NONE:
                continue
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                score, i = self.pieces.get(text[at:end], (None, None))
                if score is None:
                    if end > at + 1:
                        continue
                    score, i = self._unknown, None
                if best[at] + score > best[end]:
                    ids = [i] if i is not None else [self._byte_ids[b] for b in text[at].encode()] if self._byte_ids else [self._unknown_id]
                    best[end], back[end], origin[end] = best[at] + score, (at, ids), origin[at]
        return best, back, origin

    @staticmethod
    def _walk(back: list, begin: int, end: int) -> list[int]:
        parts = []
        while end > begin:
            end, ids = back[end]
            parts.append(ids)
        return [i for ids in reversed(parts) for i in ids]

    def _frame(self, body: str) -> tuple[int, int] | None:
        """First and last start of a word in a chunk, between which the library does the work."""
        if not self._cuts_at_blanks:
            return None
        starts = (i for i in range(1, len(body)) if body[i] == BLANK != body[i - 1])
        first = next(starts, None)
        if first is None:
            return None
        return first, next(i for i in range(len(body) - 1, 0, -1) if body[i] == BLANK != body[i - 1])

    def transfer(self, body: str, ahead: str) -> np.ndarray:
        """Best score from each entry to each exit of a chunk.

        Entry ``e``: the first ``e`` characters belong to a piece that began
        earlier.  Exit ``x``: the last piece takes ``x`` characters of ``ahead``.
        """
        m, frame = self.longest, self._frame(body)
        out = np.full((m, m), NONE, dtype=np.int64)
        first, last = frame or (len(body), 0)
        middle = int(self._scores[self.encode_prepared([body[first:last]])[0]].sum()) if frame else 0
        tail = self._splits(body[last:] + ahead, [0], len(body) - last)[0] if frame else None
        for e in range(min(m, first + 1)):
            if frame:
                into = self._splits(body[:first], _at(e), first)[0][first]
                ends = [into + middle + s if NONE not in (into, s) else NONE for s in tail[len(body) - last :]]
            else:
                ends = self._splits(body + ahead, _at(e), len(body))[0][len(body) :]
            out[e, : len(ends[:m])] = ends[:m]
        return out

    def entries(self, body: str, ahead: str, reach: Sequence[int]) -> list[int]:
        """How the best split enters a chunk for each way to leave it, from the scores with which it gets there."""
        if frame := self._frame(body):  # all ways lead through the start of a word
            return [self._splits(body[: frame[0]], reach, frame[0])[2][frame[0]]] * self.longest
        ends = self._splits(body + ahead, reach, len(body))[2][len(body) :]
        return (ends + [0] * self.longest)[: self.longest]

    def encode_chunk(self, body: str, ahead: str, entry: int, leaves: int) -> list[int]:
        """The chunk's part of the best split, once its entry and exit are known."""
        frame = self._frame(body)
        if not frame:
            return self._walk(self._splits(body + ahead, _at(entry), len(body))[1], entry, len(body) + leaves)
        first, last = frame
        head = self._walk(self._splits(body[:first], _at(entry), first)[1], entry, first)
        tail = self._walk(self._splits(body[last:] + ahead, [0], len(body) - last)[1], 0, len(body) - last + leaves)
        return head + self.encode_prepared([body[first:last]])[0] + tail


def id_column(lists: Iterable[list[int]]) -> pa.ListArray:
    """Lists of ids as an Arrow column.

    Ids take ten times the room as Python numbers, so they are packed list by
    list: if ``lists`` makes them one after the other, only one is held that way.
    """
    ids, ends = array("i"), [0]
    for found in lists:
        ids.fromlist(found)
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, dtype=np.int32)))


def _at(entry: int) -> list[int]:
    return [NONE] * entry + [0]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two transfer matrices: the best score over all states between them."""
    return np.maximum((a[:, :, None] + b[None, :, :]).max(axis=1), NONE)


def boundary_scores(matrices: list[np.ndarray], begin: np.ndarray) -> list[np.ndarray]:
    """Best score of each state before every chunk, from those before the first."""
    reach = [begin[None, :]]
    for matrix in matrices[:-1]:
        reach.append(max_plus(reach[-1], matrix))
    return [r[0] for r in reach]


def _encode_giants(giants: DataFrame, model, chunk: int, block: int) -> DataFrame:
    """Ids of each distinct prepared text: columns ``text_key`` and ``ids``."""
    longest = _codec(model.value).longest
    if chunk < longest:
        raise ValueError(f"chunk must be at least {longest}, the longest piece")
    tasks = int(giants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.regexp_extract_all("prepared", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    chunks = (giants.dropDuplicates(["text_key"]).select("text_key", parts.alias("parts"))
              .select("text_key", F.explode(F.transform("parts", lambda body, i: F.struct(
                  i.alias("at"), body.alias("body"),
                  F.coalesce(F.substring(F.get("parts", i + 1), 1, longest - 1), F.lit("")).alias("ahead")))).alias("c"))
              .select("text_key", "c.*", F.floor(F.col("c.at") / block).cast("int").alias("block")))
    chunks = materialize(chunks.repartition("text_key", "at"), "chunks")

    def by_chunk(rows: DataFrame, method: str, arguments: list[str], into: str, kind: pa.DataType, schema: str) -> DataFrame:
        """Call a method of the codec for each chunk."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            call = getattr(_codec(model.value), method)
            for batch in bounded_slices(batches, "body"):
                found = (call(*r) for r in zip(*(batch.column(a).to_pylist() for a in arguments)))
                values = pa.array([f.tobytes() for f in found], kind) if pa.types.is_binary(kind) else id_column(found)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("text_key", "at", "block")), values], ["text_key", "at", "block", into])

        return rows.mapInArrow(run, f"text_key string, at int, block int, {schema}")

    def matrices_of(f: pd.DataFrame) -> list[np.ndarray]:
        return [np.frombuffer(m, dtype=np.int64).reshape(longest, longest) for m in f["matrix"]]

    def combine(f: pd.DataFrame) -> pd.DataFrame:
        matrix = reduce(max_plus, matrices_of(f.sort_values("at")))
        return f[["text_key", "block"]].head(1).assign(matrix=[matrix.tobytes()])

    def score_blocks(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values("block")
        return f[["text_key", "block"]].assign(begin=boundary_scores(matrices_of(f), np.array(_at(0) + [NONE] * (longest - 1))))

    def score_chunks(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values("at")
        return f[["text_key", "at"]].assign(reach=boundary_scores(matrices_of(f), f["begin"].iat[0]))

    def settle(f: pd.DataFrame) -> pd.DataFrame:
        f, state, states = f.sort_values("at"), 0, [0]
        for entries in f["entries"].iloc[::-1]:
            state = int(entries[state])
            states.append(state)
        return f[["text_key", "at"]].assign(entry=states[:0:-1], leaves=states[-2::-1])

    matrices = materialize(by_chunk(chunks, "transfer", ["body", "ahead"], "matrix", pa.binary(), "matrix binary"), "transfers")
    # dealt over many tasks, however few bytes these are
    by_block = matrices.repartition(tasks, "text_key", "block")
    blocks = by_block.groupBy("text_key", "block").applyInPandas(combine, "text_key string, block int, matrix binary") \
        .repartition(tasks, "text_key").groupBy("text_key").applyInPandas(score_blocks, "text_key string, block int, begin array<long>")
    reach = by_block.join(blocks, ["text_key", "block"]).repartition(tasks, "text_key", "block").groupBy("text_key", "block") \
        .applyInPandas(score_chunks, "text_key string, at int, reach array<long>")
    entries = by_chunk(chunks.join(reach, ["text_key", "at"]), "entries", ["body", "ahead", "reach"], "entries", pa.list_(pa.int32()), "entries array<int>")
    states = entries.repartition(tasks, "text_key").groupBy("text_key").applyInPandas(settle, "text_key string, at int, entry int, leaves int")
    encoded = by_chunk(chunks.join(states, ["text_key", "at"]), "encode_chunk", ["body", "ahead", "entry", "leaves"], "ids", pa.list_(pa.int32()), "ids array<int>")
    return (encoded.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("at", "ids"))).alias("all"))
            .select("text_key", F.flatten("all.ids").alias("ids")))


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "ids", chunk: int = CHUNK,
                  block: int = BLOCK) -> DataFrame:
    """Add the piece ids of every text as column ``into``, which replaces one of that name.

    Null and empty texts have no ids.  Equal texts have equal ids.  All rows
    and other columns stay; ``chunk`` and ``block`` change only how the work is divided.
    """
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    giant = F.coalesce(F.length(text) > chunk, F.lit(False))
    schema = docs.withColumn(into, F.array(F.lit(0))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in bounded_slices(batches, text):
            ids = id_column(codec.encode(t.as_py()) for t in batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], schema.names)

    whole = docs.where(~giant).mapInArrow(run, schema)
    prepared = F.concat(F.lit(BLANK), F.replace(F.col(text), F.lit(" "), F.lit(BLANK)))
    keyed = docs.where(giant).select(F.sha2(text, 256).alias("text_key"), prepared.alias("prepared"), F.struct(*docs.columns).alias("row"))
    found = _encode_giants(keyed.select("text_key", "prepared"), shared, chunk, block)
    giants = keyed.join(found, "text_key").select("row.*", F.col("ids").alias(into))
    return whole.unionByName(giants)


def decode_pieces(df: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of the piece ids in ``ids`` as column ``into``; null counts as no ids."""
    df = df.drop(into)
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = df.withColumn(into, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [codec.decode(i.as_py() or []) for i in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    return df.mapInArrow(run, schema)


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding gives back the text.

    ``docs`` has ``doc_id`` and ``text``.
    """
    ids = encode_pieces(docs.select("doc_id", "text"), model)
    return decode_pieces(ids, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"), "ids")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document under the production vocabulary."""
    return encoded(documents(spark, tables_dir), production_model())
