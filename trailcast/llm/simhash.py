"""Near-duplicate documents by 64-bit SimHash fingerprints and BK-trees.

Fingerprints within a few differing bits of each other agree wholly on some of
the blocks that their bits are cut into, so each is looked up only among those
that share such blocks.  There, a BK-tree (children keyed by their distance to
the parent) finds all neighbours by following the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.components import connected_components
from trailcast.llm.storage import documents, materialize

#: Seed of the shingle hash.
HASH_SEED = 42
#: Fingerprints in one tree at most; a larger group is cut into several trees that all its members query.
TREE_SIZE = 2048
#: Fingerprints that should share a group on average; more blocks are used for larger corpora.
GROUP_SIZE = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a text; 0 without words.

    A bit is set if more than half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    stops = ends[size - 1 :].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for lo in range(0, len(starts), 1 << 16):  # bounds the memory of very long texts
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[lo : lo + (1 << 16)], stops[lo : lo + (1 << 16)])],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def add_fingerprint(df: DataFrame, shingle: int, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Replace ``text`` by its SimHash as a signed 64-bit number ``into``; null counts as empty."""
    schema = df.drop(text, into).withColumn(into, F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.binary())
            values = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], dtype=np.uint64)
            kept = [batch.column(c) for c in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(values.view(np.int64))], schema.names)

    return df.drop(into).mapInArrow(run, schema)


class HammingTree:
    """BK-tree of 64-bit numbers under Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self._children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        new, at = len(self.values), 0
        while new:
            distance = (value ^ self.values[at]).bit_count()
            child = self._children[at].setdefault(distance, new)
            if child == new:
                break
            at = child
        self.values.append(value)
        self._children.append({})

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of all members that differ in ``radius`` bits or fewer."""
        found, todo = [], [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                found.append(at)
            todo += [child for edge, child in self._children[at].items() if -radius <= edge - distance <= radius]
        return found


def _links_of_group(tree_side: list[int], query_side: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all neighbours of a group, one fewer than the members they connect."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    tree, own = HammingTree(), not query_side
    if not own:
        for value in tree_side:
            tree.add(value)
    for value in tree_side if own else query_side:
        for at in tree.within(value, radius):
            a, b = find(value), find(tree.values[at])
            if a != b:
                root[a] = b
                yield value, tree.values[at]
        if own:
            tree.add(value)


def _block_masks(blocks: int, shared: int) -> list[int]:
    """A mask for each choice of ``shared`` among the ``blocks`` that 64 bits are cut into, as signed numbers."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    return [m - (1 << 64) if m >> 63 else m for m in (sum(c) for c in combinations(single, shared))]


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints, enough to connect all that differ in ``max_bits`` bits or fewer.

    ``prints`` has the one column ``fingerprint`` without repeats.
    """
    count, blocks = prints.count(), max_bits + 1
    while count >> (64 * (blocks - max_bits) // blocks) > GROUP_SIZE and blocks < 2 * max_bits:
        blocks += 1
    masks = _block_masks(blocks, blocks - max_bits)
    members = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("choice", "mask")) \
        .select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
    groups = members.groupBy("choice", "shared").agg(F.count("*").alias("members")).where("members > 1")
    # a group too large for one tree: tree i is queried by part j, for all i <= j
    parts = F.ceil(F.col("members") / F.lit(TREE_SIZE)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (members.join(groups, ["choice", "shared"]).withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("choice", "shared", F.least("own", "other").alias("tree"), F.greatest("own", "other").alias("part"),
                     (F.col("own") > F.col("other")).alias("asks"), "fingerprint"))
    key = ["choice", "shared", "tree", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sides = None, ([], [])
        for batch in batches:
            links = []
            rows = zip(*(batch.column(i).to_pylist() for i in range(6)))
            for *group, asks, value in rows:
                if group != now:
                    links += _links_of_group(*sides, max_bits) if now and (now[2] == now[3] or sides[1]) else []
                    now, sides = group, ([], [])
                sides[asks].append(value & 0xFFFFFFFFFFFFFFFF)
            yield _as_links(links)
        if now and (now[2] == now[3] or sides[1]):
            yield _as_links(list(_links_of_group(*sides, max_bits)))

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long")


def _as_links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (signed number) and ``component_id``,
    the least id that can be reached over fingerprints that differ in
    ``max_bits`` bits or fewer, the document's own included.  Equal texts share
    a fingerprint.  Null and empty texts have fingerprint 0 and are linked like
    others.  Rows without an id get a group but don't name it.  Repeated rows
    stay; an empty table gives an empty result.
    """
    prints = materialize(add_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle), "simhash")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(link_fingerprints(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
