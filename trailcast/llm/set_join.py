"""Near-duplicate documents by the similarity of their sets of word shingles.

Sets are dealt into trees.  A tree's branches are chosen by minwise tokens, the
shingles that come first under a random order: similar sets mostly share such
a token and take the same branch, others part.  A node with many sets branches
again, by two more tokens, as long as that halves it.  In each final node all
sets are compared, first by sketches, then in full.  Two sets at the
limit of similarity meet in one tree with a probability of about 0.8, so
that eight independent trees miss two in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.components import connected_components
from trailcast.llm.rolling import SliceHasher, TextBuffer, bounded_slices, mix, text_buffer, word_buffer, word_hashes
from trailcast.llm.storage import documents, materialize

#: Words in a shingle, and the least similarity of linked sets in percent.
SHINGLE, SIMILARITY = 5, 85
#: Trees, how often each can branch, and the tokens it uses: one at first, then two each time.
TREES, LEVELS = 8, 4
TOKENS = 2 * LEVELS - 1
#: Sets and shingles that one task compares at a time.  Larger nodes that don't branch are compared in blocks.
NODE_SETS, NODE_SHINGLES = 2048, 4_000_000

_rng = np.random.default_rng(7)
_SEEDS = _rng.integers(1 << 63, size=TREES * TOKENS, dtype=np.uint64)
_FACTORS = _rng.integers(1 << 63, size=TREES * TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """Hashes of each text's distinct shingles, ascending.

    Words are bounded by ASCII white space, and their letters A to Z are
    lower-cased.  A text of fewer words is one shingle, one without words has none.
    """
    data, offsets = text_buffer(texts)
    text = TextBuffer(data + np.uint8(32) * ((data >= 65) & (data <= 90)), offsets)
    words = word_buffer(text)
    hashes = word_hashes(text, words)
    for lo, hi in pairwise(words.offsets.tolist()):
        yield np.unique(SliceHasher(hashes[lo:hi]).grams(min(shingle, hi - lo))) if hi > lo else hashes[:0]


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """The first shingle of a set under each of several random orders, as a 32-bit number."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for lo in range(0, len(hashes), 4096):
        least = np.minimum(least, ((hashes[lo : lo + 4096, None] ^ _SEEDS) * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def describe_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``digest`` and ``tokens`` of every document's set."""
    keyed = docs.select("doc_id", F.md5("text").alias("text_key"), "text")
    schema = keyed.select("doc_id", "text_key", F.lit(0).cast("long").alias("n_shingles"), F.lit("").alias("digest"), F.lit(b"").alias("tokens")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            sizes, digests, tokens = [], [], []
            for hashes in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_hexdigest(hashes.tobytes()))
                tokens.append(minwise_tokens(hashes).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                                              pa.array(digests, pa.string()), pa.array(tokens, pa.binary())], schema.names)

    return keyed.mapInArrow(run, schema)


def final_nodes(sets: DataFrame) -> DataFrame:
    """Which sets meet in which nodes: ``node``, ``set_id``, and the node's ``members`` and ``shingles``.

    A node is final if one task can compare it, or if it didn't halve when it
    branched, as groups of near copies do.
    """
    def token(i: int, tree: int):
        return F.substring("tokens", 4 * (i * TREES + tree) + 1, 4)

    trees = [F.struct(F.xxhash64(F.lit(t), token(0, t)).alias("node"), F.array(*[token(i, t) for i in range(1, TOKENS)]).alias("further"))
             for t in range(TREES)]
    at = sets.select("set_id", "n_shingles", F.lit(None).cast("long").alias("before"), F.inline(F.array(*trees)))
    found = []
    for level in range(LEVELS):
        sizes = at.groupBy("node").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles")).where("members > 1")
        met = materialize(at.join(sizes, "node"), "nodes")
        fits = (F.col("members") <= NODE_SETS) & (F.col("shingles") <= NODE_SHINGLES)
        final = fits | F.coalesce(2 * F.col("members") > F.col("before"), F.lit(False)) | F.lit(level == LEVELS - 1)
        found.append(met.where(final).select("node", "set_id", "members", "shingles"))
        large = met.where(~final)
        if large.isEmpty():
            break
        branches = F.posexplode(F.slice("further", 2 * level + 1, 2)).alias("branch", "token")
        at = large.select("set_id", "n_shingles", "node", "further", F.col("members").alias("before"), branches) \
            .select("set_id", "n_shingles", "before", F.xxhash64("node", "branch", "token").alias("node"), "further")
    return reduce(DataFrame.union, found)


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group from sorted rows whose first ``keys`` columns, whole numbers, name the group."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = np.stack([batch.column(i).to_numpy() for i in range(keys)], axis=1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for lo, hi in pairwise(cuts):
            now = tuple(names[lo].tolist())
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def similar_sketches(tokens: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Positions of the rows that are connected by ``least`` equal tokens or more; rows by themselves are left out."""
    left = np.arange(len(tokens))
    while len(left) > 1:
        reached, todo, left = [], left[:1], left[1:]
        while len(todo):
            reached.append(todo[0])
            near = np.count_nonzero(tokens[left] == tokens[todo[0]], axis=1) >= least
            todo, left = np.concatenate((todo[1:], left[near])), left[~near]
        if len(reached) > 1:
            yield np.array(reached)


def clusters(nodes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Sets of a node that can be similar by their sketches: ``cluster`` and ``set_id``.

    Sets of the least similarity share fewer tokens than are asked for once in
    ten thousand million cases.  Equal clusters of several trees become one.
    """
    share, count = similarity / 100, TREES * TOKENS
    least = math.floor(count * share - 6.5 * math.sqrt(count * share * (1 - share)))
    # blocks of a large node: each pair of blocks is a node of its own
    blocks = F.least("members", F.ceil(F.greatest(2 * F.col("members") / NODE_SETS, 2 * F.col("shingles") / NODE_SHINGLES)))
    fits = (F.col("members") <= NODE_SETS) & (F.col("shingles") <= NODE_SHINGLES)
    dealt = (nodes.withColumn("blocks", F.when(fits, 1).otherwise(blocks)).withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", F.least("own", "other").alias("block"), F.greatest("own", "other").alias("beside"), "set_id"))
    key = ["node", "block", "beside"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ids = [], []
        for group in _groups(batches, len(key)):
            members = group["set_id"].to_numpy()
            tokens = np.frombuffer(b"".join(group["tokens"].to_pylist()), dtype=np.uint32).reshape(len(members), -1)
            for found in similar_sketches(tokens, least):
                cluster = np.sort(members[found])
                names.append(np.full(len(cluster), xxhash.xxh64_intdigest(cluster.tobytes()), dtype=np.uint64).view(np.int64))
                ids.append(cluster)
            if len(ids) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(np.concatenate(ids))], ["cluster", "set_id"])
                names, ids = [], []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(np.concatenate(ids))], ["cluster", "set_id"])

    rows = dealt.join(sets.select("set_id", "tokens"), "set_id").select(*key, "set_id", "tokens")
    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "cluster long, set_id long").distinct()


def links_among(sets: list[np.ndarray], similarity: int) -> Iterator[tuple[int, int]]:
    """Positions of similar sets, enough to connect all that are linked.

    Each set is compared in full with all others, those with the most common
    shingles first, until everything is connected.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.add.reduceat(counts[codes], starts) / sizes
    label, marked = np.arange(len(sets)), np.zeros(len(counts), dtype=bool)
    for i in np.argsort(-common, kind="stable").tolist():
        others = np.flatnonzero(label != label[i])
        if not len(others):
            return
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)[others]
        marked[own] = False
        for j in others[100 * shared >= similarity * (sizes[i] + sizes[others] - shared)].tolist():
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                yield i, j


def link_sets(docs: DataFrame, sets: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Links ``a`` and ``b`` between ids of similar sets, enough to connect all that are linked."""
    met = materialize(clusters(final_nodes(sets), sets, similarity), "clusters")
    # each set's text comes from the document that stands for it
    needed = met.select("set_id").distinct().join(sets.select("set_id", "first.*"), "set_id")
    texts = docs.withColumn("text_key", F.md5("text")).alias("d").join(
        needed.alias("n"), F.expr("d.doc_id <=> n.doc_id and d.text_key = n.text_key")).select("set_id", "text").dropDuplicates(["set_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for group in _groups(batches, 1):
            ids = group["set_id"].to_pylist()
            sets = [s for chunk in group["text"].chunks for s in shingle_sets(chunk, shingle)]
            links += [(ids[i], ids[j]) for i, j in links_among(sets, similarity)]
            if len(links) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*links)], ["a", "b"])
                links = []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*links)], ["a", "b"])

    return met.join(texts, "set_id").select("cluster", "set_id", "text").repartition("cluster").sortWithinPartitions("cluster") \
        .mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of shingles and group of every document.

    Two documents are linked if their sets' intersection is ``similarity``
    percent or more of their union.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the least id that can be reached over links, the
    document's own included.  Null and blank texts have no shingles and are
    linked with nothing.  Rows without an id get a group but don't name it.
    Repeated rows stay; an empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    described = materialize(describe_sets(docs, shingle), "shingle-sets")
    distinct = described.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("tokens").alias("tokens"))
    sets = materialize(distinct.withColumn("set_id", F.monotonically_increasing_id()), "distinct-sets")
    roots = connected_components(link_sets(docs, sets, shingle, similarity))
    rooted = sets.select("digest", "n_shingles", "first_id", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return described.join(named.select("digest", "n_shingles", "component_id"), ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by its shingles, and whether it is the one that stays."""
    found = similar_documents(documents(spark, tables_dir))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
