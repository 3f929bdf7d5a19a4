"""Finding every window of a corpus that also starts earlier.

A row for each window would be many times the corpus, so windows travel in
runs: neighbours with the same least-hashed gram inside them, their anchor.
Equal windows have equal anchors.  Runs are sorted by anchor and content:

* a run whose whole content came before is repeated with all its windows;
* where one anchor has different contents, the first run of each is taken
  apart, and its single windows are sorted in a second pass.

Both passes stream through sorted partitions with constant memory.  Each batch
first settles what it can by itself, so that a passage in very many documents
sends one row for each batch, not for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.llm.rolling import SliceHasher, TextBuffer, anchored_runs, bounded_slices, mix, text_buffer, word_buffer, word_hashes
from trailcast.llm.storage import materialize

#: An anchor with more contents than this in one batch is taken apart there, without a row for each at the anchor.
MANY_CONTENTS = 64
_PLAIN, _REPEATED, _APART, _MARK = range(4)
_ROW = "core long, content long, id long, start int, count int, kind int"


class Symbols(NamedTuple):
    """A batch's texts as symbols: where each text begins, and hashes of parts."""

    offsets: np.ndarray
    hasher_of: Callable[[int, int], SliceHasher]


def byte_symbols(text: TextBuffer) -> Symbols:
    """Every byte is a symbol."""
    return Symbols(text.offsets, lambda lo, hi: SliceHasher.of_bytes(text.data[lo:hi]))


def word_symbols(text: TextBuffer) -> Symbols:
    """Every word is a symbol."""
    words = word_buffer(text)
    hashes = word_hashes(text, words)
    return Symbols(words.offsets, lambda lo, hi: SliceHasher(hashes[lo:hi]))


class Windows(NamedTuple):
    """What counts as a repeated window.

    ``size`` symbols make a window and ``gram`` an anchor.  With
    ``across_texts``, only windows of documents with a smaller id count as
    earlier, else also those further up in the same document.
    """

    symbols: Callable[[TextBuffer], Symbols]
    size: int
    gram: int
    across_texts: bool

    def later(self, ids, starts, first_ids, first_starts) -> np.ndarray:
        return ids != first_ids if self.across_texts else (ids != first_ids) | (starts != first_starts)


def _settled_rows(kind: Windows, core, content, ids, starts, counts) -> pa.RecordBatch:
    """Rows of one batch for the sort, with what the batch itself decides already marked."""
    order = np.lexsort((starts, ids))
    core, content, ids, starts, counts = (a[order] for a in (core, content, ids, starts, counts))
    _, first, group = np.unique(core ^ mix(content), return_index=True, return_inverse=True)
    state = np.where(kind.later(ids, starts, ids[first[group]], starts[first[group]]), _REPEATED, _PLAIN)
    anchors, contents = np.unique(core[first], return_counts=True)
    crowded = anchors[contents > MANY_CONTENTS]
    if len(crowded):
        state[(state == _PLAIN) & np.isin(core, crowded)] = _APART
    # settled rows are dealt evenly; a mark at the anchor tells other batches that contents differ
    settled = state != _PLAIN
    spread = mix(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + starts.astype(np.uint64))
    core, content = np.where(settled, spread, core), np.where(settled, spread, content)
    marks = len(crowded)
    columns = [np.concatenate((core, crowded)).view(np.int64), np.concatenate((content, np.zeros(marks, np.uint64))).view(np.int64),
               np.concatenate((ids, np.zeros(marks, np.int64))), np.concatenate((starts, np.zeros(marks, np.int64))).astype(np.int32),
               np.concatenate((counts, np.zeros(marks, np.int64))).astype(np.int32),
               np.concatenate((state, np.full(marks, _MARK))).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "content", "id", "start", "count", "kind"])


def _cut_into_runs(kind: Windows) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", 16 << 20):
            ids, found = batch.column("id").to_numpy(), []
            symbols = kind.symbols(text_buffer(batch.column("text")))
            for lo, _, runs in anchored_runs(symbols.hasher_of, symbols.offsets, kind.size, kind.gram):
                at = runs.start + lo
                text = np.searchsorted(symbols.offsets, at, "right") - 1
                found.append((runs.anchor, runs.content, ids[text], at - symbols.offsets[text], runs.count))
            if found:
                yield _settled_rows(kind, *map(np.concatenate, zip(*found)))

    return run


def _cut_into_windows(kind: Windows, tile: int = 1 << 17) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            symbols = kind.symbols(text_buffer(batch.column("text")))
            at, of = _absolute(batch, symbols.offsets)
            counts = _flat(batch, "counts")
            starts = np.repeat(at - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            order = np.argsort(starts, kind="stable")
            starts, of = starts[order], np.repeat(of, counts)[order]
            hashes = np.empty(len(starts), dtype=np.uint64)
            for lo in range(0, int(symbols.offsets[-1]), tile):
                a, b = np.searchsorted(starts, (lo, lo + tile))
                if a < b:
                    inside = starts[a:b] - lo
                    hashes[a:b] = symbols.hasher_of(lo, min(lo + tile + kind.size, int(symbols.offsets[-1]))).slices(inside, inside + kind.size)
            if len(starts):
                yield _settled_rows(kind, hashes, hashes, batch.column("id").to_numpy()[of], starts - symbols.offsets[of],
                                    np.ones(len(starts), dtype=np.int64))

    return run


def _flat(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _absolute(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position in the batch of every listed start, and the row that lists it."""
    sizes = batch.column("starts").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    of = np.repeat(np.arange(batch.num_rows), sizes)
    return _flat(batch, "starts") + offsets[of], of


def _judge(kind: Windows) -> Callable:
    """Stream over rows sorted by core, content, id and start.

    Yields repeated rows, and (``repeated`` false) first ones whose core has other contents too.
    """

    def out(ids, starts, counts, repeated) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(starts), pa.array(counts), pa.array(repeated)],
                                          ["id", "start", "count", "repeated"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core = content = first_id = first_start = None
        differs, held = False, []  # of the core that the last batch ended in
        for batch in batches:
            if not batch.num_rows:
                continue
            c, t, ids, starts, counts, state = (batch.column(i).to_numpy() for i in range(6))
            new_core = np.append(core is None or c[0] != core, c[1:] != c[:-1])
            new = new_core | np.append(content is None or t[0] != content, t[1:] != t[:-1])
            group, section = np.cumsum(new_core), np.cumsum(new)
            firsts = np.append(first_id or 0, ids[new]), np.append(first_start or 0, starts[new])
            repeated = kind.later(ids, starts, firsts[0][section], firsts[1][section]) | (state == _REPEATED)
            contents = np.bincount(group, new)
            many = contents >= 2
            many[0] = differs or contents[0] >= 1
            if held and group[0] == 0 and many[0]:
                yield from held
            if group[-1] > 0 or many[0]:
                held = []
            apart = ~repeated & (many[group] | (state == _APART)) & (state != _MARK)
            wait = ~repeated & ~apart & (group == group[-1]) & (state == _PLAIN)
            told = repeated | apart
            yield out(ids[told], starts[told], counts[told], repeated[told])
            if wait.any():
                held.append(out(ids[wait], starts[wait], counts[wait], repeated[wait]))
            core, content, differs = c[-1], t[-1], bool(many[group[-1]])
            first_id, first_start = firsts[0][section[-1]], firsts[1][section[-1]]

    return run


def _sorted_out(rows: DataFrame, kind: Windows) -> DataFrame:
    return rows.repartition("core").sortWithinPartitions("core", "content", "id", "start") \
        .mapInArrow(_judge(kind), "id long, start int, count int, repeated boolean")


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs")) \
        .select("id", F.col("runs.start").alias("starts"), F.col("runs.count").alias("counts"))


def repeated_windows(docs: DataFrame, kind: Windows) -> DataFrame:
    """Runs of repeated windows by document, from rows ``(id, text)``.

    Returns ``id``, ``starts`` and ``counts``: ``counts[i]`` windows from symbol
    ``starts[i]`` on also start earlier.  Documents without any are absent.
    """
    runs = materialize(_sorted_out(docs.mapInArrow(_cut_into_runs(kind), _ROW), kind), "repeated-runs")
    apart = docs.join(_by_document(runs.where("not repeated")), "id")
    windows = materialize(_sorted_out(apart.mapInArrow(_cut_into_windows(kind), _ROW), kind), "repeated-windows")
    return _by_document(runs.where("repeated").union(windows.where("repeated")).select("id", "start", "count"))


def covered(batch: pa.RecordBatch, offsets: np.ndarray, size: int) -> np.ndarray:
    """Which symbols of a batch lie in its repeated windows; a window past the end of its text is cut off."""
    at, of = _absolute(batch, offsets)
    ends = np.minimum(at + _flat(batch, "counts") + size - 1, offsets[of + 1])
    steps = np.bincount(np.minimum(at, ends), minlength=offsets[-1] + 1) - np.bincount(ends, minlength=offsets[-1] + 1)
    return np.cumsum(steps[:-1]) > 0
