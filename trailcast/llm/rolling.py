"""Vectorised hashing of substrings and word runs inside Arrow batches.

A batch's text column is one contiguous byte buffer, so the hash of any slice
comes from prefix sums in constant time and no per-row Python code is needed.
Work goes through the buffer in tiles of fixed size, so memory is bounded
whatever the length of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Bytes that separate words: the blank and the controls from tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(12, (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        up[0] = down[0] = 1
        _POWERS[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[size]


class SliceHasher:
    """Hashes of slices of one sequence of 64-bit symbols, from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = _powers(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> "SliceHasher":
        return cls(_BYTE_VALUES[data])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of every ``[start, end)``; equal contents give equal hashes wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def grams(self, k: int) -> np.ndarray:
        """Hash of the ``k`` symbols from each position on."""
        n = len(self._sums) - k
        return mix((self._sums[k:] - self._sums[:n]) * self._down[:n] + np.uint64(k))


class TextBuffer(NamedTuple):
    """The texts of a batch end to end; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def text_buffer(column: pa.Array) -> TextBuffer:
    """UTF-8 bytes of a string column without copying rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return TextBuffer(data[offsets[0] : offsets[-1]], offsets - offsets[0])


class WordBuffer(NamedTuple):
    """Byte ranges of all words of a batch; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def word_buffer(text: TextBuffer) -> WordBuffer:
    """Words are maximal runs of bytes other than ASCII white space; none crosses two texts."""
    inside = np.zeros(len(text.data) + 1, dtype=bool)
    np.logical_not(IS_SPACE[text.data], out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = text.offsets[:-1]
    first[cuts] = inside[cuts]
    start = np.flatnonzero(first)
    last = inside.copy()  # the byte after it is white space or belongs to another text
    last[:-1] &= ~inside[1:]
    ends = text.offsets[1:][text.offsets[1:] > 0] - 1
    last[ends] = inside[ends]
    return WordBuffer(start, np.flatnonzero(last) + 1, np.searchsorted(start, text.offsets))


def word_hashes(text: TextBuffer, words: WordBuffer, tile: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word, computed tile by tile."""
    out = np.empty(len(words.start), dtype=np.uint64)
    for lo in range(0, len(words.start), tile // 8):
        hi = min(lo + tile // 8, len(words.start))
        base = words.start[lo]
        hasher = SliceHasher.of_bytes(text.data[base : words.end[hi - 1]])
        out[lo:hi] = hasher.slices(words.start[lo:hi] - base, words.end[lo:hi] - base)
    return out


class Runs(NamedTuple):
    """Runs of consecutive windows that share their anchor, the least-hashed gram inside them.

    ``start`` is the first window's position, ``count`` the number of windows,
    ``anchor`` the hash of the shared gram and ``content`` that of everything
    the run covers.  Equal windows always have equal anchors.
    """

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def anchored_runs(hasher_of, offsets: np.ndarray, window: int, gram: int,
                  tile: int = 1 << 17) -> Iterator[tuple[int, SliceHasher, Runs]]:
    """Cut all windows of a batch into runs with a common anchor.

    ``hasher_of(lo, hi)`` hashes that part of the symbols; ``offsets`` bound the
    texts, which no window crosses.  Yields the tile's first position, its
    hasher and its runs (positions relative to the tile).  A window has about
    ``2 / (window - gram + 2)`` runs per symbol, and a tile's edge may cut a run
    in two, which changes its content but not its anchor.
    """
    total, width = int(offsets[-1]), window - gram + 1
    for lo in range(0, max(total - window + 1, 0), tile):
        hi = min(lo + tile, total - window + 1)
        hasher = hasher_of(lo, hi + window - 1)
        grams = hasher.grams(gram)
        # the least hash in each window, with the position in the low bits
        bits = np.uint64((len(grams)).bit_length())
        least = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        n = hi - lo
        valid = np.ones(n + 1, dtype=bool)
        valid[n] = False
        edges = offsets[np.searchsorted(offsets, lo, "right") : np.searchsorted(offsets, hi + window)] - lo
        for edge in edges.tolist():  # windows that would cross the end of a text
            valid[max(edge - window + 1, 0) : max(edge, 0)] = False
        new = valid[:n].copy()
        new[1:] &= (at[1:] != at[:-1]) | ~valid[: n - 1]
        start = np.flatnonzero(new)
        stop = valid[:n] & (np.append(at[1:] != at[:-1], True) | ~valid[1:])
        count = np.flatnonzero(stop) + 1 - start
        anchor = at[start]
        yield lo, hasher, Runs(start, count, grams[anchor],
                               hasher.slices(start, start + count + window - 1) ^ mix((anchor - start).astype(np.uint64)))


def bounded_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < len(ends):
            hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + size, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi
