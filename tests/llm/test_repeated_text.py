"""Removal of repeated bytes and word passages against brute force."""

import re

import pytest

from tests.llm.rows import corpus, frame
from trailcast.llm.repeated_bytes import remove_repeated_bytes
from trailcast.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def uncovered(sequences, window, across_texts):
    """What stays of each sequence, in order of id, by comparing every window with all earlier ones."""
    seen, out = set(), {}
    for key, symbols in sorted(sequences.items()):
        gone, own = [False] * len(symbols), set()
        for at in range(len(symbols) - window + 1):
            part = tuple(symbols[at:at + window])
            if part in seen or (not across_texts and part in own):
                gone[at:at + window] = [True] * window
            own.add(part)
        seen |= own
        out[key] = gone
    return out


@pytest.mark.parametrize("window, seed", [(100, 1), (100, 2), (12, 3), (1, 4)])
def test_bytes(spark, window, seed):
    rows = corpus(seed)
    texts = {i: (t or "").encode() for i, t in rows}
    gone = uncovered(texts, window, across_texts=False)
    found = {r.doc_id: r for r in remove_repeated_bytes(frame(spark, rows), window).collect()}
    assert found.keys() == texts.keys()
    for i, raw in texts.items():
        assert found[i].n_bytes == len(raw)
        assert bytes(found[i].kept) == bytes(b for b, g in zip(raw, gone[i]) if not g)
        removed = [at for s in found[i].spans for at in range(s.begin, s.end)]
        assert removed == [at for at, g in enumerate(gone[i]) if g]
        assert all(a.end < b.begin for a, b in zip(found[i].spans, found[i].spans[1:]))


@pytest.mark.parametrize("window, seed", [(13, 1), (13, 2), (3, 3), (1, 4)])
def test_passages(spark, window, seed):
    rows = corpus(seed)
    words = {i: WORD.findall((t or "").encode()) for i, t in rows}
    gone = uncovered(words, window, across_texts=True)
    found = {r.doc_id: r for r in remove_repeated_passages(frame(spark, rows), window).collect()}
    assert found.keys() == words.keys()
    for i, own in words.items():
        assert found[i].n_words == len(own)
        assert found[i].kept == b" ".join(w for w, g in zip(own, gone[i]) if not g).decode()


def test_many_texts_with_one_common_passage(spark):
    common = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{i} {i * i} {common} end{i % 7}") for i in range(400)]
    texts = {i: t.encode() for i, t in rows}
    gone = uncovered(texts, 100, across_texts=False)
    for r in remove_repeated_bytes(frame(spark, rows)).collect():
        assert bytes(r.kept) == bytes(b for b, g in zip(texts[r.doc_id], gone[r.doc_id]) if not g)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_rows_without_id_repeated_rows_and_no_rows(spark, remove):
    text = " ".join(f"w{i}" for i in range(50))
    found = remove(frame(spark, [(None, text), (3, text), (3, text), (4, text)])).collect()
    kept = sorted((r.doc_id or 0, len(r.kept) > 0) for r in found)
    assert kept == [(0, True), (3, True), (3, True), (4, False)]
    assert remove(frame(spark, [])).count() == 0
