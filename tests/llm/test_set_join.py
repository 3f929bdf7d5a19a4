"""Groups of similar documents against comparing all sets of shingles with each other."""

import random

import numpy as np
import pytest

from tests.llm.rows import corpus, frame
from trailcast.llm import set_join
from trailcast.llm.set_join import links_among, similar_documents


def plain_set(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))) if words else frozenset()


def check(spark, rows, size=5, similarity=85):
    sets = {i: plain_set(t, size) for i, t in rows}
    root = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if a and b and 100 * len(a & b) >= similarity * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if root[j] < root[i]:
                root[i], changed = root[j], True
    docs = frame(spark, rows).selectExpr("text", "doc_id", "'x' as digest", "1 as tokens", "2 as component_id")
    found = similar_documents(docs, size, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}
    return len(set(root.values()))


def near_copies(rng, count, words=60, edits=3):
    """Made-up chains of copies, each of them of an earlier copy with a few words changed."""
    copies = [[f"w{rng.randrange(500)}" for _ in range(words)]]
    while len(copies) < count:
        copy = list(rng.choice(copies))
        for _ in range(rng.randrange(edits)):
            copy[rng.randrange(words)] = f"w{rng.randrange(500)}"
        copies.append(copy)
    return [" ".join(c) for c in copies]


@pytest.mark.parametrize("size,similarity", [(5, 85), (2, 60)])
def test_groups_are_those_of_a_plain_search(spark, size, similarity):
    rng = random.Random(size)
    texts = [t for _ in range(6) for t in near_copies(rng, 12)] + [t for _, t in corpus()]
    assert check(spark, [(5 * i - 40, t) for i, t in enumerate(texts)], size, similarity) > 20


def test_large_nodes_branch_and_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_join, "NODE_SETS", 16)
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(25))  # all texts share it, few are near copies
    texts = [f"{passage} {' '.join(rng.choices('abcdefgh', k=12))}" for _ in range(60)] + near_copies(rng, 60, words=80, edits=4)
    assert check(spark, list(enumerate(texts))) > 60


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (3, text), (3, text), (2, text.upper()), (None, None), (4, " "), (5, " ")]
    found = [tuple(r) for r in similar_documents(frame(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted([(None, 3, 2), (3, 3, 2), (3, 3, 2), (2, 3, 2), (None, 0, None), (4, 0, 4), (5, 0, 5)], key=str)
    assert similar_documents(frame(spark, [])).collect() == []


def test_links_connect_all_that_are_similar():
    sets = [np.arange(i, i + 40, dtype=np.uint64) for i in range(0, 60, 3)] + [np.arange(900, 905, dtype=np.uint64)]
    links = list(links_among(sets, 85))
    assert len(links) == 19 and all(abs(i - j) == 1 and 20 not in (i, j) for i, j in links)
