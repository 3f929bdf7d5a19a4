"""SimHash groups against comparing all fingerprints with each other."""

import random

import xxhash

from tests.llm.rows import corpus, frame
from trailcast.llm import simhash
from trailcast.llm.simhash import HammingTree, near_duplicates


def plain_fingerprint(text, shingle=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints, radius):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def check(spark, rows, radius=4):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = least_reachable(prints, radius)
    found = near_duplicates(frame(spark, rows), max_bits=radius).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups


def near_copies(count, seed=5):
    rng = random.Random(seed)
    base = [f"word{rng.randrange(500)}" for _ in range(150)]
    rows = []
    for i in range(count):
        words = list(base)
        words[rng.randrange(len(words))] = f"Changed{i}"
        rows.append((1000 - i, " ".join(words)))
    return rows


def test_groups(spark):
    check(spark, corpus(1) + near_copies(60))


def test_groups_larger_than_a_tree(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 4)
    monkeypatch.setattr(simhash, "GROUP_SIZE", 1)
    check(spark, near_copies(60))


def test_rows_without_id_and_no_rows(spark):
    found = near_duplicates(frame(spark, [(None, "a b"), (5, "a b"), (5, "a b"), (9, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 5), (5, 5), (5, 5), (9, 9)]
    assert near_duplicates(frame(spark, [])).count() == 0


def test_tree_finds_all_within_the_radius():
    rng = random.Random(3)
    values = [rng.getrandbits(12) for _ in range(300)]
    tree = HammingTree()
    for v in values:
        tree.add(v)
    for query in values[:40]:
        assert sorted(tree.within(query, 2)) == [i for i, v in enumerate(values) if (v ^ query).bit_count() <= 2]
