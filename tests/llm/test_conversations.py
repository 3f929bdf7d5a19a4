"""Conversation repair against trying all sequences of edits."""

import hashlib
import random
from itertools import product

import pytest

from trailcast.llm import conversations
from trailcast.llm.conversations import Audits, audit_conversations, cheapest_audits, repaired_digests, repaired_turns

SCHEMA = "note string, conv_id long, text string, role string, turn long, content int"
#: Made up for these tests: role and text of turns, sound and faulty.
TURNS = [("user", "Why?"), ("assistant", "So."), ("user", "Go on"), ("assistant", " \n"), ("system", "Be brief."), (None, "Hm."),
         ("user", None), ("user", "Why? \t"), ("assistant", "So!"), ("tool", "4."), ("", "x.")]


def sound(roles):
    rest = roles[1:] if roles[:1] == "s" and len(roles) > 1 else roles
    return rest == "ua" * (len(rest) // 2)


def plain_repair(rows):
    """Cost, audit and turns of the best of all edits with up to two insertions at each place."""
    best = None
    faults, seen = [], set()
    for role, text in rows:
        bare = text.rstrip(conversations.BLANKS)
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    for letters in product("DKua", repeat=len(rows)):
        if any(f in ("b", "d") and e != "D" for e, f in zip(letters, faults) if f):
            continue
        cost = sum({"D": 2, "K": 0}.get(e, 1) + (5 if f == "t" and e != "D" else 0) for e, f in zip(letters, faults))
        for added in product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
            total = cost + 5 * sum(map(len, added))
            if best and total > best[0]:
                continue
            turns, audit = [], ""
            for new, e, (role, text) in zip(added, [*letters, None], [*rows, (None, None)]):
                turns += [(conversations.ROLES[r], "") for r in new]
                audit += "I" * len(new) + {None: "", "u": "R", "a": "R"}.get(e, e)
                turns += [(role if e == "K" else conversations.ROLES[e], text)] if e and e != "D" else []
            if sound("".join(r[:1] or "-" for r, _ in turns)):
                best = min(best or (total, audit, turns), (total, audit, turns))
    return best, faults


@pytest.mark.parametrize("segment", [2, 10_000])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    rng = random.Random(segment)
    rows, expected = [], {}
    for conv in [None, *range(40)]:
        turns = rng.choices(TURNS, k=rng.randrange(1, 5))
        numbers = sorted(rng.sample(range(9), len(turns)))
        if conv == 3:
            turns, numbers = [TURNS[0]] * 3 + [TURNS[1]], [None, 4, 4, 9]
        rows += [("n", conv, text, role, at, 1) for at, (role, text) in zip(numbers, turns)]
        filled = [(" " if r is None else r, " " if t is None else t) for r, t in turns]
        (cost, audit, repaired), faults = plain_repair(filled)
        known = [n for n in numbers if n is not None]
        initials = [r[:1] for r, _ in filled]
        expected[conv] = (max(known) - min(known) + 1 - len(set(known)), faults.count("b"), faults.count("d"), faults.count("t"),
                          sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, repaired)
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    audits = audit_conversations(frame).cache()
    assert audits.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r[0]: tuple(r[1:]) for r in audits.collect()} == {c: e[:-1] for c, e in expected.items()}
    texts = {}
    for conv, turn, role, text in sorted(map(tuple, repaired_turns(frame, audits).collect()), key=lambda r: (r[0] or -1, r[1])):
        texts.setdefault(conv, []).append((role, text))
        assert turn == len(texts[conv]) - 1
    assert texts == {c: e[-1] for c, e in expected.items() if e[-1]}
    digests = dict(map(tuple, repaired_digests(frame, audits).collect()))
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in e[-1]).encode()).hexdigest() for c, e in expected.items()}


def test_no_turns_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    audits = audit_conversations(nothing)
    assert audits.collect() == repaired_turns(nothing, audits).collect() == repaired_digests(nothing, audits).collect() == []


def test_insertions_are_found_when_they_are_cheap(monkeypatch):
    monkeypatch.setattr(conversations, "INSERT_COST", 1)
    assert cheapest_audits([("s", None), ("a", None)])["a"] == (1, "KIK")
    assert cheapest_audits([("u", None), ("u", None)])["a"] == (1, "KR")


@pytest.mark.parametrize("collide", [False, True])
def test_audits_are_ordered_by_their_letters(collide):
    rng = random.Random(5)
    audits, nodes = Audits(), [0]
    for _ in range(300):
        nodes.append(audits.extend(rng.choice(nodes[-40:]), rng.choice("DIKR")))
    if collide:  # all different beginnings look alike
        audits._hash = [0] * len(audits._hash)
    for a, b in (rng.choices(nodes, k=2) for _ in range(3000)):
        assert audits.precedes(a, b) == (audits.text(a) < audits.text(b))
