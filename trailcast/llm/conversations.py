"""Repair of conversations whose turns are empty, repeated, cut off or out of order.

A sound conversation has an optional system turn and then user and assistant
turns by turns.  Every turn is kept (K), given the other role (R) or deleted
(D), and empty turns can be inserted (I); the letters of these edits are the
conversation's audit.  The cheapest audit is found turn by turn, for each role
that a conversation can have reached.  Audits with a common beginning share it
as linked nodes, and equally cheap ones are compared from the first letter in
which they differ, which their ancestors at distances of powers of two lead to.

Conversations are worked on in segments.  Each yields the cheapest audit from
every role before it to every role after it, and these are joined up in order,
so that one very long conversation spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.llm.storage import materialize

#: Costs of the edits, and what a turn that breaks off costs beside them unless it is deleted.
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Faults; turns with one of the first two must go.
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Roles are known by their first letter.  Which can follow which, at the start (empty) and later:
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: A conversation may end like this.
ENDS = ("", "a")
#: Turns in a segment at most.
SEGMENT = 10_000
BLANKS = " \t\n\x0b\f\r"


class Audits:
    """Sequences of edits that share their beginnings; each is named by the node of its last letter."""

    def __init__(self) -> None:
        self._letter, self._depth, self._hash = [""], [0], [0]
        self._up: list[list[int]] = [[]]  # ancestors at distances 1, 2, 4 and so on

    def extend(self, node: int, letter: str) -> int:
        up, k = [node], 0
        while k < len(self._up[up[k]]):
            up.append(self._up[up[k]][k])
            k += 1
        self._letter.append(letter)
        self._depth.append(self._depth[node] + 1)
        self._hash.append((self._hash[node] * 1_000_003 + ord(letter)) % ((1 << 61) - 1))
        self._up.append(up)
        return len(self._letter) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self._letter[node])
            node = self._up[node][0]
        return "".join(reversed(letters))

    def _same(self, a: int, b: int) -> bool:
        """Whether sequences of equal hash are equal: they are once they meet in a node."""
        while a != b:
            if self._letter[a] != self._letter[b]:
                return False
            a, b = self._up[a][0], self._up[b][0]
        return True

    def precedes(self, a: int, b: int) -> bool:
        """Whether ``a`` comes before ``b`` in order of their letters."""
        x, y = a, b
        for k in reversed(range(max(len(self._up[x]), len(self._up[y])))):  # to the same depth
            if self._depth[x] - (1 << k) >= self._depth[y]:
                x = self._up[x][k]
            if self._depth[y] - (1 << k) >= self._depth[x]:
                y = self._up[y][k]
        if self._hash[x] == self._hash[y] and self._same(x, y):  # one begins with the other
            return self._depth[a] < self._depth[b]
        for k in reversed(range(len(self._up[x]))):
            if k < len(self._up[x]) and self._hash[self._up[x][k]] != self._hash[self._up[y][k]]:
                x, y = self._up[x][k], self._up[y][k]
        if self._letter[x] != self._letter[y] and self._same(self._up[x][0], self._up[y][0]):
            return self._letter[x] < self._letter[y]
        return self.text(a) < self.text(b)  # hashes of different beginnings collided


def edits(reached: str, initial: str, fault: str | None) -> Iterator[tuple[str, int, str]]:
    """Letter, cost and role reached of all that can be done with a turn."""
    yield "D", DELETE_COST, reached
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial and initial in NEXT[reached]:
            yield "K", extra, initial
        yield "R", RENAME_COST + extra, NEXT[reached][-1]


def cheapest_audits(turns: Iterable[tuple[str, str | None]], start: str = "") -> dict[str, tuple[int, str]]:
    """Cost and audit of the best way from ``start`` to each role after ``turns`` of ``(initial, fault)``.

    Of equally cheap audits, the first in order of letters counts.
    """
    audits = Audits()
    best = {start: (0, 0)}

    def improve(ways: dict, to: str, cost: int, node: int, letter: str) -> None:
        if to not in ways or cost < ways[to][0]:
            ways[to] = cost, audits.extend(node, letter)
        elif cost == ways[to][0] and audits.precedes(new := audits.extend(node, letter), ways[to][1]):
            ways[to] = cost, new

    def with_inserted(ways: dict) -> dict:
        for before in ("", "s", "a", "u"):  # an inserted user turn can be followed by an inserted answer
            if before in ways:
                improve(ways, NEXT[before][-1], ways[before][0] + INSERT_COST, ways[before][1], "I")
        return ways

    for initial, fault in turns:
        ways: dict[str, tuple[int, int]] = {}
        for reached, (cost, node) in with_inserted(best).items():
            for letter, more, to in edits(reached, initial, fault):
                improve(ways, to, cost + more, node, letter)
        best = ways
    return {to: (cost, audits.text(node)) for to, (cost, node) in with_inserted(best).items()}


def _contents(turns: DataFrame) -> DataFrame:
    """The columns that count, and an order among rows of the same turn that depends on them alone."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumn("content", F.md5(F.concat_ws("\0", "role", "text")))


def _own_fault(text: Column) -> Column:
    """What is wrong with a text by itself."""
    bare = F.rtrim(text, F.lit(BLANKS))
    return F.when(bare == "", BLANK).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED)


_SEGMENT_FIELDS = [("part", pa.int32()), ("number", pa.int32()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                   ("truncated", pa.int64()), ("illegal", pa.int64()), ("first_initial", pa.string()), ("last_initial", pa.string()),
                   ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("ways", pa.map_(pa.string(), pa.string()))]
_SEGMENT_TYPE = ("part int, number int, gaps long, blank long, duplicate long, truncated long, illegal long, first_initial string, "
                 "last_initial string, first_turn long, last_turn long, ways map<string,string>")


def _missing(earlier: int | None, later: int | None) -> int:
    return later - earlier - 1 if None not in (earlier, later) and later > earlier else 0


def _broken(earlier: str, later: str) -> int:
    return int(not (later and earlier in ROLES | {"s": ""} and later in NEXT[earlier]))


def _summary(turns: list[tuple[int | None, str, str | None]], starts: Iterable[str]) -> dict:
    """What the other segments and the report need of a segment of ``(turn, initial, fault)``."""
    faults, pairs = Counter(f for _, _, f in turns), list(zip(turns, turns[1:]))
    ways = {f"{start}>{to}": f"{cost}:{audit}" for start in starts
            for to, (cost, audit) in cheapest_audits([t[1:] for t in turns], start).items()}
    return {"gaps": sum(_missing(a[0], b[0]) for a, b in pairs), **{f: faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": sum(_broken(a[1], b[1]) for a, b in pairs), "first_initial": turns[0][1], "last_initial": turns[-1][1],
            "first_turn": turns[0][0], "last_turn": turns[-1][0], "ways": list(ways.items())}


def _join_up(segments: list[dict]) -> dict:
    """Report on a conversation from its segments in order."""
    total, best, before = Counter(), {"": (0, "")}, None
    for s in segments:
        total.update({k: s[k] for k in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal")})
        if before:
            total["gaps"] += _missing(before["last_turn"], s["first_turn"])
            total["illegal"] += _broken(before["last_initial"], s["first_initial"])
        ways: dict[str, tuple[int, str]] = {}
        for key, way in s["ways"]:
            start, to = key.split(">")
            if start in best:
                cost, audit = way.split(":")
                new = best[start][0] + int(cost), best[start][1] + audit
                ways[to] = min(ways.get(to, new), new)
        best, before = ways, s
    cost, audit = min(best[e] for e in ENDS if e in best)
    return {k: total[k] for k in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal")} | {"cost": cost, "audit": audit}


def _rows(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[tuple]:
    for batch in batches:
        for lo in range(0, batch.num_rows, size):
            yield from zip(*(c.to_pylist() for c in batch.slice(lo, size).columns))


def _as_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    play no part.  Turns without a number come first.  Rows with the same
    number follow in an order that depends on their contents alone.  A null role or text counts as
    one blank.  Returns a row for each ``conv_id`` (null ones make one
    conversation) with ``gaps`` in the numbers, turns that are ``blank``,
    ``duplicate`` or ``truncated`` (the first that holds), ``illegal``
    successions of roles, and ``cost`` and ``audit`` of the repair.
    """
    contents = _contents(turns)
    repeated = contents.groupBy("conv_id", "content").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1")
    light = contents.alias("t").join(repeated.alias("r"), F.expr("t.conv_id <=> r.conv_id and t.content = r.content"), "left").select(
        "t.conv_id", "t.turn", "t.content", F.left("t.role", F.lit(1)).alias("initial"),
        (F.col("r.n").isNotNull() & ~F.col("r.first.turn").eqNullSafe(F.col("t.turn"))).alias("later"),
        _own_fault(F.col("t.text")).alias("fault"))
    order = ["conv_id", "turn", "content"]
    ordered = materialize(light, "turns").repartitionByRange(*order).sortWithinPartitions(*order)
    arrow_id = pa.field("conv_id", pa.string())
    schema = pa.schema([arrow_id, *_SEGMENT_FIELDS])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def found() -> Iterator[dict]:
            # the first conversation here may have begun in another part
            now, held, last, number, starts = None, [], None, 0, tuple(NEXT)
            for conv, turn, content, initial, later, fault in chain(_rows(batches), [(None,) * 6]):
                ends = initial is None or (held and conv != now)
                if held and (ends or len(held) == SEGMENT):
                    yield {"conv_id": None if now is None else str(now), "part": part, "number": number, **_summary(held, starts)}
                    held, number, starts = [], number + 1, ("",) if ends else tuple(NEXT)
                if initial is None:
                    return
                repeats = later or last == (conv, turn, content)
                now, last = conv, (conv, turn, content)
                held.append((turn, initial, DUPLICATE if repeats and fault != BLANK else fault))

        return _as_batches(found(), schema)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in schema]

        def found() -> Iterator[dict]:
            now, held = None, []
            for row in _rows(batches):
                segment = dict(zip(names, row))
                if held and segment["conv_id"] != now:
                    yield {"conv_id": now, **_join_up(held)}
                    held = []
                now = segment["conv_id"]
                held.append(segment)
            if held:
                yield {"conv_id": now, **_join_up(held)}

        return _as_batches(found(), pa.schema([arrow_id, *[(c, pa.int64()) for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")],
                                               ("audit", pa.string())]))

    pieces = ordered.mapInArrow(segments, f"conv_id string, {_SEGMENT_TYPE}")
    reported = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number").mapInArrow(
        reports, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return reported.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, role, text)`` of all repaired turns; each conversation begins with one of role None."""
    conv, audit, at, reached = None, "", 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, reached
        while audit[at : at + 1] == "I":
            at, reached = at + 1, NEXT[reached][-1]
            yield conv, ROLES[reached], ""

    for new_conv, is_turn, role, text in _rows(batches):
        if not is_turn:
            yield from inserted()
            conv, audit, at, reached = new_conv, text, 0, ""
            yield conv, None, None
            continue
        yield from inserted()
        letter, at = audit[at], at + 1
        if letter != "D":
            reached = role[:1] if letter == "K" else NEXT[reached][-1]
            yield conv, role if letter == "K" else ROLES[reached], text
    yield from inserted()


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Turns in order, those of each conversation after a row that has its audit as text."""
    order = ["conv_id", "is_turn", "turn", "content"]
    rows = _contents(turns).withColumn("is_turn", F.lit(True))
    heads = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                          F.lit("").alias("content"), F.lit(False).alias("is_turn"))
    return rows.unionByName(heads).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "is_turn", "role", "text")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the audits leave or insert: ``conv_id``, ``turn`` (from 0 without gaps), ``role`` and ``text``."""
    ordered = _with_audits(turns, audits)
    schema = ordered.select("conv_id", F.lit(0).cast("long").alias("turn"), "role", "text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = 0, []
        for conv, role, text in _edited(batches):
            if role is None:
                at = 0
                continue
            held.append((conv, at, role, text))
            at += 1
            if len(held) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], schema.names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], schema.names)

    return ordered.mapInArrow(run, schema)


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``sha256`` of each repaired conversation, written as lines of ``role:text``.

    A conversation's texts pass through one task, a batch at a time, as the
    hash needs them in order.
    """
    ordered = _with_audits(turns, audits)
    schema = ordered.select("conv_id", F.lit("").alias("sha256")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sums, line = [], [], b""
        for conv, role, text in _edited(batches):
            if role is None:
                ids.append(conv)
                sums.append(hashlib.sha256())
                line = b""
            else:
                sums[-1].update(line + f"{role}:{text}".encode())
                line = b"\n"
            if role is None and len(ids) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(ids[:-1]), pa.array([s.hexdigest() for s in sums[:-1]])], schema.names)
                ids, sums = ids[-1:], sums[-1:]
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([s.hexdigest() for s in sums])], schema.names)

    return ordered.mapInArrow(run, schema)
