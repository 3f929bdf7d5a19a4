"""Sampling a corpus towards target shares of sources, languages and topics."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.storage import documents

#: Combinations of categories at most; they are fitted on the driver, whatever the number of rows.
MAX_CELLS = 1_000_000
#: Keyword rules for topics; the first that matches decides.
TOPICS = {
    "legal": r"(?i)licen[cs]e|copyright|all rights reserved",
    "contact": r"[\w.+-]@[\w-]+\.\w|\+\d[\d ()-]{7,}\d",
}
#: Target shares are the token shares to this power, made to sum to one: below 1, large categories shrink.
PRODUCTION_FLATTENING = {"source": 0.7, "lang": 0.8, "topic": 1.0}
#: Tokens to sample, as a share of all tokens.
PRODUCTION_BUDGET = 0.75
#: A document is taken so often at most, since further repeats teach a model little.
PRODUCTION_COPIES = 4


def topic_of(text: Column, rules: dict[str, str] = TOPICS) -> Column:
    """First topic whose pattern occurs in the text, else ``general``."""
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(name)) for name, pattern in rules.items()], F.lit("general"))


def within_reach(target: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Shares of ``most`` at most; what some categories fall short of their target goes to the others in proportion."""
    given = np.minimum(target, most)
    while (short := 1 - given.sum()) > 1e-12 and (room := (given > 0) & (given < most)).any():
        given = np.where(room, np.minimum(given * (1 + short / given[room].sum()), most), given)
    return given


def rake(tokens: np.ndarray, targets: list[np.ndarray], limit: np.ndarray | None = None, tolerance: float = 1e-9, rounds: int = 1000) -> np.ndarray:
    """Iterative proportional fitting: scale a token cube until each axis has its target shares.

    Cells without tokens stay empty, and none exceeds its ``limit``.  If these make the targets contradict each
    other, the last rounds' compromise is returned.
    """
    fitted = tokens / tokens.sum()
    limit = np.full_like(fitted, np.inf) if limit is None else limit
    for _ in range(rounds):
        off = 0.0
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(fitted.ndim) if a != axis)
            now, target = fitted.sum(axis=others), within_reach(target, limit.sum(axis=others))
            off = max(off, float(np.abs(now - target).max()))
            fitted = np.minimum(fitted * np.expand_dims(np.divide(target, now, out=np.zeros_like(now), where=now > 0), others), limit)
        if off < tolerance:
            break
    return fitted


def _target(values: list, shares: np.ndarray, wanted: dict | float) -> np.ndarray:
    if isinstance(wanted, dict):
        target = np.array([float(wanted.get(v, 0)) for v in values])
    else:
        target = np.where(shares > 0, np.power(shares, wanted, where=shares > 0, out=np.zeros_like(shares)), 0)
    if not target.sum() > 0:
        raise ValueError("no category of the table has a target share")
    return target / target.sum()


def mix_to_targets(docs: DataFrame, targets: dict[str, dict | float], tokens: str, key: list[str], seed: int = 0,
                   budget: float | None = None, max_copies: float = np.inf) -> DataFrame:
    """Add ``probability``, ``copies`` and ``sampled`` to every row so that sampled tokens meet the target shares.

    ``targets`` gives for each category column either shares by value (values
    left out get none) or a power that flattens the shares found.  ``budget``
    is the number of tokens to sample, as a share of all tokens.  Categories
    with fewer tokens than their part of it are repeated: each row is taken
    ``copies`` times, as often as all need it and for some rows once more, but
    ``max_copies`` times at most; other categories then take a larger part.
    Rows without tokens are taken once at most.  Without a budget, as much is
    sampled as can be without repeats, which the rarest category may make very little.

    The hash of ``key`` and ``seed`` decides, so a rerun samples the same rows
    and repeated rows share their fate.  Null is a category of its own.  Rows
    of a combination without any tokens are not sampled; an empty table stays empty.
    """
    dims = list(targets)
    docs = docs.drop("probability", "copies", "sampled")
    cells = docs.groupBy(*dims).agg(F.sum(tokens).alias("tokens")).where("tokens > 0").limit(MAX_CELLS + 1).collect()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {', '.join(dims)}")
    values = [sorted({r[i] for r in cells}, key=lambda v: (v is not None, v)) for i in range(len(dims))]
    if np.prod([float(len(v)) for v in values]) > 20 * MAX_CELLS:
        raise ValueError(f"too many values of {', '.join(dims)}")
    place = [{v: i for i, v in enumerate(vs)} for vs in values]
    rows = []
    if cells:
        cube = np.zeros([len(v) for v in values])
        for r in cells:
            cube[tuple(place[i][r[i]] for i in range(len(dims)))] = float(r["tokens"])
        shares = [cube.sum(axis=tuple(a for a in range(cube.ndim) if a != i)) / cube.sum() for i in range(cube.ndim)]
        limit = None if budget is None else np.where(cube > 0, cube, 0) * min(max_copies, 1e12) / (budget * cube.sum())
        fitted = rake(cube, [_target(v, s, targets[d]) for d, v, s in zip(dims, values, shares)], limit)
        weight = np.divide(fitted, cube, out=np.zeros_like(cube), where=cube > 0)
        weight = np.minimum(weight * (1 / weight.max() if budget is None else budget * cube.sum() / fitted.sum()), max_copies)
        rows = [(*combo, float(w)) for combo, w in zip(itertools.product(*values), weight.ravel()) if w > 0]
    kinds = [docs.schema[d].dataType.simpleString() for d in dims]
    table = docs.sparkSession.createDataFrame(rows, ", ".join([*[f"c{i} {k}" for i, k in enumerate(kinds)], "weight double"]))
    same = [F.col(f"d.{d}").eqNullSafe(F.col(f"t.c{i}")) for i, d in enumerate(dims)]
    weight = F.coalesce("t.weight", F.lit(0.0))
    wanted = F.when(F.col(f"d.{tokens}") > 0, weight).otherwise(F.least(weight, F.lit(1.0)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"d.{k}") for k in key]), 11) / F.lit(float(2**53))
    copies = F.floor(wanted) + (draw < wanted - F.floor(wanted)).cast("long")
    return docs.alias("d").join(F.broadcast(table).alias("t"), same, "left").select(
        "d.*", F.least(wanted, F.lit(1.0)).alias("probability"), copies.alias("copies"), (copies > 0).alias("sampled"))


def mixed(docs: DataFrame) -> DataFrame:
    """Documents with their topic, number of words, sampling probability and how many copies are sampled.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; a null text has no words.
    """
    counted = docs.withColumn("topic", topic_of(F.coalesce("text", F.lit("")))) \
        .withColumn("n_words", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    return mix_to_targets(counted, PRODUCTION_FLATTENING, "n_words", ["doc_id"], budget=PRODUCTION_BUDGET, max_copies=PRODUCTION_COPIES)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and number of copies of every document, towards flatter shares of sources and languages."""
    return mixed(documents(spark, tables_dir)).select("doc_id", "source", "lang", "topic", "n_words", "probability", "copies", "sampled")
