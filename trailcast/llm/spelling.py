"""Groups of words that are spelling variants of one another.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  One such edit can touch only one of two bigrams that don't
overlap.  So each word chooses two of its rarest bigrams as pivots, and one of
them at least stands among the rarest bigrams of every near word (of either
the word or its neighbour, hence both directions are looked up).  Its position
there is known as well: the edit comes either after it, and all text up to it
is the same, or before it, and all text from it on is.  Words that agree on
such a part are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.llm.rolling import bounded_slices
from trailcast.llm.storage import materialize

#: A word is a longest run of Latin letters; its capitals A to Z are lower-cased.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Shorter and rarer words have no variants.
MIN_LETTERS, MIN_COUNT = 5, 3
#: A word's more common form is at least this many times as frequent.
MIN_RATIO = 2
#: Bigrams that one edit can touch, and pivots, of which it leaves one intact.
TOUCHED, PIVOTS = 2, 2
#: Longer words are compared by halves, as their bigrams can be many and all alike.
LONG_WORD = 64


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences: ``word`` and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            counts = Counter(chain.from_iterable(WORD.findall(t.lower().decode()) for t in texts if t))
            long_enough = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            words, numbers = zip(*long_enough) if long_enough else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    return (docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def rare_bigrams(word: str, frequency: dict[str, int]) -> list[int]:
    """Positions of the three rarest bigrams, and of others like the last of these."""
    order = [(frequency[word[i : i + 2]], word[i : i + 2]) for i in range(len(word) - 1)]
    last = sorted(order)[min(TOUCHED, len(order) - 1)]
    return [i for i, o in enumerate(order) if o <= last]


def choose_pivots(places: list[int], cost: list[int], count: int = PIVOTS) -> list[int]:
    """``count`` positions that are two apart or more, with the least total cost; ``places`` ascend.

    ``best[i][k]`` is the best choice of ``k`` among the first ``i`` places.
    """
    none = (float("inf"), [])
    best = [[(0, [])] + [none] * count]
    for i, place in enumerate(places):
        free = i  # places before this number don't overlap with this one
        while free and places[free - 1] > place - 2:
            free -= 1
        with_it = [none] + [(best[free][k][0] + cost[i], best[free][k][1] + [place]) for k in range(count)]
        best.append([min(a, b) for a, b in zip(best[i], with_it)])
    return best[-1][count][1]


def lookup_keys(word: str, frequency: dict[str, int]) -> tuple[set[str], set[str]]:
    """Keys under which a word asks for near words, and those under which it is found.

    A key holds the length of the word that is found and the part of it, up to
    a bigram (``<``) or from a bigram on (``>``), that both words share.
    """
    size, asks, found = len(word), set(), set()
    lengths = (size - 1, size, size + 1)
    if size <= LONG_WORD:
        places = rare_bigrams(word, frequency)
        found = {f"{size}{part}" for i in places for part in (f"<{word[: i + 2]}", f">{word[i:]}")}
        pivots = choose_pivots(places, [frequency[word[i : i + 2]] for i in places])
        asks = {f"{n}{part}" for i in pivots for n in lengths for part in (f"<{word[: i + 2]}", f">{word[i:]}")}
    if size > LONG_WORD:  # an edit leaves the first or the second half as it is
        asks = {f"{n}{part}" for n in lengths for part in (f"<{word[: size // 2]}", f">{word[size // 2 :]}")}
    if size >= LONG_WORD:
        found |= {f"{size}{part}" for n in lengths for part in (f"<{word[: n // 2]}", f">{word[-(n - n // 2) :]}")}
    return asks, found


def letter_set(word: str) -> int:
    """The letters of a word as bits of a signed number; one edit changes two of them at most."""
    bits = sum({1 << ord(c) % 64 for c in word})
    return bits - (1 << 64) if bits >> 63 else bits


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each both ways: ``word`` and ``near``.

    ``words`` has the one column ``word``, without repeats, of words of four letters or more.
    """
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    # at most one row for each pair of letters of the alphabet above
    frequency = {r["gram"]: r["n"] for r in words.select(F.explode(bigrams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).collect()}

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest = xxhash.xxh64_intdigest  # as a signed number, which sorts faster than text
            rows = [(word, letters, digest(key) - (1 << 63), asks) for word in batch.column("word").to_pylist() for letters in [letter_set(word)]
                    for asks, keys_ in zip((True, False), lookup_keys(word, frequency)) for key in keys_]
            columns = zip(*rows) if rows else ((),) * 4
            types = pa.string(), pa.int64(), pa.int64(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "letters", "key", "asks"])

    keyed = materialize(words.mapInArrow(keys, "word string, letters long, key long, asks boolean"), "word-keys")
    asking = keyed.where("asks").select("key", "word", "letters")
    found = keyed.where("not asks").select("key", F.col("word").alias("near"), F.col("letters").alias("near_letters"))
    one_edit = (F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2) & (F.levenshtein("word", "near", 1) == 1)
    pairs = asking.join(found, "key").where(one_edit).select(F.least("word", "near").alias("a"), F.greatest("word", "near").alias("b")).distinct()
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to, from rows ``(word, form)``: ``word`` and ``root``.

    Each round doubles the steps taken.  Counts grow at each step, so that
    chains are short and have an end.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(reached.join(ahead, "root", "left"), "forms")
        reached = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every common word with the form that it is a variant of.

    ``form`` is the most frequent near word (ties: the first in order of code
    points) if it is at least twice as frequent as the word, ``root`` the form
    that such steps lead to in the end, the word itself without any.  ``n``,
    ``form_n`` and ``n_near`` count a word's occurrences, its form's, and its
    near words.  Null and empty texts have no words; repeated rows count each
    time.  Other columns of ``docs`` play no part.
    """
    counts = materialize(word_counts(docs, text), "word-counts")
    near = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first"))
    chosen = F.col("first.less") * -1 >= MIN_RATIO * F.col("n")
    variants = materialize(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(chosen, F.col("first.near")).alias("form"), F.when(chosen, -F.col("first.less")).alias("form_n")), "variants")
    roots = follow_forms(variants.where("form is not null"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
