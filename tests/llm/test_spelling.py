"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

import pytest

from tests.llm.rows import ODD_TEXTS, frame
from trailcast.llm.spelling import LONG_WORD, choose_pivots, near_words, spelling_variants

ALPHABET = "abcé"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(rng, sizes, count):
    """Random words, many of them one letter away from another."""
    words = []
    while len(words) < count:
        word = list(rng.choice(words)) if words and rng.random() < 0.7 else [rng.choice(ALPHABET) for _ in range(rng.choice(sizes))]
        at = rng.randrange(len(word))
        word[at:at + rng.randrange(2)] = rng.choices(ALPHABET, k=rng.randrange(2))
        words.append("".join(word))
    return words


@pytest.mark.parametrize("sizes", [range(5, 12), range(LONG_WORD - 2, LONG_WORD + 4)])
def test_near_words_are_exactly_those_one_edit_apart(spark, sizes):
    rng = random.Random(len(sizes))
    words = {w for w in made_up_words(rng, sizes, 500) if len(w) >= 5} | {"a" * n for n in sizes} | {"a" * n + "b" for n in sizes}
    found = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)}


def plain_variants(texts):
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    words = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    near = {w: sorted((v for v in words if one_edit(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: vs[0] if vs and words[vs[0]] >= 2 * words[w] else None for w, vs in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_are_those_of_a_plain_search(spark):
    rng = random.Random(3)
    words = made_up_words(rng, range(5, 9), 150)
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=90)) for _ in range(60))]
    texts += ["Café CAFÉS cafés, Cafés Æther×Æther×Æther naïve-naïve naïve naive"] * 3
    docs = frame(spark, list(enumerate(texts))).selectExpr("text", "doc_id as word", "1 as n", "'x' as near")
    found = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_variants(texts)


def test_no_texts_no_words(spark):
    assert spelling_variants(frame(spark, [])).collect() == []
    assert spelling_variants(frame(spark, list(enumerate(ODD_TEXTS[:3])))).collect() == []


def test_pivots_are_the_cheapest_that_do_not_overlap():
    assert choose_pivots([0, 1, 2], [5, 1, 5]) == [0, 2]
    assert choose_pivots([0, 1, 3, 7], [5, 1, 9, 2]) == [1, 7]
    assert choose_pivots([2, 3, 4, 5], [1, 1, 4, 3]) == [2, 5]
