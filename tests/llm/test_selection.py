"""Quality rules, boilerplate lines and mixing."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import corpus, frame
from trailcast.llm import boilerplate
from trailcast.llm.boilerplate import remove_boilerplate
from trailcast.llm.mixing import PRODUCTION_BUDGET, mix_to_targets, mixed, rake
from trailcast.llm.quality import QualityModel, assess, fit_quality_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words, text = WORD.findall(text or ""), text or ""
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def two_kinds(count=300):
    """Made-up good and poor documents that differ in their words."""
    rng = random.Random(8)
    good, poor = [f"good{i}" for i in range(400)], [f"poor{i}" for i in range(400)]
    return [(i, " ".join(rng.choices(good if i % 3 else poor, k=60) + rng.choices(good + poor, k=20))) for i in range(count)]


def test_counts_match_brute_force(spark):
    rows = corpus(5) + [(9000, "a | b\na | b\n# $5 <x>\n\n")]
    docs = frame(spark, rows).withColumn("kept", F.lit("replaced"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = assess(docs, fit_quality_model(docs, labels)).collect()
    wanted = {i: plain_counts(t) for i, t in rows}
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == wanted
    assert all(r.kept != (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)


def test_verdict_on_documents_without_labels(spark):
    docs = frame(spark, two_kinds())
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    found = assess(docs, fit_quality_model(docs, labels)).where("doc_id >= 150").collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in found) >= 0.97 * len(found)


def test_boilerplate_goes_only_where_it_is_widespread(spark):
    widespread, local = "All rights belong to nobody here", "A line that only few sites have"
    rows = [(i, f"site{i}", f"{widespread} \nOwn words of document {i}, and some more of them.") for i in range(10)]
    rows += [(20 + i, f"site{i % 9}", f"{local}\nOther words of document {i}, and some more of them.") for i in range(90)]
    rows += [(200, "site1", widespread), (201, None, None), (202, "site2", ""), (203, None, local)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("removed_lines", F.lit("replaced"))
    found = {r.doc_id: r for r in remove_boilerplate(docs).collect()}
    assert found.keys() == {r[0] for r in rows}
    assert (found[200].removed_lines, found[200].text) == (1, "")
    for i, _, text in rows:
        if i != 200:
            assert found[i].removed_lines == (i < 10)
            assert found[i].text == (text.split("\n")[1] if i < 10 else text)


def test_boilerplate_goes_whatever_its_share_but_copies_keep_their_own_lines(spark):
    menu = "\n".join(f"Entry {k} of a menu on every site" for k in range(8))
    copied = "A story that many sites have copied\nAnd how the story ends after all"
    rows = [(i, f"site{i}", f"{menu}\nOwn words {i}") for i in range(10)] + [(20 + i, f"site{i}", copied) for i in range(15)]
    rows += [(40 + i, "site3", f"A story that many sites have copied\nWhat site 3 says of it, part {i}") for i in range(12)]
    found = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    for i, _, text in rows:
        assert (found[i].removed_lines, found[i].text) == ((8, f"Own words {i}") if i < 10 else (0, text))


def test_short_lines_are_boilerplate_too_but_blank_ones_are_not(spark):
    rows = [(i, f"site{i}", f"Home\n\n \t\nOwn words {i}\nLog in\r") for i in range(10)]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {(r.doc_id, r.removed_lines, r.text) for r in found} == {(i, 2, f"\n \t\nOwn words {i}") for i in range(10)}


@pytest.mark.parametrize("listed", [0, 1000])
def test_boilerplate_is_that_of_a_plain_count(spark, monkeypatch, listed):
    monkeypatch.setattr(boilerplate, "MAX_LISTED", listed)
    rng = random.Random(listed)
    lines = [f"{rng.choice(['', ' '])}line é{i}{rng.choice(['', ' '])}" for i in range(30)] + ["", " "]
    texts = ["\n".join(rng.choices(lines, [1 / (i + 1) for i in range(len(lines))], k=rng.randrange(1, 6))) for _ in range(120)]
    rows = [(i, rng.choice(["a", "b", "c", "d", "e", None]), rng.choice([*texts, None])) for i in range(400)]
    sites = {}
    for _, site, text in rows:
        sites.setdefault(text, set()).update([site] if site else [])
    places, origins = {}, {}
    for text, of_text in sites.items():
        for line in {x.strip() for x in (text or "").split("\n")} - {""}:
            places.setdefault(line, set()).update(of_text)
            origins.setdefault(line, set()).update(of_text if len(of_text) < 2 else {(text,)})
    gone = {line for line in places if min(len(places[line]), len(origins[line])) >= 4}
    assert 5 < len(gone) < 25
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_boilerplate(docs, min_sites=4).collect()}
    for i, _, text in rows:
        kept = [x for x in (text or "").split("\n") if x.strip() not in gone]
        assert found[i] == ((None, 0) if text is None else ("\n".join(kept), text.count("\n") + 1 - len(kept)))


def test_sampled_tokens_meet_the_targets(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "web").when(F.col("id") % 10 < 9, "books").alias("source"),
        F.when(F.xxhash64("id") % 4 == 0, "fr").otherwise("en").alias("lang"), (F.col("id") % 50).alias("tokens"), F.lit("mine").alias("c0"))
    targets = {"source": {"web": 1, "books": 2, None: 1}, "lang": {"en": 0.5, "fr": 0.5}}
    mixed = mix_to_targets(docs, targets, "tokens", ["doc_id"])
    assert mixed.count() == 60_000 and mixed.where("c0 = 'mine'").count() == 60_000
    for column, wanted in (("source", {"web": 0.25, "books": 0.5, None: 0.25}), ("lang", {"en": 0.5, "fr": 0.5})):
        shares = mixed.groupBy(column).agg(F.sum(F.col("tokens") * F.col("probability")).alias("expected"),
                                           F.sum(F.when(F.col("sampled"), F.col("tokens"))).alias("found")).collect()
        for kind in ("expected", "found"):
            total = sum(r[kind] for r in shares)
            assert {r[0]: r[kind] / total for r in shares} == pytest.approx(wanted, abs=1e-6 if kind == "expected" else 0.03)
    assert mixed.agg(F.max("probability")).first()[0] == pytest.approx(1)


def test_one_rare_document_hardly_changes_the_sample(spark):
    columns = "doc_id long, source string, lang string, text string"
    docs = spark.createDataFrame([(i, "web" if i % 4 else "books", "en", "some words " * 50) for i in range(4000)], columns)
    rare = spark.createDataFrame([(-1, "diary", "fo", "other words " * 5)], columns)
    for table in (docs, docs.union(rare)):
        found = mixed(table)
        share = found.agg(F.sum(F.col("copies") * F.col("n_words")) / F.sum("n_words")).first()[0]
        assert share == pytest.approx(PRODUCTION_BUDGET, abs=0.03)
    assert found.where("doc_id = -1 and copies > 1 and sampled and probability = 1").count() == 1


def test_small_categories_are_repeated_to_meet_the_targets(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 20 == 0, "rare").otherwise("web").alias("source"),
                                      (F.col("id") % 7).alias("tokens"))
    found = mix_to_targets(docs, {"source": {"rare": 1, "web": 3}}, "tokens", ["doc_id"], budget=0.5)
    total = docs.agg(F.sum("tokens")).first()[0]
    shares = {r[0]: r[1] / total for r in found.groupBy("source").agg(F.sum(F.col("copies") * F.col("tokens"))).collect()}
    assert shares == pytest.approx({"rare": 0.125, "web": 0.375}, abs=0.01)
    copies = found.where("source = 'rare'").select((F.col("tokens") > 0).alias("filled"), "copies").distinct().collect()
    assert sorted(map(tuple, copies)) == [(False, 1), (True, 2), (True, 3)]


def test_repeats_are_limited_and_others_fill_the_gap(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 20 == 0, "rare").otherwise("web").alias("source"),
                                      F.when(F.col("id") % 3 == 0, "fr").otherwise("en").alias("lang"), F.lit(5).alias("tokens"))
    targets = {"source": {"rare": 1, "web": 3}, "lang": {"fr": 1, "en": 1}}
    found = mix_to_targets(docs, targets, "tokens", ["doc_id"], budget=0.5, max_copies=2)
    shares = {r[0]: r[1] / 20_000 for r in found.groupBy("source").agg(F.sum("copies")).collect()}
    assert shares == pytest.approx({"rare": 0.1, "web": 0.4}, abs=0.01) and found.agg(F.max("copies")).first()[0] == 2
    assert found.groupBy("lang").agg(F.sum("copies") / 20_000).where("abs(`(sum(copies) / 20000)` - 0.25) > 0.02").count() == 0


def test_fitting_keeps_to_its_limits():
    rng = np.random.default_rng(1)
    cube, total = rng.integers(1, 100, (4, 3, 2)).astype(float), 0.5
    limit = 3 * cube / (total * cube.sum())
    targets = [np.array([0.7, 0.1, 0.1, 0.1]), np.full(3, 1 / 3), np.array([0.4, 0.6])]
    fitted = rake(cube, targets, limit)
    assert (fitted <= limit + 1e-12).all() and fitted.sum() == pytest.approx(1, abs=1e-6)
    assert fitted.sum(axis=(0, 1)) == pytest.approx(targets[2], abs=1e-6)


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "a", 0), (3, "a", 5), (3, "a", 5)], "doc_id long, source string, tokens long")
    found = mix_to_targets(docs, {"source": 0.5}, "tokens", ["doc_id"]).collect()
    assert len(found) == 4 and [r.sampled for r in found if r.source is None] == [False]
    assert mix_to_targets(docs.limit(0), {"source": 0.5}, "tokens", ["doc_id"]).count() == 0


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert remove_boilerplate(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert isinstance(fit_quality_model(empty, labels), QualityModel)
