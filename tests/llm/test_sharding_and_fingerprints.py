"""Jump consistent hashing and order-independent fingerprints."""

from pyspark.sql import functions as F

from tests.llm.rows import corpus, frame
from trailcast.llm.multiset import add_vectors, likeness, multiset_vector, subtract_vectors
from trailcast.llm.ordering import running_totals
from trailcast.llm.sharding import assign_shards, jump_shard


def published_jump(key, shards):
    key, shard, ahead = key % 2**64, -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jumps_match_the_published_rule(spark):
    keys = [0, 1, -1, 2**63 - 1, -2**63, *range(-5000, 5000, 37)]
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 2, 8, 9, 1000):
        found = {r.key: r.shard for r in df.select("key", jump_shard(F.col("key"), shards).alias("shard")).collect()}
        assert found == {k: published_jump(k, shards) for k in keys}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    df = spark.range(20_000).withColumn("shard", F.lit("replaced"))
    both = assign_shards(assign_shards(df, ["id"], 8), ["id"], 9, "grown")
    moved = both.where("shard <> grown")
    assert moved.where("grown <> 8").count() == 0
    assert 20_000 / 9 * 0.85 < moved.count() < 20_000 / 9 * 1.15
    assert assign_shards(frame(spark, [(None, None), (None, "a")]), ["doc_id"], 8).select("shard").distinct().count() == 1


def test_running_totals_follow_the_order(spark):
    df = spark.range(1000).select("id", (F.col("id") % 3).alias("group"), (F.col("id") % 5).alias("n"))
    found = {r.id: r.before for r in running_totals(df, "id", "n", "before", within="group").collect()}
    totals = [0, 0, 0]
    for i in range(1000):
        assert found[i] == totals[i % 3]
        totals[i % 3] += i % 5


def test_fingerprints_ignore_order_and_follow_edits(spark):
    rows = [("Tin is soft.\nOak is hard.\nTin is soft.", "Oak is hard.\nTin is soft.\nTin is soft.", "Oak is hard.", "Tin is soft.\nTin is soft.")]
    df = spark.createDataFrame(rows, "a string, shuffled string, part string, rest string")
    a, shuffled, part, rest = (multiset_vector(F.col(c)) for c in df.columns)
    r = df.select((a == shuffled).alias("same"), (a == rest).alias("less"), (add_vectors(part, rest) == a).alias("added"),
                  (subtract_vectors(a, part) == rest).alias("removed")).first()
    assert (r.same, r.less, r.added, r.removed) == (True, False, True, True)


def test_likeness_tells_how_much_is_shared(spark):
    rows = []
    for doc in range(40):
        own = [f"Sentence number {i} of {doc} stands here." for i in range(100)]
        rows += [(k, " ".join(own), " ".join(own[:k] + [f"Another one {i} of {doc}." for i in range(100 - k)])) for k in (0, 50, 90, 100)]
    df = spark.createDataFrame(rows, "shared int, a string, b string")
    found = df.select("shared", likeness(multiset_vector(F.col("a")), multiset_vector(F.col("b"))).alias("found"))
    for r in found.groupBy("shared").agg(F.avg("found").alias("mean"), F.max(F.abs(F.col("found") - F.col("shared") / 100)).alias("off")).collect():
        assert abs(r["mean"] - r.shared / 100) < 0.1
        assert r.off < 0.4


def test_fingerprints_of_odd_texts(spark):
    df = frame(spark, corpus(2)).select(F.coalesce("text", F.lit("")).alias("text"), F.to_json(multiset_vector(F.col("text"))).alias("v"))
    assert df.groupBy("text").agg(F.count_distinct("v").alias("n")).where("n > 1").count() == 0
