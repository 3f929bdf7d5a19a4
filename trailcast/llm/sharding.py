"""Stable assignment of rows to shards by jump consistent hashing.

A key always lands in the same shard for a given shard count.  Appending a
shard moves only the rows that the new shard takes, about one in ``shards + 1``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.ordering import running_totals
from trailcast.llm.storage import documents

#: Multiplier of the published algorithm's random sequence.
MULTIPLIER = 2862933555777941757
#: Jumps worked out for every key; the few keys that need more go on to the full number.
USUAL_JUMPS = 24
_TWO_63, _TWO_64 = Decimal(2**63), Decimal(2**64)


def _next_state(key: Column) -> Column:
    """``key * MULTIPLIER + 1`` in 64-bit arithmetic that wraps around."""
    wide = F.pmod(key.cast("decimal(19,0)") * F.lit(MULTIPLIER).cast("decimal(19,0)") + F.lit(1).cast("decimal(1,0)"),
                  F.lit(_TWO_64))
    signed = F.when(wide >= F.lit(_TWO_63), wide - F.lit(_TWO_64)).otherwise(wide)
    return signed.cast("long")


def _jump(state: Column, shards: int) -> Column:
    """One jump: the next shard count at which this key would move."""
    key = _next_state(state["key"])
    width = (F.shiftrightunsigned(key, 33) + F.lit(1)).cast("double")
    target = F.floor((state["next"] + F.lit(1)).cast("double") * (F.lit(float(2**31)) / width)).cast("long")
    moved = F.struct(key.alias("key"), state["next"].alias("shard"), target.alias("next"))
    return F.when(state["next"] < F.lit(shards), moved).otherwise(state)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards - 1`` of a 64-bit key; a null key goes to shard 0."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    start = F.struct(F.coalesce(key.cast("long"), F.lit(0)).alias("key"), F.lit(0).cast("long").alias("shard"),
                     F.lit(0).cast("long").alias("next"))

    def jumps(state: Column, times: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(times)), state, lambda s, _: _jump(s, shards))

    state = jumps(start, min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        state = F.when(state["next"] < F.lit(shards), jumps(state, shards)).otherwise(state)
    return F.when(key.isNull(), F.lit(0)).otherwise(state["shard"]).cast("int")


def assign_shards(df: DataFrame, keys: list[str], shards: int, into: str = "shard") -> DataFrame:
    """Add the shard of every row, decided by the ``keys`` columns and ``shards`` alone.

    Rows with equal keys share a shard; nulls count as a value.  An existing
    column named ``into`` is replaced.  An empty table stays empty.
    """
    return df.withColumn(into, jump_shard(F.xxhash64(*[F.col(k) for k in keys]), shards))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shard and place in its shard of every document, with the shard it has once one more is added."""
    docs = documents(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0).cast("long")).alias("text_crc32"))
    dealt = assign_shards(assign_shards(docs, ["doc_id"], shards), ["doc_id"], shards + 1, "grown_shard")
    placed = running_totals(dealt.withColumn("one", F.lit(1).cast("long")), "doc_id", "one", "slot", within="shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
