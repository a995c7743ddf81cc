"""Spread documents over shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone: no
table of the ring is kept, and when a shard is appended, the only documents
that move are those that move into it, a fair share of each other shard.  The
generator and its constants are the published ones, so other systems with the
same method agree on 64-bit keys.

Defined results: rows without a key share one shard; repeated rows share their
shard and get places of their own; null texts have size 1; an empty table gives
an empty result; other columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.numbering import number_rows

MULTIPLIER = 2862933555777941757
LOW_16, LOW_32 = 0xFFFF, 0xFFFFFFFF
SHARDS = 8
USUAL_JUMPS = 64  # the mean is the logarithm of the number of shards


def next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """The generator's next 64-bit state, times ``MULTIPLIER`` plus 1, as two halves: Spark's product would overflow."""
    m_high, m_low = MULTIPLIER >> 32, MULTIPLIER & LOW_32

    def low_product(x: Column, y: int) -> Column:
        return (x.bitwiseAND(LOW_16) * y + F.shiftleft((F.shiftright(x, 16) * y).bitwiseAND(LOW_16), 16)).bitwiseAND(LOW_32)

    upper = F.shiftright(low, 16) * m_low
    lower = low.bitwiseAND(LOW_16) * m_low + F.shiftleft(upper.bitwiseAND(LOW_16), 16) + 1
    carried = F.shiftright(lower, 32) + F.shiftright(upper, 16) + low_product(high, m_low) + low_product(low, m_high)
    return carried.bitwiseAND(LOW_32), lower.bitwiseAND(LOW_32)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit integer key."""
    def jump(state: Column, _: Column) -> Column:
        high, low = next_state(state["high"], state["low"])
        leap = F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1)
        moved = F.struct(high.alias("high"), low.alias("low"), state["next"].alias("shard"),
                         ((state["next"] + 1) * leap).cast("long").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    def after(state: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), state, jump)

    start = F.struct(F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(LOW_32).alias("low"),
                     F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    end = after(start, min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:  # each jump leads at least one shard on, so that this many always do
        end = F.transform(F.array(end), lambda s: F.when(s["next"] < shards, after(s, shards)).otherwise(s))[0]
    return end["shard"].cast("int")


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with its ``shard``, its ``slot`` there (gapless from 0), and ``grown_shard``, its shard after one is added."""
    hashed = F.xxhash64(key)
    placed = docs.withColumns({"shard": jump_shard(hashed, shards), "grown_shard": jump_shard(hashed, shards + 1)})
    return number_rows(spark, placed, "shard", [key], "slot", "shards")[0]


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size, text checksum, shard and slot of every document."""
    text = F.col("text")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(spark, rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
