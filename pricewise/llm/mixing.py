"""Mix document sources to target weights by repeating or thinning their documents.

Each source gets a target number of words.  A source's *rate* is its target
divided by its own size.  A document is emitted ``floor(rate)`` times, plus
once more with a probability equal to the rate's fraction; the draw is a seeded
hash of the document, so reruns and recomputed tasks agree.

Defined results: a null text has size 0; null is a source of its own, ranked
last; a source without words has target 0 and none of its documents is taken;
repeated rows are separate documents with the same draw; an empty table gives
an empty result; other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
DRAWS = 1 << 30


def word_count(text: Column) -> Column:
    """Number of runs of non-white-space characters (ASCII white space)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Targets in words for a table of (source, source_size), one small row per source.

    Sources take the weights in turn, by code point with null last, and share
    the sum of all sizes in proportion.  No target exceeds ``max_repeats``
    times its source's size: the excess of full sources goes to the others by
    weight.  Sources fill up in the order of limit per weight, so one running
    sum finds the level at which the rest is shared out.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # the level of the first source that stays below its limit holds for all after it
    level = F.first(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")), ignorenulls=True).over(
        by_fill.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sizes.withColumns({"weight": weight, "limit": limit})
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("level", rest / rest_weight)
            .withColumn("shared", level)
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), F.col("limit"))).alias("target")))


def plan_mix(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
             max_repeats: float = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """Every document with ``_mix``: its size, its source's size and target, and how many copies the mix takes.

    Sizes are summed per source before the shuffle.  The per-source table is
    written first, so its file size tells Spark whether to broadcast it;
    beyond that, the join on source is an ordinary one whose hot sources
    adaptive execution splits.
    """
    size = word_count(F.col("text"))
    sizes = docs.select("source", size.alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(spark, source_targets(sizes, weights, max_repeats).select(
        F.col("source").alias("_key"), F.struct("source_size", "target").alias("_source")), "mix_targets")
    rate = F.when(F.col("_source.source_size") > 0, F.col("_source.target") / F.col("_source.source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(DRAWS)) / F.lit(float(DRAWS))
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return (docs.join(targets, docs["source"].eqNullSafe(targets["_key"]), "left")
            .withColumn("_mix", F.struct(size.alias("size"), F.col("_source.source_size").alias("source_size"),
                                         F.col("_source.target").alias("target"), copies.cast("int").alias("copies")))
            .drop("_key", "_source"))


def mix_sources(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, with the columns of ``docs``."""
    planned = plan_mix(spark, docs, **settings)
    return (planned.where(F.col("_mix.copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies"))))
            .select(*docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document: its size, its source's size and target, and the words taken."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    mix = F.col("_mix")
    return plan_mix(spark, docs).select(
        "doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"),
        (mix["size"] * mix["copies"]).alias("taken"), mix["copies"].alias("copies"))
