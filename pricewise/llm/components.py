"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.session import materialize


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link every neighbour ``v`` of a node to the smallest one (the node itself included).

    The minimum is a plain aggregate, summed up before the shuffle, and comes
    back by an ordinary join, so a node with very many neighbours is neither
    gathered in one task nor in one row.
    """
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    met = links.join(smallest, "u")
    if smaller_only:
        moved = met.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            smallest.select("u", F.col("low").alias("v")))
    else:
        moved = met.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.where(F.col("u") != F.col("v"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (u, v); a component is named by its smallest node.

    Alternates two steps: every node links its larger neighbours to its
    smallest neighbour, then itself and its smaller neighbours.  Paths halve
    each time, so the number of rounds grows with the logarithm of the longest
    one.  Each round is written to the shared folder, which keeps plans short
    and lets a lost executor's work be redone from there.
    """
    links = materialize(spark, links.where(F.col("u") != F.col("v"))
                        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = materialize(spark, _to_smallest(both, smaller_only=False).distinct(), "links")
        links = materialize(spark, _to_smallest(larger, smaller_only=True).distinct(), "links")
        now = links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
