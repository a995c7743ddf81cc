"""Merging duplicate records column by column.

Within a key, rows are ordered by how many of the compared columns are null,
then by input order, and every column takes its first non-null value in that
order.  ``min_by`` over a struct ordering key does this as one partial
aggregate, so a product fetched many times is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEDUP_COLUMNS = ["id_store", "game_name", "publisher", "developer", "release_date", "base_price"]


def _null_count(columns: Sequence[str]):
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def merge_on(df: DataFrame, key: str, columns: Sequence[str], order: str = "_order",
             counted: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``key``; ``order`` is a sortable input-order column kept as its minimum."""
    counted = list(counted or columns)
    ranked = df.where(F.col(key).isNotNull()).withColumn("_nulls", _null_count(counted))
    rank = F.struct(F.col("_nulls"), F.col(order))
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in columns if c != key]
    aggs.append(F.min(order).alias(order))
    return ranked.groupBy(key).agg(*aggs)


def merge_duplicates(df: DataFrame, columns: Sequence[str] = DEDUP_COLUMNS) -> DataFrame:
    """By ``id_store``, then by ``game_name`` with null counts recomputed; ties by input order."""
    base = df.withColumn("_order", F.struct("dump_file", "dump_pos")).select(*columns, "_order")
    by_id = merge_on(base, "id_store", columns)
    by_name = merge_on(by_id, "game_name", columns)
    return by_name.drop("_order")
