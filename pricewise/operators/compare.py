"""Compare two versions of a table, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per column of ``after``: its type, its values and nulls, and the rows that differ from ``before``.

    Rows are paired by ``key``, where null equals null.  A value differs from a
    null, and a row that only one table has differs in every column.  All
    columns are counted in one pass over one join.
    """
    old, new = before.select(F.struct("*").alias("old")), after.select(F.struct("*").alias("new"))
    pairs = old.join(new, F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full")
    unpaired = F.col("old").isNull() | F.col("new").isNull()
    counts = [F.struct(F.count(F.col("new")[c]).alias("non_null"), F.count("new").alias("rows"),
                       F.count_if(unpaired | ~F.col("old")[c].eqNullSafe(F.col("new")[c])).alias("changed")) for c in after.columns]
    columns = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), F.col(f"c{i}").alias("n"))
                        for i, (name, kind) in enumerate(after.dtypes)])
    return (pairs.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).select(F.inline(columns))
            .select("column_name", "data_type", "n.non_null", (F.col("n.rows") - F.col("n.non_null")).alias("nulls"), "n.changed"))
