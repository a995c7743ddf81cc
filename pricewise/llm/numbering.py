"""Number the rows of a large table within groups, without moving them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.session import materialize


def number_rows(spark: SparkSession, rows: DataFrame, group: str, order: Sequence[str], name: str,
                job: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``name``, gapless from 0 within each ``group``, and a table of (``group``, ``size``).

    Each partition is sorted by group and ``order`` and written as it stands.
    A row's number is then its place in its file, less the place where its
    group begins there, plus the group's rows in earlier files.  Only one count
    for each file and group is shuffled, so a group may hold any share of the
    rows.  Numbers follow ``order`` over the whole table if its partitions are
    ranges of (group, order), and only within partitions otherwise.  A column
    of ``rows`` that is called ``name`` is replaced.
    """
    kept = rows.drop(name)
    written = materialize(spark, kept.sortWithinPartitions(group, *order).select(
        F.struct(*kept.columns).alias("row"), F.spark_partition_id().alias("part")), job)
    placed = written.select("row", F.col(f"row.{group}").alias("group"), "part", F.col("_metadata.file_name").alias("file"),
                            F.col("_metadata.row_index").alias("place"))
    runs = materialize(spark, placed.groupBy("group", "part", "file").agg(
        F.min("place").alias("begin"), F.count("*").alias("size")), f"{job}_runs")
    earlier = F.sum("size").over(Window.partitionBy("group").orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select(F.col("group").alias("run_group"), F.col("file").alias("run_file"),
                         (F.coalesce(earlier, F.lit(0)) - F.col("begin")).alias("shift"))
    same_run = (F.col("file") == F.col("run_file")) & F.col("group").eqNullSafe(F.col("run_group"))
    numbered = placed.join(shifts, same_run).select("row.*", (F.col("place") + F.col("shift")).alias(name))
    return numbered, runs.groupBy(F.col("group").alias(group)).agg(F.sum("size").alias("size"))
