"""Generic report operators: profiles, numeric summaries, distributions, histograms, top-k.

All of them aggregate first and only then reshape, so what reaches the driver
is the report itself.  Exact medians and quartiles use the distributed
quantile helper; top-k uses Spark's ordered take on already aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.stats import quantiles, scalars, unpivot

LOW_CARDINALITY = 150


def _type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def profile_columns(df: DataFrame, table_name: str, approximate: bool = False) -> DataFrame:
    """Per column: type, non-null and null counts, null share, distinct non-null values.

    With ``approximate`` the distinct count is a HyperLogLog estimate (1%
    relative error), recomputed exactly for columns whose estimate is small.
    """
    spark = df.sparkSession
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        if approximate:
            aggs.append(F.approx_count_distinct(F.col(c), 0.01).alias(f"_d{i}"))
        else:
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    row = df.agg(*aggs).collect()[0]
    distinct = {c: row[f"_d{i}"] for i, c in enumerate(cols)}
    if approximate:
        small = [c for c in cols if distinct[c] < LOW_CARDINALITY]
        if small:
            exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in small]).collect()[0]
            distinct.update({c: exact[c] for c in small})
    rows = row["_rows"]
    out = []
    for i, c in enumerate(cols):
        nn = row[f"_nn{i}"]
        out.append((table_name, c, _type_name(df, c), nn, rows - nn,
                    (rows - nn) / rows if rows else 0.0, distinct[c]))
    name = "approx_distinct" if approximate else "distinct_values"
    return spark.createDataFrame(out, f"table_name string, column_name string, data_type string, non_null bigint, "
                                      f"nulls bigint, null_share double, {name} bigint")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min, quartiles, max for each column (nulls ignored)."""
    spark = df.sparkSession
    long = unpivot(df, columns, "column_name", "v").where(F.col("v").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = _grouped_quartiles(long)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _i int")
    out = names.join(basic, "column_name", "left").join(q, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "stddev",
                      "min", "q1", "median", "q3", "max", "_i").orderBy("_i").drop("_i")


def _grouped_quartiles(long: DataFrame) -> DataFrame:
    q = quantiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"])
    return q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"))


def medians(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row: the exact median of each named expression (mean of the middle two)."""
    exprs = df.select(*[c.cast("double").alias(name) for name, c in columns.items()])
    q = quantiles(unpivot(exprs, list(columns), "_name", "_v"), "_v", [0.5], by=["_name"])
    return q.agg(*[F.max(F.when(F.col("_name") == n, F.col("q"))).alias(n) for n in columns])


def distribution(df: DataFrame, dimension: str, value: Column) -> DataFrame:
    """Count and share per value of ``value``, nulls as their own group."""
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    share = F.col("count") / F.lit(df.count())
    return counts.select(F.lit(dimension).alias("dimension"), F.col("value").cast("string"), "count",
                         share.alias("share"))


def zero_filled(spark: SparkSession, labels: Sequence, counts: DataFrame, key: str, key_type: str = "string") -> DataFrame:
    """Left-join ``counts`` (key, count) onto a fixed label list, zero where absent."""
    frame = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], f"{key} {key_type}, _i int")
    return (frame.join(counts, key, "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
            .orderBy("_i").drop("_i"))


def histogram(df: DataFrame, series: str, value: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max], last bin closed, zero counts included; mean and median."""
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.avg("v").alias("mean"), F.count("v").alias("n"))
    med = quantiles(vals, "v", [0.5]).select(F.col("q").alias("median"))
    bounds = (stats.where(F.col("n") > 0).withColumns(scalars(med))
              .withColumn("lo2", F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")))
              .withColumn("hi2", F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")))
              .withColumn("width", (F.col("hi2") - F.col("lo2")) / bins))
    binned = vals.withColumns(scalars(bounds.select("lo2", "width"))).select(
        F.least(F.floor((F.col("v") - F.col("lo2")) / F.col("width")).cast("int") + 1, F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    frame = bounds.select("lo2", "width", "mean", "median", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select(F.lit(series).alias("series"), "bin",
                    (F.col("lo2") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    F.when(F.col("bin") == bins, F.col("lo2") + bins * F.col("width"))
                    .otherwise(F.col("lo2") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "median"))


def top_values(counts: DataFrame, value: str, k: int, list_name: str | None = None) -> DataFrame:
    """Top ``k`` rows of (value, count) by count descending, ties by value; 1-based rank."""
    top = counts.orderBy(F.col("count").desc(), F.col(value).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(value).asc())))
    if list_name is not None:
        ranked = ranked.withColumn("list_name", F.lit(list_name))
    return ranked
