"""Distributed order statistics: cumulative counts, percentile ranks, quantiles.

Spark's global window functions and exact percentile aggregates put every row
of a group into one task.  These helpers instead count rows per distinct value
(partial aggregation shrinks hot values before the shuffle), split the sorted
distinct values into range buckets from approximate cut points, take running
sums inside each bucket, and add small per-bucket offsets.  The result is
exact; only the bucketing is approximate, which affects balance, not values.
Cut points and offsets are joined by shuffles: a broadcast table takes tens of
megabytes on the driver however few rows it has, and reports rank many columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
DEALS = 16  # tasks that place the values of one group into buckets


def scalars(one_row: DataFrame) -> dict[str, Column]:
    """Literal columns holding the values of a one-row global aggregate.

    The aggregate runs as its own small job, as a broadcast side would; its few
    values then enter other plans as constants, so no plan joins without keys.
    """
    row = one_row.first()
    return {c: F.lit(None if row is None else row[c]).cast(t) for c, t in one_row.dtypes}


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, halves to even, as NumPy and pandas do."""
    if digits == 0:
        return F.rint(x)
    scale = float(10 ** digits)
    return F.rint(x * scale) / scale


def cumulative_counts(df: DataFrame, value: str, by: Sequence[str] = (),
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per (by..., distinct non-null value).

    Columns: ``by...``, ``value``, ``_cnt`` (rows with that value), ``_below``
    (rows of the group with a smaller value) and ``_n`` (non-null rows of the
    group).
    """
    by = list(by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt")))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = (counts.groupBy(*by).agg(F.percentile_approx(value, probs, 10_000).alias("_cuts"))
            .withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1)))))
    dealt = counts.withColumn("_deal", F.pmod(F.xxhash64(value), F.lit(DEALS)).cast("int"))
    bucketed = dealt.join(cuts.hint("merge"), [*by, "_deal"]).withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts", "_deal")
    within = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bucketed = bucketed.withColumn("_run", F.sum("_cnt").over(within))
    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum("_cnt").alias("_btot"))
    ordered = Window.partitionBy(*by).orderBy("_bucket")
    offsets = (totals
               .withColumn("_off", F.coalesce(F.sum("_btot").over(
                   ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_n", F.sum("_btot").over(Window.partitionBy(*by)))
               .drop("_btot"))
    return (bucketed.join(offsets.hint("merge"), [*by, "_bucket"], "inner")
            .select(*by, value, "_cnt", (F.col("_off") + F.col("_run") - F.col("_cnt")).alias("_below"), "_n"))


HOT_VALUE_SHARE = 1000


def join_ranks(df: DataFrame, counts: DataFrame, value: str, rank: Column, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Left-join ``rank``, an expression over ``cumulative_counts``, as ``out`` onto every row of ``df``.

    A value held by over a thousandth of a group's rows would send them all to
    one task.  There are fewer than a thousand such values a group, so their
    ranks are broadcast; rows that have one, or none, are dealt by the hash of
    the row in the join for all other values.
    """
    on = [*by, value]
    hot = F.col("_cnt") * HOT_VALUE_SHARE > F.col("_n")
    often = counts.where(hot).select(*on, rank.alias("_hot_rank"))
    seldom = counts.where(~hot).select(*on, F.lit(0).alias("_deal"), rank.alias("_rank"))
    plain = [c for c, kind in df.dtypes if not kind.startswith(("map", "variant", "array", "struct"))]
    settled = F.col("_hot_rank").isNotNull() | F.col(value).isNull()
    dealt = df.join(F.broadcast(often), on, "left").withColumn(
        "_deal", F.when(settled, 1 + F.pmod(F.xxhash64(*plain), F.lit(100_000)).cast("int")).otherwise(0))
    return (dealt.join(seldom, [*on, "_deal"], "left")
            .withColumn(out, F.coalesce("_hot_rank", "_rank")).drop("_deal", "_hot_rank", "_rank"))


def percentile_rank(df: DataFrame, value: str, out: str, by: Sequence[str] = (), counted: DataFrame | None = None) -> DataFrame:
    """Add ``out``: average 1-based rank of ``value`` (ties share the mean) / n.

    For 1, 2, 2, 5 this gives 0.25, 0.625, 0.625, 1.  Null values get null.
    ``counted`` may name the same rows by a shorter plan, such as ``df`` before other ranks were joined.
    """
    rank = (F.col("_below") + (F.col("_cnt") + 1) / 2.0) / F.col("_n")
    return join_ranks(df, cumulative_counts(df if counted is None else counted, value, by), value, rank, out, by)


def quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n - 1) * p.

    Returns one row per (by..., p) with columns ``by...``, ``p``, ``q``, ``n``.
    """
    by = list(by)
    cum = cumulative_counts(df, value, by)
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    with_p = cum.withColumn("p", F.explode(probs_col)).withColumn(
        "_pos", (F.col("_n") - 1) * F.col("p"))
    lo = F.floor("_pos")
    hi = F.ceil("_pos")
    covers_lo = (F.col("_below") <= lo) & (lo < F.col("_below") + F.col("_cnt"))
    covers_hi = (F.col("_below") <= hi) & (hi < F.col("_below") + F.col("_cnt"))
    picked = with_p.where(covers_lo | covers_hi).groupBy(*by, "p").agg(
        F.max(F.when(covers_lo, F.col(value))).alias("_vlo"),
        F.max(F.when(covers_hi, F.col(value))).alias("_vhi"),
        F.first("_pos").alias("_pos"), F.first("_n").alias("n"))
    frac = F.col("_pos") - F.floor("_pos")
    return picked.select(*by, "p", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("q"), "n")


def quantiles_wide(df: DataFrame, columns: Sequence[str], probs: dict[str, float],
                   name_col: str = "column_name") -> DataFrame:
    """Quantiles of several columns at once: one row per column, one column per named p."""
    long = unpivot(df, columns, name_col, "_v")
    q = quantiles(long, "_v", list(probs.values()), by=[name_col])
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(alias) for alias, p in probs.items()]
    return q.groupBy(name_col).agg(*aggs)


def unpivot(df: DataFrame, columns: Sequence[str], name_col: str, value_col: str,
            ids: Sequence[str] = (), value_type: str = "double") -> DataFrame:
    """Wide to long: one row per (row, column) with the value cast to ``value_type``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast(value_type).alias("v")) for c in columns])
    return df.select(*ids, F.inline(pairs)).withColumnRenamed("n", name_col).withColumnRenamed("v", value_col)


