"""Price histories: validate and merge both providers' entries, then describe them.

The feed is the largest table and one product holds a large share of it, so
every step aggregates with a map-side partial phase before shuffling: the
merge groups by (record, date), which bounds each record's output by the
calendar, and the per-record statistics run on that merged output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise import AS_OF
from pricewise.functions.text import parse_decimal, parse_ymd

PROVIDER_RANK = {"PlatPrices": 1, "GGDeals": 0}


def classify_entries(price_points: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Each entry with its parsed ``date``, ``price`` and ``reject`` reason (null when valid)."""
    date = parse_ymd(F.col("x"))
    price = parse_decimal(F.col("y"))
    reason = (F.when(date.isNull(), F.lit("bad_date"))
              .when(date > F.lit(as_of).cast("date"), F.lit("after_as_of"))
              .when(price.isNull() | ~(price > 0), F.lit("bad_price")))
    return price_points.select("record_id", "provider", "entry_pos", date.alias("date"),
                               price.alias("price"), reason.alias("reject"))


def merge_price_histories(price_points: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per (record_id, date) with a valid entry; the tracker's latest entry wins.

    Within a date the winner is the PlatPrices entry with the highest
    entry_pos, else the GGDeals entry with the highest entry_pos.  Repeated
    rows and row order change nothing.
    """
    entries = classify_entries(price_points, as_of).where(F.col("reject").isNull())
    # (tracker first, then position) packed into one long: a fixed-width
    # aggregation buffer keeps the merge a hash aggregate instead of a sort
    tracker = F.when(F.col("provider") == "PlatPrices", F.lit(1)).otherwise(F.lit(0)).cast("long")
    rank = tracker * F.lit(1 << 32) + F.col("entry_pos").cast("long")
    return (entries.groupBy("record_id", "date")
            .agg(F.max_by("price", rank).alias("price")))


PROVIDERS = ["GGDeals", "PlatPrices"]
REJECT_REASONS = ["bad_date", "after_as_of", "bad_price"]


def rejected_entry_counts(price_points: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Rejected entries per provider and reason, zero included.

    Repeated deliveries of an entry count once.  Only rejected rows are
    compared for repeats, so the valid bulk of the feed is never shuffled.
    """
    spark = price_points.sparkSession
    rejected = (classify_entries(price_points, as_of).where(F.col("reject").isNotNull())
                .select("record_id", "provider", "entry_pos", F.col("reject").alias("reason"))
                .dropDuplicates(["record_id", "provider", "entry_pos"]))
    counts = rejected.groupBy("provider", "reason").agg(F.count(F.lit(1)).alias("entries"))
    every = spark.createDataFrame([(p, r) for p in PROVIDERS for r in REJECT_REASONS], "provider string, reason string")
    return every.join(counts, ["provider", "reason"], "left").fillna(0, ["entries"])


def nest_histories(merged: DataFrame) -> DataFrame:
    """Each record's merged history as a date-sorted list of (date, price)."""
    return merged.groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "price"))).alias("price_history"))


def history_stats(merged: DataFrame) -> DataFrame:
    """Per record: span, entry count, cadence, price range, lowest plausible price, drops."""
    plausible = F.when(F.col("price") >= 0.1, F.col("price"))
    stats = merged.groupBy("record_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("entry_count"),
        F.min(plausible).alias("_min_p"), F.max(plausible).alias("_max_p"),
        F.min(F.when(F.col("price") > 0.5, F.col("price"))).alias("_min_above_half"))
    return stats.select(
        "record_id", "first_date", "last_date", "entry_count",
        F.when(F.col("entry_count") >= 2, F.datediff("last_date", "first_date") / (F.col("entry_count") - 1))
        .alias("avg_days_between_updates"),
        (F.col("_max_p") - F.col("_min_p")).alias("price_range"),
        F.col("_min_p").alias("min_plausible_price"),
        F.when(F.col("_min_above_half") <= 4000, F.col("_min_above_half")).alias("lowest_price"))


def price_drops(merged: DataFrame) -> DataFrame:
    """Strict price decreases between consecutive entries priced at least 0.1.

    The window is partitioned by record over merged rows, so each task holds
    at most one row per date of a record.
    """
    kept = merged.where(F.col("price") >= 0.1)
    prev = F.lag("price").over(Window.partitionBy("record_id").orderBy("date"))
    return (kept.withColumn("_prev", prev)
            .groupBy("record_id").agg(F.count_if(F.col("price") < F.col("_prev")).alias("price_drops")))


def history_quality(price_points: DataFrame) -> DataFrame:
    """Per record over all raw entries: valid feed, zero prices, negative prices."""
    y = parse_decimal(F.col("y"))
    return price_points.groupBy("record_id").agg(
        F.bool_or(F.coalesce(y == 0, F.lit(False))).alias("has_zero_prices"),
        F.bool_or(F.coalesce(y < 0, F.lit(False))).alias("has_negative_prices"),
        F.bool_and(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.coalesce(y < 0, F.lit(False))).alias("has_valid_data"))


def per_record(records: DataFrame, stats: DataFrame, defaults: dict) -> DataFrame:
    """Left-join per-record statistics onto every record, filling defaults for records without history."""
    out = records.join(stats, "record_id", "left")
    return out.fillna(defaults) if defaults else out
