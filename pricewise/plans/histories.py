"""Jobs over price histories: the merged series and what it says about each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import dedup as D
from pricewise.operators import history as H
from pricewise.operators import targets as T
from pricewise.plans.context import CatalogContext
from pricewise.session import new_output_dir


def merge_price_histories(spark: SparkSession, folder: str) -> DataFrame:
    """One dated price per (record, date): valid entries only, the tracker's latest entry wins.

    The nested histories and the reject counts are written beside the long
    table that is returned (see ``publish_price_histories``).
    """
    return spark.read.parquet(publish_price_histories(spark, folder)["long"]).select("record_id", "date", "price")


def history_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Price entries that the history merge leaves out, per provider and reason."""
    ctx = CatalogContext(spark, folder)
    return H.rejected_entry_counts(ctx.inputs.price_points, ctx.as_of)


def publish_price_histories(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict:
    """Write the merged history as a long table, the nested per-record lists and reject counts.

    Returns the paths written.  The long table is the one later jobs read; the
    nested form keeps each record's history as a date-sorted list.
    """
    ctx = CatalogContext(spark, folder)
    out = out_dir or new_output_dir(spark, "price_histories")
    paths = {"long": f"{out}/merged", "nested": f"{out}/nested", "rejects": f"{out}/rejects"}
    ctx.merged.write.mode("errorifexists").parquet(paths["long"])
    merged = spark.read.parquet(paths["long"])
    H.nest_histories(merged).write.mode("errorifexists").parquet(paths["nested"])
    H.rejected_entry_counts(ctx.inputs.price_points, ctx.as_of).write.mode("errorifexists").parquet(paths["rejects"])
    return paths


def lowest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest merged price strictly above 0.5 (null above 4000), for every record."""
    return CatalogContext(spark, folder).history_stats().select("record_id", "lowest_price")


def history_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last history date and number of dated entries, for every record."""
    return CatalogContext(spark, folder).history_stats().select("record_id", "first_date", "last_date", "entry_count")


def update_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap in days between consecutive history dates."""
    return CatalogContext(spark, folder).history_stats().select("record_id", "avg_days_between_updates")


def price_amplitude(spark: SparkSession, folder: str) -> DataFrame:
    """Price range and deepest discount against the base price, prices of at least 0.1."""
    ctx = CatalogContext(spark, folder)
    stats = ctx.history_stats().select("record_id", "price_range", "min_plausible_price")
    prices = ctx.conformed(base_price=True).select("record_id", "base_price")
    b, m = F.col("base_price"), F.col("min_plausible_price")
    return stats.join(prices, "record_id", "left").select(
        "record_id", "price_range", F.when(b > 0, (b - m) / b * 100).alias("max_discount_percent"))


def price_drop_count(spark: SparkSession, folder: str) -> DataFrame:
    """Strict price decreases between consecutive history entries priced at least 0.1."""
    ctx = CatalogContext(spark, folder)
    return H.per_record(ctx.record_ids(), H.price_drops(ctx.merged), {"price_drops": 0})


def history_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Incomplete feeds and zero or negative prices, over every raw entry."""
    ctx = CatalogContext(spark, folder)
    out = H.per_record(ctx.record_ids(), H.history_quality(ctx.inputs.price_points),
                       {"has_valid_data": False, "has_zero_prices": False, "has_negative_prices": False})
    return out.select("record_id", "has_valid_data", "has_zero_prices", "has_negative_prices")


def days_to_first_record(spark: SparkSession, folder: str) -> DataFrame:
    """Days from release to the first history entry (0 when the history starts earlier)."""
    return CatalogContext(spark, folder).discounts().select(
        "record_id", F.col("days_to_first_price_record").cast("int"))


def days_to_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Days from release to the first price at or below each discount depth."""
    return CatalogContext(spark, folder).discounts().select(
        "record_id", *[T.days_col(t) for t in T.THRESHOLDS])


def early_discount_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Best discount within 30 and 60 days of release, and the early-discount flags."""
    df = CatalogContext(spark, folder).discounts().withColumns(T.early_flag_columns())
    return df.select("record_id", "discount_pct_at_30d", "discount_pct_at_60d",
                     "has_5pct_discount_at_30d", "has_10pct_discount_at_60d")


def wait_category(spark: SparkSession, folder: str) -> DataFrame:
    """Wait class per discount depth, separating products too recent to judge."""
    df = CatalogContext(spark, folder).targets()
    return df.select("record_id", *[f"{T.days_col(t)}_category" for t in T.THRESHOLDS])


def discount_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Right-censored labels: reached the depth within the horizon, did not, or too recent."""
    df = CatalogContext(spark, folder).targets()
    return df.select("record_id", *[T.label_name(d, p) for d, _, p in T.LABELS])


def merge_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product name after merging duplicates by store id, then by name."""
    ctx = CatalogContext(spark, folder)
    df = ctx.conformed("identity", "release", base_price=True)
    return D.merge_duplicates(df, D.DEDUP_COLUMNS).select("game_name", *[c for c in D.DEDUP_COLUMNS if c != "game_name"])


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price percentiles per provider over every valid entry, with exact counts."""
    ctx = CatalogContext(spark, folder)
    entries = H.classify_entries(ctx.inputs.price_points, ctx.as_of).where(F.col("reject").isNull())
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    agg = entries.groupBy("provider").agg(
        F.percentile_approx("price", probs, 10_000).alias("_q"), F.count(F.lit(1)).alias("n"))
    return agg.select("provider", F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                                         F.col("_q").alias("value"))), "n") \
        .select("provider", "p", "value", "n")
