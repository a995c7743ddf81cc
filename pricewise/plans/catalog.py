"""End-to-end jobs: landing the dump, the deduplicated catalog, the feature table, exploration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from pricewise.operators import association as A
from pricewise.operators import dedup as D
from pricewise.operators import history as H
from pricewise.operators import reports as RP
from pricewise.operators import targets as T
from pricewise.operators.compare import profile_changes
from pricewise.plans.context import CatalogContext
from pricewise.plans.records import scope_condition
from pricewise.session import new_output_dir, source_key, stable_dir
from pricewise.sources import landing as L
from pricewise.sources import schemas as SC
from pricewise.sources import sinks as SK

CATALOG_COLUMNS = [
    "short_url_name", "id_store", "game_name", "publisher", "developer", "release_date", "pssstore_stars_rating",
    "pssstore_stars_rating_count", "base_price", "lowest_price", "is_ps4", "is_ps5", "is_indie", "is_dlc", "is_vr",
    "is_opti_ps5_pro", "is_remaster", "is_ps_exclusive", "has_microtransactions", "has_local_multiplayer",
    "local_multiplayer_max_players", "has_online_multiplayer", "online_multiplayer_max_players", "is_online_only",
    "metacritic_critic_score", "metacritic_critic_userscore", "series_count", "packs_deluxe_count", "dlcs_count",
    "trophies_count", "difficulty", "download_size", "hours_main_story", "hours_completionist", "pegi_rating",
    "esrb_rating", "genres", "rating_descriptions", "voice_languages", "subtitle_languages", "price_history",
]
EXPORT_DROPS = ["genres", "rating_descriptions", "voice_languages", "subtitle_languages", "price_history",
                "short_url_name", "game_name", "publisher", "developer", "esrb_rating", "release_date", "pegi_rating",
                "lowest_price", "download_size", "metacritic_critic_userscore", "days_since_release"]


def land_raw_dump(spark: SparkSession, folder: str, landing_dir: str | None = None) -> DataFrame:
    """Land the crawl dump (resumable, per dump file) and return the typed landing rows."""
    ctx = CatalogContext(spark, folder)
    target = landing_dir or stable_dir(spark, f"landing/{source_key(spark, folder)}")
    L.land(spark, ctx.inputs.raw_records, target)
    return L.read_landed(spark, target).select("record_id", "slug", "request_kind", "has_ps_store", "has_gg_deals",
                                               "has_plat_prices", "status")


def _blank_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, ArrayType):
            cols.append(F.when(F.size(c) > 0, c).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.when(c != "", c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def catalog_frame(ctx: CatalogContext, preset: str = "default") -> DataFrame:
    """The deduplicated 41-column catalog (plus the representative record_id), not yet written."""
    records = ctx.record_table().join(H.nest_histories(ctx.merged), "record_id", "left")
    keep = (F.col("release_date").isNull() | (F.col("release_date") <= F.lit(ctx.as_of).cast("date"))) \
        & scope_condition(preset, ctx.as_of) \
        & (F.col("pegi_rating").isNotNull() | F.col("esrb_rating").isNotNull()) & F.col("lowest_price").isNotNull()
    kept = records.where(keep).select("record_id", "dump_file", "dump_pos", *CATALOG_COLUMNS)
    merged = D.merge_duplicates(kept, ["record_id", *CATALOG_COLUMNS])
    return _blank_to_null(merged.select("record_id", *CATALOG_COLUMNS))


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the store catalog leaves out, each with the first reason that holds.

    ``out_of_scope`` and ``incomplete`` follow the catalog's own filters;
    ``null_key`` marks complete records that can't be merged, because they have
    no store id or no record with their store id has a name.
    """
    ctx = CatalogContext(spark, folder)
    records = ctx.conformed("identity", "release", "ratings", base_price=True)
    records = records.join(H.history_stats(ctx.merged).select("record_id", "lowest_price"), "record_id", "left")
    rated = F.col("pegi_rating").isNotNull() | F.col("esrb_rating").isNotNull()
    reason = (F.when(~scope_condition("default", ctx.as_of), F.lit("out_of_scope"))
              .when(~(rated & F.col("lowest_price").isNotNull()), F.lit("incomplete"))
              .when(F.col("id_store").isNull(), F.lit("null_key")))
    judged = ctx.checkpoint(records.select("record_id", "id_store", "game_name", reason.alias("reason")))
    mergeable = judged.where(F.col("reason").isNull())
    named = mergeable.where(F.col("game_name").isNotNull()).select("id_store").distinct()
    nameless = mergeable.where(F.col("game_name").isNull()).join(named, "id_store", "left_anti")
    return (judged.where(F.col("reason").isNotNull()).select("record_id", "reason")
            .unionByName(nameless.select("record_id", F.lit("null_key").alias("reason"))))


def build_store_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw dump and price feed to the deduplicated catalog with price histories, written as Parquet."""
    ctx = CatalogContext(spark, folder)
    path = out_dir or new_output_dir(spark, "catalog")
    catalog_frame(ctx).write.parquet(path)
    return spark.read.parquet(path)


def catalog_features(ctx: CatalogContext, catalog: DataFrame) -> DataFrame:
    """Features and targets over catalog rows; targets come from each row's own merged history."""
    merged = catalog.select("record_id", F.inline("price_history"))
    return ctx.record_features(base=catalog, merged=merged)


def build_feature_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The feature and target table for modelling, derived from the catalog and written as Parquet."""
    ctx = CatalogContext(spark, folder)
    catalog = ctx.checkpoint(catalog_frame(ctx))
    feats = catalog_features(ctx, catalog)
    has_zero = feats.where(F.col("is_ps5") == 0).limit(1).count() > 0
    drops = EXPORT_DROPS + ([] if has_zero else ["is_ps5"])
    internal = ["vote_momentum", "content_raw", "visibility_raw", "discount_pct_at_30d", "discount_pct_at_60d",
                "days_to_first_price_record", "publisher_raw", "publisher_normalized", "request", "dump_file",
                "dump_pos", "slug", "fetched_at", "is_future", "repaired", "localization_score", "years_since_release"]
    out = feats.drop(*drops, *internal)
    path = out_dir or new_output_dir(spark, "features")
    out.write.parquet(path)
    return spark.read.parquet(path)


def reload_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feature table as CSV, read it back with declared types, and profile each column and what changed in it."""
    table = _blank_to_null(build_feature_table(spark, folder)).drop("record_id")
    path = SK.write_table(table, new_output_dir(spark, "features_csv"), "csv")
    schema = SC.FEATURE_SCHEMA if "is_ps5" in table.columns else SC.schema_without(SC.FEATURE_SCHEMA, "is_ps5")
    return profile_changes(table, SK.read_typed_csv(spark, path, schema), "id_store")


def reload_store_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Export the catalog as CSV, read it back with its lists and price histories, and profile each column and what changed in it."""
    catalog = build_store_catalog(spark, folder).drop("record_id")
    path = SK.write_table(catalog, new_output_dir(spark, "catalog_csv"), "csv")
    return profile_changes(catalog, SK.restore_lists(SK.read_typed_csv(spark, path, SC.CATALOG_SCHEMA), catalog.schema), "id_store")


def explore_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Exploration report over the catalog as one long table: section, item, metric, value."""
    ctx = CatalogContext(spark, folder)
    catalog = ctx.checkpoint(catalog_frame(ctx))
    flat = catalog.drop("price_history", "genres", "rating_descriptions", "voice_languages", "subtitle_languages")
    prof = RP.profile_columns(flat, "catalog", approximate=True)
    parts = [prof.select(F.lit("profile").alias("section"), F.col("column_name").alias("item"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                            for m in ("non_null", "nulls", "null_share", "approx_distinct")])))]
    numeric = ["base_price", "lowest_price", "pssstore_stars_rating", "pssstore_stars_rating_count", "trophies_count",
               "hours_main_story", "download_size", "metacritic_critic_score"]
    desc = RP.describe(catalog, numeric)
    parts.append(desc.select(F.lit("numeric").alias("section"), F.col("column_name").alias("item"),
                             F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                                for m in ("count", "mean", "stddev", "min", "q1", "median", "q3", "max")]))))
    merged = catalog.select("record_id", F.inline("price_history"))
    attrs = catalog.select("record_id", "release_date", "base_price")
    days = T.discount_metrics(merged, attrs)
    reached = {t: {"reached": F.count(T.days_col(t)), "mean_days": F.avg(T.days_col(t)), "min_days": F.min(T.days_col(t)),
                   "max_days": F.max(T.days_col(t))} for t in T.THRESHOLDS}
    parts.append(days.agg(F.array(*[F.struct(F.lit("discounts").alias("section"), F.lit(str(t)).alias("item"), F.lit(m).alias("metric"),
                                             value.cast("double").alias("value")) for t, found in reached.items()
                                    for m, value in found.items()]).alias("rows")).select(F.inline("rows")))
    stats = H.history_stats(merged)
    parts.append(stats.agg(F.avg("entry_count").alias("mean_entries"), F.avg("avg_days_between_updates").alias("mean_cadence"),
                           F.avg("price_range").alias("mean_price_range"))
                 .select(F.lit("history").alias("section"), F.lit("all").alias("item"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                            for m in ("mean_entries", "mean_cadence", "mean_price_range")]))))
    for column in ("pegi_rating", "esrb_rating", "is_ps5", "is_dlc", "is_indie"):
        shares = RP.distribution(catalog, column, F.col(column).cast("string"))
        parts.append(shares.select(F.lit("distribution").alias("section"), F.concat_ws("=", "dimension", F.coalesce("value", F.lit("null"))).alias("item"),
                                   F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                                      for m in ("count", "share")]))))
    correlated = A.spearman(catalog, [c for c in numeric if c != "lowest_price"], "lowest_price")
    parts.append(correlated.select(F.lit("association").alias("section"), F.concat(F.col("feature"), F.lit("~lowest_price")).alias("item"),
                                   F.lit("spearman").alias("metric"), F.col("rho").alias("value")))
    flags = A.cramers_v_matrix(catalog, ["pegi_rating", "is_ps5", "is_dlc", "is_indie", "is_vr"]).where("column_a < column_b")
    parts.append(flags.select(F.lit("association").alias("section"), F.concat_ws("~", "column_a", "column_b").alias("item"),
                              F.lit("cramers_v").alias("metric"), "value"))
    # one section at a time: together, their joins would hold all their small tables on the driver at once
    return reduce(DataFrame.unionByName, [ctx.checkpoint(p) for p in parts])
