"""Jobs deriving engineered features for every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import features as FE
from pricewise.operators import publishers as P
from pricewise.plans.context import CatalogContext


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Release year, month, age and season relative to the crawl snapshot."""
    ctx = CatalogContext(spark, folder)
    df = ctx.conformed("release").withColumns(FE.date_feature_columns(ctx.as_of))
    return df.select("record_id", "release_year", "release_month", "days_since_release",
                     "years_since_release", "game_age_years", "release_season")


def publisher_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Importance tier of each record's publisher, by name fragments."""
    ctx = CatalogContext(spark, folder)
    df = ctx.checkpoint(ctx.conformed("publisher").select("record_id", "publisher"))
    return P.with_tier(df, ctx.inputs.publisher_tiers).select("record_id", "publisher_category")


def publisher_size(spark: SparkSession, folder: str) -> DataFrame:
    """Records per publisher, binned by catalog size."""
    ctx = CatalogContext(spark, folder)
    df = P.publisher_size(ctx.conformed("publisher").select("record_id", "publisher"))
    return df.select("record_id", "publisher_game_count", "publisher_game_count_cat")


def genre_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Five overlapping genre-group flags."""
    df = CatalogContext(spark, folder).conformed("genres").withColumns(FE.genre_group_columns())
    return df.select("record_id", *[f"genre_{g}" for g in FE.GENRE_GROUPS])


def popularity_score(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity from vote volume and momentum as percentile ranks, with bands."""
    ctx = CatalogContext(spark, folder)
    df = ctx.conformed("release", "reviews").withColumns(FE.date_feature_columns(ctx.as_of))
    df = FE.with_popularity(df.select("record_id", "pssstore_stars_rating_count", "days_since_release"))
    return df.select("record_id", "popularity_score", "popularity_category", "log_pssstore_stars_rating_count")


def localization_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Voice and subtitle counts, localization tier and percentile score."""
    ctx = CatalogContext(spark, folder)
    df = FE.with_localization(ctx.conformed("languages").select("record_id", "voice_languages", "subtitle_languages"))
    return df.select("record_id", "voice_languages_count", "sub_languages_count",
                     "localization_category", "localization_score")


def size_features(spark: SparkSession, folder: str) -> DataFrame:
    """Download size in gigabytes and its bin."""
    df = CatalogContext(spark, folder).conformed("download_size").withColumns(FE.size_feature_columns())
    return df.select("record_id", "download_size_gb", "download_size_category")


def unified_age_rating(spark: SparkSession, folder: str) -> DataFrame:
    """One age rating from PEGI or ESRB, and the PlayStation-exclusive content flag."""
    df = CatalogContext(spark, folder).conformed("ratings", "flags", "vr")
    df = df.withColumns(FE.unified_age_column()).withColumns(FE.exclusive_content_column())
    return df.select("record_id", "pegi_unified", "exclusif_playstation_content")


def price_category(spark: SparkSession, folder: str) -> DataFrame:
    """Closed base-price segments."""
    df = CatalogContext(spark, folder).conformed(base_price=True).withColumns(FE.price_category_column())
    return df.select("record_id", "price_category")


def content_score(spark: SparkSession, folder: str) -> DataFrame:
    """Content-richness scorecard scaled between catalog percentiles, with bands."""
    df = CatalogContext(spark, folder).record_features()
    return df.select("record_id", "content_raw", "content_score", "content_category")


def visibility_score(spark: SparkSession, folder: str) -> DataFrame:
    """Market-visibility scorecard ranked into percentiles, with bands."""
    df = CatalogContext(spark, folder).record_features()
    return df.select("record_id", "visibility_raw", "visibility_score", "visibility_category")
