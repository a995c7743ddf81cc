"""Jobs that conform each crawl record into typed catalog columns.

Every job takes a session and the folder holding the crawl tables and
returns one row per ``record_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import conform as C
from pricewise.operators import publishers as P
from pricewise.plans.context import CatalogContext


def _select(ctx: CatalogContext, group: str, columns: list[str], **kw) -> DataFrame:
    return ctx.conformed(group, **kw).select("record_id", *columns)


def conform_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Name, store id, publisher and developer, from the first provider holding each key."""
    return _select(CatalogContext(spark, folder), "identity",
                   ["short_url_name", "game_name", "publisher", "id_store", "developer"])


def conform_release_date(spark: SparkSession, folder: str) -> DataFrame:
    """Release date from the store, else the price tracker; flags dates after the snapshot."""
    return _select(CatalogContext(spark, folder), "release", ["release_date", "is_future"])


def conform_base_price(spark: SparkSession, folder: str) -> DataFrame:
    """Euro base price from the tracker, repaired from the deals-site history maximum."""
    ctx = CatalogContext(spark, folder)
    return ctx.conformed(base_price=True).select("record_id", "base_price", "repaired")


def conform_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """PS4, PS5 and DLC flags from the crawl list and provider hints."""
    return _select(CatalogContext(spark, folder), "platforms", ["is_ps4", "is_ps5", "is_dlc"])


def conform_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Series, deluxe-pack and DLC counts from the deals site."""
    return _select(CatalogContext(spark, folder), "counts", ["series_count", "packs_deluxe_count", "dlcs_count"])


def conform_trophies(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the tracker's non-negative trophy counts."""
    return _select(CatalogContext(spark, folder), "trophies", ["trophies_count"])


def conform_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Indie, PS5 Pro, exclusivity, microtransaction and remaster flags."""
    return _select(CatalogContext(spark, folder), "flags",
                   ["is_indie", "is_opti_ps5_pro", "is_ps_exclusive", "has_microtransactions", "is_remaster"])


def conform_vr_flag(spark: SparkSession, folder: str) -> DataFrame:
    """VR support from any provider's evidence."""
    return _select(CatalogContext(spark, folder), "vr", ["is_vr"])


def conform_local_play(spark: SparkSession, folder: str) -> DataFrame:
    """Local multiplayer availability and player count."""
    return _select(CatalogContext(spark, folder), "local_play",
                   ["has_local_multiplayer", "local_multiplayer_max_players"])


def conform_online_play(spark: SparkSession, folder: str) -> DataFrame:
    """Online play availability, player count and online-only flag."""
    return _select(CatalogContext(spark, folder), "online_play",
                   ["has_online_multiplayer", "online_multiplayer_max_players", "is_online_only"])


def conform_playtime(spark: SparkSession, folder: str) -> DataFrame:
    """Main-story and completionist hours."""
    return _select(CatalogContext(spark, folder), "playtime", ["hours_main_story", "hours_completionist"])


def conform_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Difficulty from the tracker, or 8 for a 'Difficult' deals-site tag."""
    return _select(CatalogContext(spark, folder), "difficulty", ["difficulty"])


def conform_download_size(spark: SparkSession, folder: str) -> DataFrame:
    """PS5 download size in bytes."""
    return _select(CatalogContext(spark, folder), "download_size", ["download_size"])


def conform_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Critic and user scores, store star average and vote count."""
    return _select(CatalogContext(spark, folder), "reviews",
                   ["metacritic_critic_score", "metacritic_critic_userscore",
                    "pssstore_stars_rating", "pssstore_stars_rating_count"])


def conform_age_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """PEGI age, ESRB label and content descriptors, gaps filled from the tracker's code."""
    return _select(CatalogContext(spark, folder), "ratings", ["pegi_rating", "esrb_rating", "rating_descriptions"])


def conform_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Voice and subtitle languages from deals-site names and tracker codes."""
    return _select(CatalogContext(spark, folder), "languages", ["voice_languages", "subtitle_languages"])


def conform_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genres from provider flags and deals-site tags, in the fixed order."""
    return _select(CatalogContext(spark, folder), "genres", ["genres"])


def conform_feature_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive feature tags from deals-site features and allow-listed tags."""
    return _select(CatalogContext(spark, folder), "feature_tags", ["feature_tags"])


def normalize_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw publisher names with legal and regional suffixes, punctuation and case removed."""
    ctx = CatalogContext(spark, folder)
    return ctx.conformed("publisher").select("record_id", "publisher_raw",
                                             F.col("publisher_normalized").alias("publisher"))


def merge_publisher_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized publishers mapped to canonical names (see ``publisher_merge_report``)."""
    ctx = CatalogContext(spark, folder)
    return ctx.conformed("publisher").select("record_id", "publisher")


def publisher_merge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null publishers before and after the alias merge, and the reduction."""
    ctx = CatalogContext(spark, folder)
    return P.alias_merge_report(ctx.conformed("publisher"))


PRESETS = {
    # preset: (release cutoff, minimum price for PS5 games, PS4 games, DLC)
    "default": ("2020-11-10", 1.0, -1.0, -1.0),
    "ps5_games": ("2020-10-10", 1.0, 200.0, 200.0),
    "cheap_floor": ("2020-10-10", 4.9, 18.9, 14.9),
}


def scope_condition(preset: str, as_of: str) -> F.Column:
    cutoff, ps5, ps4, dlc = PRESETS[preset]
    r, b, req = F.col("release_date"), F.col("base_price"), F.col("request")

    def floor(v: float) -> float:
        return 1000.0 if v < 0 else v

    minimum = (F.when(req == "games_ps5", F.lit(floor(ps5))).when(req == "games_ps4", F.lit(floor(ps4)))
               .when(req == "dlcs_ps5", F.lit(floor(dlc))))
    not_future = r.isNull() | (r <= F.lit(as_of).cast("date"))
    known = req.isin(*C.REQUEST_KINDS)
    checked = r.isNotNull() & (r >= F.lit(cutoff).cast("date")) & b.isNotNull() & (b >= minimum)
    return F.coalesce(not_future & (~F.coalesce(known, F.lit(False)) | checked), F.lit(False))


def in_scope(ctx: CatalogContext, preset: str = "default") -> DataFrame:
    """record_id of records in scope under ``preset``."""
    df = ctx.conformed("release", base_price=True)
    return df.where(scope_condition(preset, ctx.as_of)).select("record_id")


def filter_scope(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope decision for every record under each release-date and minimum-price preset."""
    ctx = CatalogContext(spark, folder)
    df = ctx.conformed("release", base_price=True).select("record_id", "request", "release_date", "base_price")
    presets = F.array(*[F.struct(F.lit(name).alias("preset"), scope_condition(name, ctx.as_of).alias("in_scope"))
                        for name in PRESETS])
    return df.select("record_id", F.inline(presets)).select("preset", "record_id", "in_scope")


def filter_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records: an age rating and a usable lowest price."""
    ctx = CatalogContext(spark, folder)
    ratings = ctx.conformed("ratings").select("record_id", "pegi_rating", "esrb_rating")
    lowest = ctx.history_stats().select("record_id", "lowest_price")
    df = ratings.join(lowest, "record_id", "left")
    return df.select("record_id", ((F.col("pegi_rating").isNotNull() | F.col("esrb_rating").isNotNull())
                                   & F.col("lowest_price").isNotNull()).alias("complete"))
