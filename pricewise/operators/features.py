"""Engineered features: dates, genres, popularity, localization, size, scorecards.

Each function takes a DataFrame holding the catalog columns it names and adds
its features.  Percentile ranks and percentiles use the distributed helpers in
``pricewise.functions.stats``, so no step sorts the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise import AS_OF
from pricewise.functions.stats import percentile_rank, quantiles, round_half_even, scalars

SEASONS = [((12, 1, 2), "winter"), ((3, 4, 5), "spring"), ((6, 7, 8), "summer")]
GENRE_GROUPS = {
    "action_aventure": ["Action", "FPS", "TPS", "Platformer", "Adventure", "Horror"],
    "roles": ["MMO", "RPG"],
    "sports": ["Sports", "Racing", "Fighting"],
    "reflexion": ["Puzzle", "Simulation", "Strategy"],
    "rapide": ["Music", "Casual", "Arcade"],
}
SCORE_BANDS = {
    "popularity": ["very_low", "low", "medium", "high", "very_high"],
    "content": ["minimal", "light", "standard", "rich", "extensive"],
    "visibility": ["obscure", "low", "moderate", "high", "very_high"],
}
LOCALIZATION_TIERS = [(0, "none"), (5, "minimal"), (15, "basic"), (30, "standard"), (50, "good")]
SIZE_BINS = [(1, "tiny"), (5, "small"), (20, "medium"), (50, "large")]
PRICE_SEGMENTS = [(0.0, 7.99, "0 - 7.99"), (8.0, 14.99, "8 - 14.99"), (15.0, 24.99, "15 - 24.99"),
                  (25.0, 39.99, "25 - 39.99")]
TOP_SEGMENT = (40.0, "40+")
ESRB_AGE = {"Everyone": 3, "Everyone 10+": 7, "Teen": 12, "Mature 17+": 16, "Adults Only 18+": 18}
GIB = float(1024 ** 3)


def date_feature_columns(as_of: str = AS_OF) -> dict[str, Column]:
    r = F.col("release_date")
    days = F.datediff(F.lit(as_of).cast("date"), r)
    month = F.month(r)
    season = F.lit("fall")
    for months, name in reversed(SEASONS):
        season = F.when(month.isin(*months), F.lit(name)).otherwise(season)
    as_of_year = int(as_of[:4])
    return {
        "release_year": F.year(r), "release_month": month, "days_since_release": days,
        "years_since_release": days / 365.25, "game_age_years": (F.lit(as_of_year) - F.year(r)).cast("int"),
        "release_season": season,
    }


def genre_group_columns() -> dict[str, Column]:
    g = F.coalesce(F.col("genres"), F.array().cast("array<string>"))
    return {f"genre_{name}": F.arrays_overlap(g, F.array(*[F.lit(x) for x in members])).cast("int")
            for name, members in GENRE_GROUPS.items()}


def band(score: Column, kind: str) -> Column:
    labels = SCORE_BANDS[kind]
    expr = F.when(score.isNull(), F.lit(None).cast("string"))
    for i, label in enumerate(labels[:-1]):
        expr = expr.when(score <= 20 * (i + 1), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def with_popularity(df: DataFrame) -> DataFrame:
    """Popularity: 60% vote-count rank, 40% vote-momentum rank, one decimal, with bands."""
    votes = F.coalesce(F.col("pssstore_stars_rating_count"), F.lit(0)).cast("double")
    age = F.greatest(F.coalesce(F.col("days_since_release"), F.lit(1)), F.lit(1))
    df = df.withColumn("_votes", votes).withColumn("vote_momentum", votes / age)
    ranked = percentile_rank(df, "_votes", "_rank_votes")
    df = percentile_rank(ranked, "vote_momentum", "_rank_momentum", counted=df)
    score = round_half_even(F.lit(100.0) * F.col("_rank_votes") * 0.6 + F.lit(100.0) * F.col("_rank_momentum") * 0.4, 1)
    return (df.withColumn("popularity_score", score)
            .withColumn("popularity_category", band(F.col("popularity_score"), "popularity"))
            .withColumn("log_pssstore_stars_rating_count", F.log1p(F.col("pssstore_stars_rating_count").cast("double")))
            .drop("_votes", "_rank_votes", "_rank_momentum"))


def language_count_columns() -> dict[str, Column]:
    def count(c: str) -> Column:
        n = F.size(F.filter(F.col(c), lambda x: x.isNotNull() & (F.trim(x) != "")))
        return F.when(F.col(c).isNotNull() & (n > 0), n).cast("int")
    return {"voice_languages_count": count("voice_languages"), "sub_languages_count": count("subtitle_languages")}


def with_localization(df: DataFrame) -> DataFrame:
    """Language counts, localization tier and the percentile score of 3 x voices + subtitles."""
    df = df.withColumns(language_count_columns())
    raw = F.coalesce(F.col("voice_languages_count"), F.lit(0)) * 3 + F.coalesce(F.col("sub_languages_count"), F.lit(0))
    df = df.withColumn("_loc_raw", raw.cast("double"))
    tier = F.when(F.col("_loc_raw") == 0, F.lit("none"))
    for bound, label in LOCALIZATION_TIERS[1:]:
        tier = tier.when(F.col("_loc_raw") <= bound, F.lit(label))
    df = df.withColumn("localization_category", tier.otherwise(F.lit("excellent")))
    df = percentile_rank(df, "_loc_raw", "_loc_rank")
    return df.withColumn("localization_score", round_half_even(F.col("_loc_rank") * 100.0)).drop("_loc_raw", "_loc_rank")


def size_feature_columns() -> dict[str, Column]:
    gb = round_half_even(F.col("download_size") / GIB, 2)
    cat = F.when(gb.isNull() | (gb <= 0), F.lit(None).cast("string"))
    for bound, label in SIZE_BINS:
        cat = cat.when(gb <= bound, F.lit(label))
    return {"download_size_gb": gb, "download_size_category": cat.otherwise(F.lit("huge"))}


def exclusive_content_column() -> dict[str, Column]:
    cond = F.lit(False)
    for c in ("is_ps_exclusive", "is_opti_ps5_pro", "is_vr"):
        cond = cond | F.coalesce(F.col(c) == 1, F.lit(False))
    return {"exclusif_playstation_content": cond.cast("int")}


def unified_age_column() -> dict[str, Column]:
    mapping = F.create_map(*[x for k, v in ESRB_AGE.items() for x in (F.lit(k), F.lit(v))])
    return {"pegi_unified": F.coalesce(F.col("pegi_rating").cast("int"),
                                       F.try_element_at(mapping, F.col("esrb_rating")))}


def price_category_column(price: Column | None = None) -> dict[str, Column]:
    p = F.col("base_price") if price is None else price
    expr = F.when(p.isNull(), F.lit(None).cast("string"))
    for lo, hi, label in PRICE_SEGMENTS:
        expr = expr.when(p.between(lo, hi), F.lit(label))
    return {"price_category": expr.when(p >= TOP_SEGMENT[0], F.lit(TOP_SEGMENT[1]))}


def _ladder(value: Column, steps: list[tuple], default: float = 0.0) -> Column:
    """First matching step of a descending ladder of (threshold, points); ``>=`` comparisons."""
    expr = None
    for threshold, points in steps:
        cond = value >= threshold
        expr = F.when(cond, F.lit(float(points))) if expr is None else expr.when(cond, F.lit(float(points)))
    return expr.otherwise(F.lit(float(default)))


def _n(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _is(c: str) -> Column:
    return F.coalesce(F.col(c) == 1, F.lit(False))


def _pts(cond: Column, points: float) -> Column:
    return F.when(cond, F.lit(float(points))).otherwise(F.lit(0.0))


def content_raw(m_p25: Column, m_p50: Column, m_p75: Column, m_p90: Column) -> Column:
    """Content scorecard; momentum points compare with the catalog's momentum percentiles."""
    price = F.col("base_price")
    trophies = F.col("trophies_count")
    m = F.col("vote_momentum")
    size = F.col("download_size_category")
    loc = F.col("localization_category")
    terms = [
        _pts(F.coalesce(price < 4.9, F.lit(False)), -3),
        F.when(trophies.isNull(), F.lit(-2.0)).otherwise(_ladder(trophies, [(50, 3), (20, 2), (1, 1)])),
        _ladder(_n("pssstore_stars_rating_count"), [(1000, 3), (100, 2), (10, 1)], -2),
        F.when(m >= m_p90, F.lit(6.0)).when(m >= m_p75, F.lit(4.0)).when(m >= m_p50, F.lit(2.0))
        .when(m >= m_p25, F.lit(1.0)).otherwise(F.lit(0.0)),
        _pts(F.col("metacritic_critic_score").isNotNull(), 3),
        _ladder(_n("hours_main_story"), [(20, 5), (10, 3), (5, 1)]),
        _ladder(_n("hours_completionist"), [(50, 5), (20, 3), (10, 2)]),
        _pts(F.col("hours_main_story").isNull() & F.col("hours_completionist").isNull(), -2),
        F.when(F.col("download_size").isNull(), F.lit(-1.0)).when(size == "huge", F.lit(5.0))
        .when(size == "large", F.lit(4.0)).when(size == "medium", F.lit(2.0)).when(size == "small", F.lit(1.0))
        .otherwise(F.lit(0.0)),
        F.when(loc == "excellent", F.lit(5.0)).when(loc == "good", F.lit(4.0)).when(loc == "standard", F.lit(3.0))
        .when(loc == "basic", F.lit(1.0)).when(loc == "none", F.lit(-3.0)).otherwise(F.lit(0.0)),
        _ladder(_n("dlcs_count"), [(10, 4), (5, 3), (1, 1)]),
        F.when(_n("packs_deluxe_count") >= 3, F.lit(3.0)).when(_n("packs_deluxe_count") > 0, F.lit(1.0)).otherwise(F.lit(0.0)),
        _pts(_is("is_vr"), 3), _pts(_is("has_online_multiplayer"), 3), _pts(_is("has_local_multiplayer"), 2),
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def with_content_score(df: DataFrame) -> DataFrame:
    """Content scorecard scaled between the catalog's 5th and 95th percentiles, with bands.

    Needs vote_momentum, download_size_category and localization_category.
    """
    mq = quantiles(df, "vote_momentum", [0.25, 0.5, 0.75, 0.9]).groupBy().pivot("p", [0.25, 0.5, 0.75, 0.9]).agg(F.first("q"))
    mq = mq.toDF("_m25", "_m50", "_m75", "_m90")
    df = df.withColumns(scalars(mq))
    df = df.withColumn("content_raw", content_raw(F.col("_m25"), F.col("_m50"), F.col("_m75"), F.col("_m90")))
    rq = quantiles(df, "content_raw", [0.05, 0.95]).groupBy().pivot("p", [0.05, 0.95]).agg(F.first("q")).toDF("_p5", "_p95")
    df = df.withColumns(scalars(rq))
    spread = F.col("_p95") - F.col("_p5")
    scaled = F.when(spread > 0, (F.col("content_raw") - F.col("_p5")) / spread * 100)
    clipped = F.when(scaled.isNotNull(), F.least(F.greatest(scaled, F.lit(0.0)), F.lit(100.0)))
    df = df.withColumn("content_score", round_half_even(clipped))
    return (df.withColumn("content_category", band(F.col("content_score"), "content"))
            .drop("_m25", "_m50", "_m75", "_m90", "_p5", "_p95"))


TIER_POINTS = {"aaa": 10, "aa": 6, "indie_quality": 4, "specialized": 3, "other": -2, "unknown": 0}


def visibility_raw() -> Column:
    price = F.col("base_price")
    critic = F.col("metacritic_critic_score")
    tier = F.col("publisher_category")
    tier_points = F.lit(0.0)
    for name, pts in TIER_POINTS.items():
        tier_points = F.when(tier == name, F.lit(float(pts))).otherwise(tier_points)
    terms = [
        _pts(F.coalesce(price < 4.9, F.lit(False)), -3),
        _pts(F.col("trophies_count").isNull(), -2),
        _ladder(_n("pssstore_stars_rating_count"), [(1000, 5), (500, 4), (100, 3), (50, 2), (10, 1)], -3),
        F.coalesce(F.col("popularity_score"), F.lit(0.0)) / 100 * 12,
        F.when(critic.isNotNull(), F.lit(4.0)).otherwise(F.lit(-2.0)),
        F.when(critic >= 80, F.lit(4.0)).when(critic >= 70, F.lit(2.0)).otherwise(F.lit(0.0)),
        _pts(F.col("hours_main_story").isNotNull(), 2),
        _pts(F.col("hours_completionist").isNotNull(), 1),
        _pts(_n("voice_languages_count") > 0, 2),
        _pts(_n("voice_languages_count") >= 3, 2),
        _pts(_n("sub_languages_count") >= 5, 2),
        tier_points,
        _ladder(_n("publisher_game_count"), [(50, 4), (20, 3), (10, 2), (5, 1)]),
        _ladder(_n("dlcs_count"), [(10, 4), (5, 3), (1, 2)]),
        F.when(_n("packs_deluxe_count") >= 2, F.lit(3.0)).when(_n("packs_deluxe_count") == 1, F.lit(1.0)).otherwise(F.lit(0.0)),
        _pts(F.col("difficulty").isNotNull(), 1),
        _pts(_is("is_vr"), 3), _pts(_is("has_online_multiplayer"), 3), _pts(_is("has_local_multiplayer"), 2),
        _pts(_is("is_opti_ps5_pro"), 2), _pts(_is("is_ps_exclusive"), 4),
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def with_visibility_score(df: DataFrame) -> DataFrame:
    """Visibility scorecard ranked into percentiles (0-100), with bands.

    Needs the popularity score, language counts, publisher tier and count.
    """
    df = df.withColumn("visibility_raw", visibility_raw())
    df = percentile_rank(df, "visibility_raw", "_vis_rank")
    return (df.withColumn("visibility_score", round_half_even(F.col("_vis_rank") * 100.0))
            .withColumn("visibility_category", band(F.col("visibility_score"), "visibility"))
            .drop("_vis_rank"))
