"""Exploration reports over the conformed records and their price histories.

Each job aggregates the whole record table (or the raw tables) into a small
report; the numbers are what the exploration charts plot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.lookups import literal_map
from pricewise.functions.stats import quantiles, quantiles_wide, scalars, unpivot
from pricewise.functions.text import trim_space
from pricewise.operators import features as FE
from pricewise.operators import reports as RP
from pricewise.operators import targets as T
from pricewise.operators.history import history_quality as _quality
from pricewise.operators.history import price_drops
from pricewise.plans.context import CatalogContext


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null counts and shares and exact distinct counts of every raw column."""
    ctx = CatalogContext(spark, folder)
    return RP.profile_columns(ctx.inputs.raw_records, "raw_records").unionByName(
        RP.profile_columns(ctx.inputs.price_points, "price_points"))


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The same profile with approximate distinct counts, for cheap daily monitoring."""
    ctx = CatalogContext(spark, folder)
    return RP.profile_columns(ctx.inputs.raw_records, "raw_records", approximate=True).unionByName(
        RP.profile_columns(ctx.inputs.price_points, "price_points", approximate=True))


DESCRIBED = ["base_price", "pssstore_stars_rating", "pssstore_stars_rating_count", "metacritic_critic_score",
             "hours_main_story", "download_size", "trophies_count"]


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, standard deviation, extremes and quartiles of the main numeric fields."""
    ctx = CatalogContext(spark, folder)
    df = ctx.conformed("reviews", "playtime", "download_size", "trophies", base_price=True)
    return RP.describe(df, DESCRIBED)


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Records per crawl list and per PEGI age, with shares and a null group."""
    df = CatalogContext(spark, folder).conformed("ratings")
    return RP.distribution(df, "request", F.col("request")).unionByName(
        RP.distribution(df, "pegi_rating", F.col("pegi_rating").cast("string")))


def _ages(ctx: CatalogContext) -> DataFrame:
    df = ctx.conformed("release").select("record_id", "release_date")
    return df.withColumn("age", T.age_days(F.col("release_date"), ctx.as_of))


def release_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Release-date range, missing dates, typical age and counts of recent and old records."""
    ctx = CatalogContext(spark, folder)
    df = _ages(ctx)
    a = F.col("age")
    agg = df.agg(
        F.min("release_date").alias("first_release"), F.max("release_date").alias("last_release"),
        F.count_if(F.col("release_date").isNull()).alias("missing"),
        F.avg("age").alias("mean_age"), F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        *[F.count_if((a >= 0) & (a <= d)).alias(f"recent_{d}") for d in (30, 90, 180, 365)],
        *[F.count_if(a / 365.25 >= y).alias(f"older_{y}y") for y in (2, 5, 10)],
        F.count("release_date").alias("_dated"))
    out = agg.withColumns(scalars(_median_of(df, "age", "median_age")))
    return out.select("first_release", "last_release",
                      F.datediff("last_release", "first_release").alias("span_days"), "missing",
                      "mean_age", "median_age", "min_age", "max_age",
                      "recent_30", "recent_90", "recent_180", "recent_365", "older_2y", "older_5y", "older_10y",
                      F.try_divide(F.col("recent_365"), F.col("_dated").cast("double")).alias("share_recent_365"))


def release_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Releases per year, and per calendar month with all twelve months present."""
    ctx = CatalogContext(spark, folder)
    dated = ctx.conformed("release").where(F.col("release_date").isNotNull())
    years = dated.groupBy(F.year("release_date").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    months = dated.groupBy(F.month("release_date").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    months = RP.zero_filled(spark, list(range(1, 13)), months, "value", "int")
    return (years.select(F.lit("year").alias("period"), "value", "count")
            .unionByName(months.select(F.lit("month").alias("period"), "value", "count")))


def token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each trimmed deals-site tag, and records per genre."""
    ctx = CatalogContext(spark, folder)
    df = ctx.conformed("genres", keep_raw=True)
    tags = F.try_variant_get(F.col("gg"), "$.Tags", "string")
    tag_counts = (df.select(F.explode(F.split(tags, ",")).alias("t")).select(trim_space(F.col("t")).alias("token"))
                  .where(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    genre_counts = (df.select(F.explode(F.array_distinct("genres")).alias("token"))
                    .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    return (tag_counts.select(F.lit("tag").alias("source"), "token", "count")
            .unionByName(genre_counts.select(F.lit("genre").alias("source"), "token", "count")))


FLAGS = ["is_ps4", "is_ps5", "is_dlc", "is_indie", "is_opti_ps5_pro", "is_ps_exclusive",
         "has_microtransactions", "is_remaster", "is_vr"]


def flag_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of records with each binary flag at 1 and at 0 (nulls stay in the denominator)."""
    df = CatalogContext(spark, folder).conformed("platforms", "flags", "vr")
    long = unpivot(df, FLAGS, "flag", "v", value_type="int")
    agg = long.groupBy("flag").agg(F.count_if(F.col("v") == 1).alias("ones"), F.count_if(F.col("v") == 0).alias("zeros"),
                                   F.count(F.lit(1)).alias("n"))
    out = agg.select("flag", F.coalesce(F.try_divide(F.col("ones") * 100.0, F.col("n")), F.lit(0.0)).alias("pct_one"),
                     F.coalesce(F.try_divide(F.col("zeros") * 100.0, F.col("n")), F.lit(0.0)).alias("pct_zero"))
    return RP.zero_filled(spark, FLAGS, out.withColumn("count", F.lit(0)), "flag").select(
        "flag", F.coalesce("pct_one", F.lit(0.0)).alias("pct_one"), F.coalesce("pct_zero", F.lit(0.0)).alias("pct_zero"))


def platform_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Records on both consoles, PS4 only and PS5 only."""
    df = CatalogContext(spark, folder).conformed("platforms")
    p4, p5 = F.col("is_ps4"), F.col("is_ps5")
    return df.agg(F.count_if((p4 == 1) & (p5 == 1)).alias("both"), F.count_if((p4 == 1) & (p5 == 0)).alias("ps4_only"),
                  F.count_if((p5 == 1) & (p4 == 0)).alias("ps5_only"))


PRICE_OVERVIEW_SEGMENTS = [("0 - 7.99", 0.0, 7.99), ("8 - 14.99", 8.0, 14.99), ("15 - 24.99", 15.0, 24.99),
                           ("25 - 39.99", 25.0, 39.99), ("40+", 40.0, 150.0)]


def price_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per base-price segment (the overview chart stops the top segment at 150)."""
    df = CatalogContext(spark, folder).conformed(base_price=True)
    p = F.col("base_price")
    row = df.agg(*[F.count_if(p.between(lo, hi)).alias(f"s{i}") for i, (_, lo, hi) in enumerate(PRICE_OVERVIEW_SEGMENTS)])
    pairs = F.array(*[F.struct(F.lit(name).alias("segment"), F.col(f"s{i}").alias("count"))
                      for i, (name, _, _) in enumerate(PRICE_OVERVIEW_SEGMENTS)])
    return row.select(F.inline(pairs))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histograms of base price (30 bins) and days to 50% off (50 bins)."""
    df = CatalogContext(spark, folder).discounts()
    return RP.histogram(df, "base_price", "base_price", 30).unionByName(
        RP.histogram(df, "days_to_50", T.days_col(50), 50))


def discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per discount depth: records that reached it and the days it took."""
    ctx = CatalogContext(spark, folder)
    days = [T.days_col(t) for t in T.THRESHOLDS]
    # The per-record days feed four aggregations; write them once instead of
    # merging the price histories for each.
    df = ctx.checkpoint(ctx.discounts().select(*days))
    long = unpivot(df, days, "_c", "days").withColumn(
        "threshold", F.regexp_extract("_c", "([0-9]+)", 1).cast("int"))
    agg = long.groupBy("threshold").agg(F.count("days").alias("reached"), F.avg("days").alias("mean_days"),
                                        F.min("days").cast("int").alias("min_days"), F.max("days").cast("int").alias("max_days"),
                                        F.count(F.lit(1)).alias("_all"))
    med = quantiles(long, "days", [0.5], by=["threshold"]).select("threshold", F.col("q").alias("median_days"))
    return (agg.join(med, "threshold", "left")
            .select("threshold", "reached", (F.col("reached") * 100.0 / F.col("_all")).alias("pct_reached"),
                    "median_days", "mean_days", "min_days", "max_days").orderBy("threshold"))


def wait_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Records per wait class for each depth, every class listed."""
    df = CatalogContext(spark, folder).targets()
    cats = [f"{T.days_col(t)}_category" for t in T.THRESHOLDS]
    long = unpivot(df, cats, "_c", "category", value_type="string").withColumn(
        "threshold", F.regexp_extract("_c", "([0-9]+)", 1).cast("int"))
    counts = (long.groupBy("threshold", "category").agg(F.count(F.lit(1)).alias("count"))
              .withColumn("_all", F.sum("count").over(Window.partitionBy("threshold"))))
    totals = counts.groupBy("threshold").agg(F.max("_all").alias("_all"))
    grid = spark.createDataFrame([(t, c) for t in T.THRESHOLDS for c in T.WAIT_LABELS], "threshold int, category string")
    return (grid.join(F.broadcast(totals), "threshold", "left")
            .join(counts.drop("_all"), ["threshold", "category"], "left")
            .select("threshold", "category", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    (F.coalesce("count", F.lit(0)) / F.col("_all")).alias("share")))


def history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog-wide roll-up of the per-record history statistics, with anomaly counts."""
    ctx = CatalogContext(spark, folder)
    stats = ctx.history_stats()
    prices = ctx.conformed(base_price=True).select("record_id", "base_price")
    quality = ctx.inputs.price_points.transform(_quality)
    drops = price_drops(ctx.merged)
    df = (stats.join(prices, "record_id", "left").join(drops, "record_id", "left").join(quality, "record_id", "left")
          .withColumn("price_drops", F.coalesce("price_drops", F.lit(0)))
          .withColumn("max_discount_percent", F.when(F.col("base_price") > 0, (F.col("base_price") - F.col("min_plausible_price")) / F.col("base_price") * 100)))
    # One row per record; written once so the roll-up and the median do not
    # each merge the price histories again.
    df = ctx.checkpoint(df)
    has = F.col("entry_count") > 0
    agg = df.agg(
        F.count_if(has).alias("with_history"), F.count_if(~has).alias("without_history"),
        F.min("first_date").alias("earliest_date"), F.max("last_date").alias("latest_date"),
        F.avg(F.when(has, F.col("entry_count"))).alias("mean_entries"),
        F.avg(F.when(has, F.col("price_drops"))).alias("mean_drops"),
        F.count_if(has & (F.col("price_drops") == 0)).alias("no_drop_records"),
        F.avg(F.when(has, F.col("avg_days_between_updates"))).alias("mean_cadence"),
        F.avg(F.when(has, F.col("max_discount_percent"))).alias("mean_max_discount"),
        F.count_if(F.coalesce("has_zero_prices", F.lit(False))).alias("zero_price_records"),
        F.count_if(F.coalesce("has_negative_prices", F.lit(False))).alias("negative_price_records"),
        F.count_if(~F.coalesce("has_valid_data", F.lit(False))).alias("invalid_records"))
    med = quantiles(df.where(has).select(F.col("entry_count").cast("double").alias("v")), "v", [0.5])
    med = med.agg(F.max("q").alias("median_entries"))
    return agg.withColumns(scalars(med)).select(
        "with_history", "without_history", "earliest_date", "latest_date", "mean_entries", "median_entries",
        "mean_drops", "no_drop_records", "mean_cadence", "mean_max_discount", "zero_price_records",
        "negative_price_records", "invalid_records")


def _median_of(df: DataFrame, column: str, name: str) -> DataFrame:
    q = quantiles(df.select(F.col(column).cast("double").alias("v")), "v", [0.5])
    return q.agg(F.max("q").alias(name))


def series_dlc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records in a series, with DLC, or selling microtransactions."""
    df = CatalogContext(spark, folder).conformed("counts", "flags")
    s, d = F.col("series_count"), F.col("dlcs_count")
    agg = df.agg(F.count(F.lit(1)).alias("records"), F.count_if(s > 0).alias("in_series"),
                 F.avg(F.when(s > 0, s)).alias("mean_series"), F.max(F.when(s > 0, s)).alias("max_series"),
                 F.count_if(d > 0).alias("with_dlc"), F.avg(F.when(d > 0, d)).alias("mean_dlc"),
                 F.count_if(F.col("has_microtransactions") == 1).alias("with_microtransactions"))
    out = agg.withColumns({**scalars(_median_of(df.where(s > 0), "series_count", "median_series")),
                           **scalars(_median_of(df.where(d > 0), "dlcs_count", "median_dlc"))})
    return out.select("records", "in_series", F.try_divide(F.col("in_series") * 100.0, F.col("records")).alias("pct_in_series"),
                      "mean_series", "median_series", "max_series", "with_dlc",
                      F.try_divide(F.col("with_dlc") * 100.0, F.col("records")).alias("pct_with_dlc"),
                      "mean_dlc", "median_dlc", "with_microtransactions")


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store stars, vote counts and critic coverage."""
    df = CatalogContext(spark, folder).conformed("reviews")
    critic = F.col("metacritic_critic_score")
    agg = df.agg(F.avg("pssstore_stars_rating").alias("mean_stars"), F.avg("pssstore_stars_rating_count").alias("mean_votes"),
                 F.count(critic).alias("critic_records"), F.avg(critic).alias("mean_critic"),
                 F.avg(F.when(critic.isNotNull(), F.col("metacritic_critic_userscore"))).alias("mean_user"),
                 F.count(F.lit(1)).alias("_all"))
    out = agg.withColumns({**scalars(_median_of(df, "pssstore_stars_rating", "median_stars")),
                           **scalars(_median_of(df, "pssstore_stars_rating_count", "median_votes"))})
    return out.select("mean_stars", "median_stars", "mean_votes", "median_votes", "critic_records", "mean_critic",
                      "mean_user", F.try_divide(F.col("critic_records") * 100.0, F.col("_all")).alias("critic_coverage_pct"))


def mean_price_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean positive base price per PEGI age and per ESRB label."""
    df = CatalogContext(spark, folder).conformed("ratings", base_price=True)
    p = F.col("base_price")

    def per(dim: str, col) -> DataFrame:
        return (df.where(col.isNotNull()).groupBy(col.alias("value"))
                .agg(F.count_if(p > 0).alias("priced"), F.avg(F.when(p > 0, p)).alias("mean_price"))
                .select(F.lit(dim).alias("dimension"), "value", "priced", "mean_price"))
    return per("pegi", F.col("pegi_rating").cast("string")).unionByName(per("esrb", F.col("esrb_rating")))


def genre_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records per genre group and by how many groups they belong to."""
    df = CatalogContext(spark, folder).conformed("genres").withColumns(FE.genre_group_columns())
    names = list(FE.GENRE_GROUPS)
    total = F.lit(0)
    for g in names:
        total = total + F.col(f"genre_{g}")
    df = df.withColumn("_k", total)
    k_label = F.when(F.col("_k") >= 3, F.lit("3+")).otherwise(F.col("_k").cast("string"))
    aggs = [F.sum(f"genre_{g}").alias(g) for g in names] + [F.count_if(k_label == v).alias(f"k{v}") for v in ("0", "1", "2", "3+")]
    row = df.agg(*aggs, F.count(F.lit(1)).alias("_all"))
    pairs = ([F.struct(F.lit("group").alias("dimension"), F.lit(g).alias("value"), F.coalesce(F.col(g), F.lit(0)).cast("bigint").alias("count")) for g in names]
             + [F.struct(F.lit("groups_per_record").alias("dimension"), F.lit(v).alias("value"), F.col(f"k{v}").cast("bigint").alias("count"))
                for v in ("0", "1", "2", "3+")])
    return row.select(F.inline(F.array(*pairs)), "_all").select(
        "dimension", "value", "count", F.try_divide(F.col("count"), F.col("_all").cast("double")).alias("share"))


CONTENT_MEDIANS = {"hours_main_story": "median_hours_main", "hours_completionist": "median_hours_completionist",
                   "trophies_count": "median_trophies", "size_gb": "median_size_gb"}


def content_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Playtime, languages, trophies, download size and difficulty of every record, in one row.

    Language counts are 0 when a record lists none; difficulty statistics
    cover the records that have one (easy up to 3, medium up to 7, hard above).
    """
    df = (CatalogContext(spark, folder).conformed("playtime", "languages", "trophies", "download_size", "difficulty")
          .withColumns(FE.language_count_columns())
          .withColumn("size_gb", F.col("download_size") / FE.GIB))
    voice = F.coalesce(F.col("voice_languages_count"), F.lit(0))
    subs = F.coalesce(F.col("sub_languages_count"), F.lit(0))
    d = F.col("difficulty")
    agg = df.agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("hours_main_story").alias("mean_hours_main"), F.max("hours_main_story").alias("max_hours_main"),
        F.avg("hours_completionist").alias("mean_hours_completionist"),
        F.max("hours_completionist").alias("max_hours_completionist"),
        F.avg(voice).alias("mean_voice_languages"), F.avg(subs).alias("mean_subtitle_languages"),
        F.count_if(voice > 0).alias("with_voice"), F.count_if(subs > 0).alias("with_subtitles"),
        F.avg("trophies_count").alias("mean_trophies"), F.count_if(F.col("trophies_count") == 0).alias("without_trophies"),
        F.avg("size_gb").alias("mean_size_gb"), F.max("size_gb").alias("max_size_gb"),
        F.avg(d).alias("mean_difficulty"), F.count_if(d <= 3).alias("easy"),
        F.count_if((d > 3) & (d <= 7)).alias("medium"), F.count_if(d > 7).alias("hard"))
    med = quantiles_wide(df, list(CONTENT_MEDIANS), {"median": 0.5}).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(n) for c, n in CONTENT_MEDIANS.items()])

    def share(c: str):
        return F.try_divide(F.col(c) * 100.0, F.col("records")).alias(f"pct_{c}")

    return agg.withColumns(scalars(med)).select(
        "records", "mean_hours_main", "median_hours_main", "max_hours_main", "mean_hours_completionist",
        "median_hours_completionist", "max_hours_completionist", "mean_voice_languages", "mean_subtitle_languages",
        "with_voice", share("with_voice"), "with_subtitles", share("with_subtitles"), "mean_trophies",
        "median_trophies", "without_trophies", "mean_size_gb", "median_size_gb", "max_size_gb", "mean_difficulty",
        "easy", "medium", "hard")


SIZE_RANGES = [("0-1", 0, 1), ("1-5", 1, 5), ("5-10", 5, 10), ("10-25", 10, 25), ("25-50", 25, 50), ("50-150", 50, 150)]


def size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Records per download-size range in gigabytes (right-closed ranges)."""
    df = CatalogContext(spark, folder).conformed("download_size")
    g = F.col("download_size") / FE.GIB
    row = df.agg(*[F.count_if((g > lo) & (g <= hi)).alias(f"r{i}") for i, (_, lo, hi) in enumerate(SIZE_RANGES)])
    return row.select(F.inline(F.array(*[F.struct(F.lit(n).alias("size_range"), F.col(f"r{i}").alias("count"))
                                         for i, (n, _, _) in enumerate(SIZE_RANGES)])))


def _genre_counts(df: DataFrame) -> DataFrame:
    return (df.select(F.explode(F.array_distinct("genres")).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("count")))


def top_tokens_with_other(spark: SparkSession, folder: str, k: int = 11, other: str = "Autres") -> DataFrame:
    """The k most frequent genres plus one remainder row for the rest."""
    counts = _genre_counts(CatalogContext(spark, folder).conformed("genres"))
    total = counts.agg(F.sum("count").alias("_total"))
    top = RP.top_values(counts, "token", k)
    rest = (counts.join(F.broadcast(top.select("token")), "token", "left_anti")
            .agg(F.sum("count").alias("count")).where(F.col("count") > 0)
            .select(F.lit(k + 1).alias("rank"), F.lit(other).alias("token"), "count"))
    return (top.select("rank", "token", "count").unionByName(rest).withColumns(scalars(total))
            .select(F.col("rank").cast("int"), "token", F.col("count").cast("bigint"),
                    (F.col("count") / F.col("_total")).alias("share")))


def top_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Publishers with most records overall, with DLC and with microtransactions; commonest descriptors."""
    df = CatalogContext(spark, folder).conformed("publisher", "counts", "flags", "ratings")
    pubs = df.where(F.col("publisher").isNotNull())

    def counted(frame: DataFrame, col: str) -> DataFrame:
        return frame.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))

    desc = df.select(F.explode("rating_descriptions").alias("d")).where(F.col("d").isNotNull())
    parts = [RP.top_values(counted(pubs, "publisher"), "value", 15, "all"),
             RP.top_values(counted(pubs.where(F.col("dlcs_count") > 0), "publisher"), "value", 10, "with_dlc"),
             RP.top_values(counted(pubs.where(F.col("has_microtransactions") == 1), "publisher"), "value", 10, "with_microtransactions"),
             RP.top_values(counted(desc, "d"), "value", 10, "descriptors")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("list_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most voted records and the five best rated with at least 100 votes."""
    df = CatalogContext(spark, folder).conformed("identity", "reviews").select(
        "record_id", "game_name", F.col("pssstore_stars_rating_count").alias("votes"), F.col("pssstore_stars_rating").alias("stars"))
    voted_order = [F.col("votes").desc(), F.col("record_id").asc()]
    rated_order = [F.col("stars").desc(), F.col("votes").desc(), F.col("record_id").asc()]
    most = df.where(F.col("votes").isNotNull()).orderBy(*voted_order).limit(10).withColumn(
        "rank", F.row_number().over(Window.orderBy(*voted_order))).withColumn("list_name", F.lit("most_voted"))
    best = df.where((F.col("votes") >= 100) & F.col("stars").isNotNull()).orderBy(*rated_order).limit(5).withColumn(
        "rank", F.row_number().over(Window.orderBy(*rated_order))).withColumn("list_name", F.lit("best_rated"))
    return most.unionByName(best).select("list_name", F.col("rank").cast("int"), "record_id", "game_name", "votes", "stars")


def top_publisher_price_spread(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Box-plot statistics of base price for the k publishers with most priced records."""
    ctx = CatalogContext(spark, folder)
    p, publisher = F.col("base_price"), F.col("publisher")
    df = ctx.checkpoint(ctx.conformed("publisher", base_price=True).where(publisher.isNotNull() & p.isNotNull())
                        .select("publisher", "base_price"))
    counts = df.groupBy("publisher").agg(F.count(F.lit(1)).alias("priced"))
    top = {r["publisher"]: r["priced"] for r in counts.orderBy(F.col("priced").desc(), publisher.asc()).limit(k).collect()}
    sel = df.where(publisher.isin(*top))
    box = {name: {} for name in top}
    for r in quantiles(sel, "base_price", [0.25, 0.5, 0.75], by=["publisher"]).collect():
        box[r["publisher"]][r["p"]] = r["q"]
    fences = {name: (q[0.25] - 1.5 * (q[0.75] - q[0.25]), q[0.75] + 1.5 * (q[0.75] - q[0.25])) for name, q in box.items()}
    low, high = (literal_map([(name, f[i]) for name, f in fences.items()], value_type="double")[publisher] for i in (0, 1))
    quartiles = literal_map([(name, F.struct(F.lit(top[name]).cast("bigint").alias("priced"), *[
        F.lit(q[at]).cast("double").alias(part) for part, at in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]))
        for name, q in box.items()], value_type="struct<priced:bigint,q1:double,median:double,q3:double>")[publisher]
    return (sel.groupBy("publisher").agg(
        F.min(F.when(p >= low, p)).alias("lower_whisker"), F.max(F.when(p <= high, p)).alias("upper_whisker"),
        F.count_if((p < low) | (p > high)).alias("outliers"))
        .select("publisher", *[quartiles[c].alias(c) for c in ("priced", "q1", "median", "q3")], "lower_whisker", "upper_whisker", "outliers"))


def fastest_discount_genres(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Genres whose products reach 25% off fastest on average."""
    ctx = CatalogContext(spark, folder)
    genres = ctx.conformed("genres").select("record_id", "genres")
    days = ctx.discounts().select("record_id", T.days_col(25))
    df = genres.join(days, "record_id").where(F.col(T.days_col(25)).isNotNull() & F.col("genres").isNotNull())
    per = (df.select(F.explode(F.array_distinct("genres")).alias("genre"), T.days_col(25))
           .groupBy("genre").agg(F.avg(T.days_col(25)).alias("mean_days"), F.count(F.lit(1)).alias("records")))
    return per.orderBy(F.col("mean_days").asc(), F.col("genre").asc()).limit(k)

