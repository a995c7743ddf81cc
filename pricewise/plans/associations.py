"""Association jobs between catalog attributes and discount targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.ml.prepare import FEATURE_SETS
from pricewise.operators import association as A
from pricewise.operators import features as FE
from pricewise.operators import publishers as P
from pricewise.operators import targets as T
from pricewise.plans.context import CatalogContext

NOMINAL = ["has_50_percent_discount_before_1_year", "is_indie", "is_vr", "has_microtransactions",
           "has_online_multiplayer", "release_season", "publisher_category", "price_category"]
SPEARMAN_FEATURES = ["base_price", "pssstore_stars_rating", "pssstore_stars_rating_count", "metacritic_critic_score",
                     "hours_main_story", "download_size", "trophies_count", "dlcs_count", "series_count"]


def nominal_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected Cramér's V between categorical attributes and the 50% label."""
    ctx = CatalogContext(spark, folder)
    df = ctx.conformed("release", "flags", "vr", "online_play", "publisher", base_price=True)
    df = P.with_tier(df.withColumns(FE.date_feature_columns(ctx.as_of)).withColumns(FE.price_category_column()), ctx.inputs.publisher_tiers)
    labels = ctx.targets(df.select("record_id", "release_date", "base_price")).select(
        "record_id", T.label_name(50, "1"))
    return A.cramers_v_matrix(df.join(labels, "record_id", "left"), NOMINAL)


def spearman_with_target(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of numeric attributes with days to 50% off, ranked."""
    ctx = CatalogContext(spark, folder)
    df = ctx.conformed("reviews", "playtime", "download_size", "trophies", "counts", "release", base_price=True)
    days = ctx.discounts(df.select("record_id", "release_date", "base_price")).select("record_id", T.days_col(50))
    # every rank reads these few columns again, so they are derived once
    narrow = ctx.checkpoint(df.join(days, "record_id", "left").select(*SPEARMAN_FEATURES, T.days_col(50)))
    rho = A.spearman(narrow, SPEARMAN_FEATURES, T.days_col(50))
    names = spark.createDataFrame([(f,) for f in SPEARMAN_FEATURES], "feature string")
    out = names.join(rho, "feature", "left").withColumn("pairs", F.coalesce("pairs", F.lit(0)).cast("bigint"))
    out = out.withColumn("rho", F.when(F.col("pairs") >= 2, F.col("rho")))
    order = Window.orderBy(F.col("rho").desc_nulls_last(), F.col("feature").asc())
    return out.select("feature", "rho", "pairs", F.row_number().over(order).alias("position"))


POPULARITY = "pssstore_stars_rating_count"
LEAST_ASSOCIATION = 0.01


def _engineered_columns() -> tuple[list[str], list[str]]:
    """Numeric and categorical columns of the engineered feature set."""
    roles = FEATURE_SETS["engineered"]
    numeric = [c for r in ("numeric_continuous", "numeric_discrete_zero", "numeric_discrete_median", "boolean_cols",
                           "ordinal_cols") for c in roles.get(r, [])]
    return numeric, [c for c in roles.get("categorical_cols", []) if c not in numeric]


def rank_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Every engineered feature ranked by its association with two targets, with strength marks.

    The vote count is a number: numeric features are measured by Spearman's rho
    and categories by the correlation ratio.  The 50% label is a class:
    categories are measured by Cramér's V and numeric features by the
    correlation ratio.  Each value rests on the rows where both are known
    (Cramér's V counts missing categories as one); values up to 0.01 are dropped.
    """
    df, label = CatalogContext(spark, folder).record_features(), T.label_name(50, "1")
    numeric, categorical = _engineered_columns()
    measured = {
        (POPULARITY, "NUM", "spearman"): A.spearman(df, [c for c in numeric if c != POPULARITY], POPULARITY).withColumnRenamed("rho", "v"),
        (POPULARITY, "CAT", "correlation_ratio"): A.correlation_ratio(df, categorical, POPULARITY).withColumnRenamed("eta", "v"),
        (label, "NUM", "correlation_ratio"): A.correlation_ratio_by_class(df, numeric, label).withColumnRenamed("eta", "v"),
        (label, "CAT", "cramers_v"): A.cramers_v_with(df, categorical, label)}
    # one row for each feature and target
    rows = [(*key, r["feature"], float(r["v"]), r["pairs"]) for key, table in measured.items() for r in table.collect()
            if r["v"] is not None and abs(r["v"]) > LEAST_ASSOCIATION]
    ranked = []
    for target in (label, POPULARITY):
        of = sorted((r for r in rows if r[0] == target), key=lambda r: (-r[4], r[3]))
        ranked += [(target, i + 1, feature, kind, measure, v, A.strength(v), pairs)
                   for i, (_, kind, measure, feature, v, pairs) in enumerate(of)]
    return spark.createDataFrame(ranked, "target string, position int, feature string, kind string, measure string, "
                                         "association double, strength string, pairs bigint")


def mixed_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Association matrix of the engineered features and vote count, on rows with no null.

    Numbers against numbers use Spearman's rho, categories against categories
    Cramér's V and mixed pairs the correlation ratio.  Rows with a null in
    any of the columns are dropped first, as the matrix needs one row set.
    """
    ctx = CatalogContext(spark, folder)
    numeric, categorical = _engineered_columns()
    numeric = [*numeric, POPULARITY]
    cols = numeric + categorical
    complete = ctx.checkpoint(ctx.record_features().select("record_id", *cols).dropna(subset=cols))
    return A.mixed_association_matrix(complete, "record_id", numeric, categorical)
