"""Wiring: the crawl tables of one folder and the per-record views built on them.

``CatalogContext`` builds each view lazily and at most once per context, so a
job that needs, say, release dates and merged histories composes them without
re-deriving shared pieces.  Views are plain DataFrames (lazy plans); nothing
is collected except the small, size-checked lookup tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import AS_OF
from pricewise.functions.lookups import bounded_rows, literal_map, lookup_map, multi_lookup_map
from pricewise.operators import conform as C
from pricewise.operators import history as H
from pricewise.operators import publishers as P
from pricewise.operators import targets as T
from pricewise.sources.tables import Inputs

_SIMPLE_GROUPS = {
    "identity": C.identity_columns,
    "release": C.release_date_column,
    "platforms": C.platform_columns,
    "counts": C.count_columns,
    "trophies": C.trophy_columns,
    "vr": C.vr_columns,
    "local_play": C.local_play_columns,
    "online_play": C.online_play_columns,
    "playtime": C.playtime_columns,
    "difficulty": C.difficulty_columns,
    "download_size": C.download_size_columns,
    "reviews": C.review_columns,
}


class CatalogContext:
    def __init__(self, spark: SparkSession, folder: str, as_of: str = AS_OF):
        # Spark would derive constraints from every nested parsing rule, which takes longer than the jobs themselves
        spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.as_of = as_of

    # ---- lookups (bounded, inlined as literal maps) ----
    @cached_property
    def ratings_map(self):
        rows = bounded_rows(self.inputs.rating_codes.dropDuplicates(["code"]).orderBy("code"))
        pairs = [(r.code, F.struct(F.lit(r.pegi).cast("int").alias("pegi"), F.lit(r.esrb).cast("string").alias("esrb")))
                 for r in rows if r.code is not None]
        return literal_map(pairs, value_type="struct<pegi:int,esrb:string>")

    @cached_property
    def languages_map(self):
        return lookup_map(self.inputs.language_codes.where(F.col("language").isNotNull()), "code", "language")

    @cached_property
    def tag_genres_map(self):
        return multi_lookup_map(self.inputs.tag_genres, "tag", "genre")

    @cached_property
    def feature_tags_map(self):
        rows = bounded_rows(self.inputs.feature_tags.select("tag").distinct().orderBy("tag"))
        return literal_map([(r.tag, True) for r in rows if r.tag is not None], value_type="boolean")

    @cached_property
    def suffix_patterns(self):
        return P.suffix_patterns(self.inputs.name_suffixes)

    @cached_property
    def aliases(self) -> DataFrame:
        return P.normalized_aliases(self.inputs.publisher_aliases, self.suffix_patterns)

    # ---- records ----
    @cached_property
    def records(self) -> DataFrame:
        return C.parse_records(self.inputs.raw_records)

    def group_columns(self, group: str) -> dict:
        if group in _SIMPLE_GROUPS:
            fn = _SIMPLE_GROUPS[group]
            return fn(self.as_of) if group == "release" else fn()
        if group == "ratings":
            return C.age_rating_columns(self.ratings_map)
        if group == "languages":
            return C.language_columns(self.languages_map)
        if group == "genres":
            return C.genre_columns(self.tag_genres_map)
        if group == "feature_tags":
            return C.feature_tag_columns(self.feature_tags_map)
        raise KeyError(group)

    def conformed(self, *groups: str, base_price: bool = False, keep_raw: bool = False) -> DataFrame:
        """Records with the requested column groups (and the base price when asked).

        Groups: identity, release, platforms, counts, trophies, flags, vr,
        local_play, online_play, playtime, difficulty, download_size, reviews,
        ratings, languages, genres, feature_tags, publisher.
        """
        wanted = list(groups)
        if ("flags" in wanted or "publisher" in wanted) and "identity" not in wanted:
            wanted.insert(0, "identity")
        df = self.records
        if base_price:
            df = df.join(C.gg_history_max(self.inputs.price_points), "record_id", "left")
        cols = {}
        for g in wanted:
            if g in ("flags", "publisher"):
                continue
            cols.update(self.group_columns(g))
        flags = C.flag_columns() if "flags" in wanted else {}
        prices = C.base_price_columns() if base_price else {}
        df, parts = C.with_parts(df, [*cols.values(), *flags.values(), *prices.values()])
        df = df.withColumns(cols) if cols else df
        if flags:
            df = df.withColumns(flags)
        if "publisher" in wanted:
            names = P.normalized_names(df, "publisher", self.suffix_patterns, self.aliases)
            df = (df.join(names, "publisher", "left")
                  .withColumnRenamed("publisher", "publisher_raw")
                  .withColumnRenamed("publisher_merged", "publisher"))
        if prices:
            df = df.withColumns(prices).drop("gg_max_price")
        df = df.drop(*parts)
        if not keep_raw:
            df = df.drop("ps", "gg", "pp")
        return df

    # ---- histories ----
    @cached_property
    def merged(self) -> DataFrame:
        return H.merge_price_histories(self.inputs.price_points, self.as_of)

    def record_ids(self) -> DataFrame:
        return self.inputs.raw_records.select("record_id")

    def history_stats(self) -> DataFrame:
        """history_stats for every record (zero entries when it has no history)."""
        return H.per_record(self.record_ids(), H.history_stats(self.merged), {"entry_count": 0})

    def attrs(self) -> DataFrame:
        """record_id, release_date, base_price."""
        return self.conformed("release", base_price=True).select("record_id", "release_date", "base_price")

    def discounts(self, attrs: DataFrame | None = None, merged: DataFrame | None = None) -> DataFrame:
        """Discount metrics for every record, with release date and base price."""
        return T.discount_metrics(self.merged if merged is None else merged, self.attrs() if attrs is None else attrs)

    def targets(self, attrs: DataFrame | None = None, merged: DataFrame | None = None) -> DataFrame:
        """Every record with days to each depth, wait classes, labels and early flags."""
        df = self.discounts(attrs, merged)
        age = T.age_days(F.col("release_date"), self.as_of)
        return (df.withColumns(T.early_flag_columns())
                .withColumns(T.wait_class_columns(age))
                .withColumns(T.label_columns(age)))

    # ---- per-record catalog and features ----
    ALL_GROUPS = ("identity", "release", "platforms", "counts", "trophies", "flags", "vr", "local_play",
                  "online_play", "playtime", "difficulty", "download_size", "reviews", "ratings",
                  "languages", "genres", "publisher")

    def record_table(self, merged: DataFrame | None = None) -> DataFrame:
        """Every record with all conformed catalog columns and its lowest price."""
        df = self.conformed(*self.ALL_GROUPS, base_price=True)
        lowest = H.history_stats(self.merged if merged is None else merged).select("record_id", "lowest_price")
        return df.join(lowest, "record_id", "left")

    def record_features(self, base: DataFrame | None = None, merged: DataFrame | None = None) -> DataFrame:
        """Catalog columns plus every engineered feature and target, one row per record.

        Ranks and percentiles are taken over the rows of ``base`` (all records
        by default).  The result is checkpointed: several ranks are joined back
        onto the same rows, and cutting the lineage keeps the plan small.
        """
        from pricewise.operators import features as FE
        if merged is None:
            # lowest prices and targets both read the histories, which are merged once
            merged = self.checkpoint(self.merged)
        df = self.checkpoint(self.record_table(merged) if base is None else base)
        df = df.withColumns(FE.date_feature_columns(self.as_of))
        df = df.withColumns(FE.genre_group_columns())
        df = P.with_tier(df, self.inputs.publisher_tiers)
        df = P.publisher_size(df)
        df = df.withColumns(FE.size_feature_columns())
        df = df.withColumns(FE.exclusive_content_column())
        df = df.withColumns(FE.unified_age_column())
        df = df.withColumns(FE.price_category_column())
        df = self.checkpoint(FE.with_popularity(df))
        df = self.checkpoint(FE.with_localization(df))
        df = self.checkpoint(FE.with_content_score(df))
        df = self.checkpoint(FE.with_visibility_score(df))
        attrs = df.select("record_id", "release_date", "base_price")
        targets = self.targets(attrs, merged).drop("release_date", "base_price")
        return self.checkpoint(df.join(targets, "record_id", "left"))

    @cached_property
    def features(self) -> DataFrame:
        """``record_features`` of all records, computed once for all models of a job."""
        return self.record_features()

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Cut lineage by writing ``df`` to the shared work folder and reading it back."""
        from pricewise.session import materialize
        return materialize(self.spark, df)
