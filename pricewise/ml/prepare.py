"""Model input: feature sets by role, seeded splits and folds, fitted preprocessing.

Every statistic is fitted on training rows only and then applied as plain
column expressions, so the same fitted preprocessing transforms training,
validation, test and scoring rows identically.  Splits and folds depend only
on a seeded hash of the record id and the label, never on partitioning.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.lookups import bounded_rows
from pricewise.functions.stats import cumulative_counts, quantiles, scalars, unpivot

CATALOG_FLAGS = ["is_ps4", "is_indie", "is_vr", "is_opti_ps5_pro", "is_remaster", "is_ps_exclusive",
                 "has_microtransactions", "has_local_multiplayer", "has_online_multiplayer", "is_online_only"]
GENRE_FLAGS = ["genre_action_aventure", "genre_roles", "genre_sports", "genre_reflexion", "genre_rapide"]

RELEASE_DAY = {
    "numeric_continuous": ["base_price", "download_size_gb", "hours_main_story"],
    "numeric_discrete_zero": ["voice_languages_count", "dlcs_count", "trophies_count", "series_count", "packs_deluxe_count"],
    "numeric_discrete_median": [],
    "boolean_cols": CATALOG_FLAGS + GENRE_FLAGS,
    "categorical_cols": ["release_season", "publisher_category", "content_category"],
    "ordinal_cols": ["pegi_unified", "difficulty"],
}
DAY_60_EXTRA = {
    "numeric_continuous": ["pssstore_stars_rating", "metacritic_critic_score"],
    "boolean_cols": ["has_5pct_discount_at_30d", "has_10pct_discount_at_60d"],
    "categorical_cols": ["popularity_category"],
}
ENGINEERED_EXTRA = {
    "numeric_discrete_median": ["sub_languages_count", "publisher_game_count"],
    "boolean_cols": ["exclusif_playstation_content"],
    "categorical_cols": ["price_category", "visibility_category", "localization_category", "release_month"],
}
NUMERIC_CATEGORIES = {"release_month"}


def _extend(base: dict, extra: dict) -> dict:
    out = {k: list(v) for k, v in base.items()}
    for k, v in extra.items():
        out[k] = out.get(k, []) + list(v)
    return out


FEATURE_SETS = {
    "release_day": RELEASE_DAY,
    "day_60": _extend(RELEASE_DAY, DAY_60_EXTRA),
    "engineered": _extend(_extend(RELEASE_DAY, DAY_60_EXTRA), ENGINEERED_EXTRA),
}


def feature_columns(feature_set: str) -> list[str]:
    return [c for cols in FEATURE_SETS[feature_set].values() for c in cols]


# ---- splits and folds ----

def _hash_rank(df: DataFrame, label: str, seed: int, salt: str) -> DataFrame:
    """Rank rows within their label by a seeded hash of record_id (0-based, distributed)."""
    h = df.withColumn("_h", F.xxhash64(F.lit(seed), F.lit(salt), F.col("record_id")))
    cum = cumulative_counts(h, "_h", by=[label])
    return h.join(cum.select(label, "_h", "_below", "_n"), [label, "_h"], "inner")


def split_train_test(df: DataFrame, label: str, seed: int = 42, test_share: float = 0.2,
                     stratified: bool = True) -> DataFrame:
    """Add ``split``: within each label (or overall), the first round(share x n) hash ranks are test."""
    key = label if stratified else "_all"
    base = df if stratified else df.withColumn("_all", F.lit(0))
    ranked = _hash_rank(base, key, seed, "split")
    cut = F.floor(F.col("_n") * test_share + 0.5)
    out = ranked.withColumn("split", F.when(F.col("_below") < cut, F.lit("test")).otherwise(F.lit("train")))
    out = out.drop("_h", "_below", "_n")
    return out.drop("_all") if not stratified else out


def assign_folds(train: DataFrame, label: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """Add ``fold`` 0..folds-1: hash rank within the label modulo the fold count."""
    ranked = _hash_rank(train, label, seed, "fold")
    return ranked.withColumn("fold", (F.col("_below") % folds).cast("int")).drop("_h", "_below", "_n")


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (classes x rows of the class)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_c"))
    return counts.withColumns(scalars(tot)).select(label, "rows", (F.col("_n") / (F.col("_c") * F.col("rows"))).alias("weight"))


# ---- fitted preprocessing ----

@dataclass
class Preprocessing:
    """Statistics fitted on training rows, and the options that use them."""

    roles: dict
    scaler: str = "none"          # none, standard or minmax
    clip: bool = False            # clip continuous columns at the interquartile fences
    encoder: str = "ordinal"      # ordinal or onehot (one-hot drops the first category)
    stats: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"roles": self.roles, "scaler": self.scaler, "clip": self.clip,
                           "encoder": self.encoder, "stats": self.stats})

    @staticmethod
    def from_json(text: str) -> "Preprocessing":
        d = json.loads(text)
        return Preprocessing(d["roles"], d["scaler"], d["clip"], d["encoder"], d["stats"])


def numeric_stats(df: DataFrame, columns: list[str]) -> dict:
    """median, mean, population std, min, max, q1, q3 per column over non-null values."""
    if not columns:
        return {}
    long = unpivot(df, columns, "feature", "v").where(F.col("v").isNotNull())
    basic = long.groupBy("feature").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std_pop"),
                                        F.min("v").alias("min"), F.max("v").alias("max"))
    q = quantiles(long, "v", [0.25, 0.5, 0.75], by=["feature"]).groupBy("feature").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for n, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    out = {c: {} for c in columns}
    for r in basic.join(q, "feature", "left").collect():
        out[r["feature"]] = {k: r[k] for k in ("mean", "std_pop", "min", "max", "q1", "median", "q3")}
    for c, s in out.items():
        if s.get("q1") is not None:
            iqr = s["q3"] - s["q1"]
            s["lower"], s["upper"] = s["q1"] - 1.5 * iqr, s["q3"] + 1.5 * iqr
    return out


def fit_preprocessing(train: DataFrame, roles: dict, scaler: str = "none", clip: bool = False,
                      encoder: str = "ordinal") -> Preprocessing:
    if scaler not in ("none", "standard", "minmax"):
        raise ValueError(f"unknown scaler {scaler}")
    if encoder not in ("ordinal", "onehot"):
        encoder = "ordinal"
    numeric = (roles.get("numeric_continuous", []) + roles.get("numeric_discrete_zero", [])
               + roles.get("numeric_discrete_median", []) + roles.get("ordinal_cols", []) + roles.get("score_cols", []))
    prep = Preprocessing(roles, scaler, clip, encoder)
    prep.stats["numeric"] = numeric_stats(train, numeric)
    cats = {}
    categorical = roles.get("categorical_cols", [])
    if categorical:
        long = unpivot(train, categorical, "feature", "v", value_type="string")
        levels = long.select("feature", F.coalesce("v", F.lit("unknown")).alias("v")).distinct()
        for r in bounded_rows(levels, 100_000):
            cats.setdefault(r["feature"], []).append(r["v"])
        for c in categorical:
            vals = cats.get(c, [])
            if c in NUMERIC_CATEGORIES:
                vals.sort(key=lambda v: (v == "unknown", float(v) if v != "unknown" else 0.0))
            else:
                vals.sort()
            cats[c] = vals
    prep.stats["levels"] = cats
    return prep


def _scaled(x: Column, s: dict, scaler: str) -> Column:
    if scaler == "standard":
        std = s.get("std_pop") or 0.0
        return (x - F.lit(s.get("mean") or 0.0)) / F.lit(std if std > 0 else 1.0)
    if scaler == "minmax":
        rng = (s.get("max") or 0.0) - (s.get("min") or 0.0)
        return (x - F.lit(s.get("min") or 0.0)) / F.lit(rng if rng > 0 else 1.0)
    return x


def design_columns(prep: Preprocessing) -> list[tuple[str, Column]]:
    """(name, expression) of every model input column, in a stable order."""
    roles, stats, out = prep.roles, prep.stats, []
    num = stats.get("numeric", {})

    def median(c: str) -> float:
        m = num.get(c, {}).get("median")
        return 0.0 if m is None else m

    for c in roles.get("numeric_continuous", []):
        x = F.coalesce(F.col(c).cast("double"), F.lit(median(c)))
        s = num.get(c, {})
        if prep.clip and s.get("lower") is not None:
            x = F.least(F.greatest(x, F.lit(s["lower"])), F.lit(s["upper"]))
        out.append((c, _scaled(x, s, prep.scaler)))
    for c in roles.get("numeric_discrete_zero", []):
        out.append((c, _scaled(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), num.get(c, {}), prep.scaler)))
    for c in roles.get("numeric_discrete_median", []):
        out.append((c, _scaled(F.coalesce(F.col(c).cast("double"), F.lit(median(c))), num.get(c, {}), prep.scaler)))
    for c in roles.get("boolean_cols", []):
        out.append((c, F.coalesce(F.col(c).cast("double"), F.lit(0.0))))
    for c in roles.get("categorical_cols", []):
        levels = stats.get("levels", {}).get(c, [])
        v = F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
        if prep.encoder == "onehot":
            for level in levels[1:]:
                out.append((f"{c}={level}", (v == level).cast("double")))
        else:
            code = F.lit(-1.0)
            for i, level in reversed(list(enumerate(levels))):
                code = F.when(v == level, F.lit(float(i))).otherwise(code)
            out.append((c, code))
    for c in roles.get("ordinal_cols", []):
        out.append((c, F.coalesce(F.col(c).cast("double"), F.lit(median(c)))))
    for c in roles.get("score_cols", []):
        out.append((c, _scaled(F.coalesce(F.col(c).cast("double"), F.lit(median(c))), num.get(c, {}), "standard")))
    for c in roles.get("passthrough_cols", []):
        out.append((c, F.col(c).cast("double")))
    return out


def transform(df: DataFrame, prep: Preprocessing, keep: list[str], output: str = "features") -> tuple[DataFrame, list[str]]:
    """Apply fitted preprocessing; returns ``keep`` columns plus the assembled vector, and input names."""
    cols = design_columns(prep)
    names = [n for n, _ in cols]
    internal = [f"_x{i}" for i in range(len(cols))]
    projected = df.select(*keep, *[c.alias(n) for (_, c), n in zip(cols, internal)])
    assembled = VectorAssembler(inputCols=internal, outputCol=output, handleInvalid="keep").transform(projected)
    return assembled.select(*keep, output), names
