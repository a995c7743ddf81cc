"""Publisher names: normalization, alias merge, importance tier and catalog size."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.lookups import bounded_rows
from pricewise.functions.text import trim_space

_EDGE_NON_WORD_RE = r"(?U)^\W+|\W+$"
_TRAILING_GROUP_RE = r"\s*\([^)]*\)\s*$"
SUFFIX_PASSES = 3


def suffix_patterns(name_suffixes: DataFrame) -> list[str]:
    """End-anchored, case-insensitive patterns of the legal and regional suffixes, in order."""
    rows = bounded_rows(name_suffixes.select("ordinal", "suffix").orderBy("ordinal"), 10_000)
    return [r"(?iU)(^|(?<=[ ,]))" + re.escape(r.suffix) + "$" for r in rows if r.suffix]


def normalize_name(name: Column, patterns: list[str]) -> Column:
    """Trim, strip edge punctuation, drop suffixes (three passes), tidy, lower-case.

    The suffix passes fold over the ordered pattern list, which keeps the
    expression small; it runs on distinct names, so the per-row pattern
    compilation this implies is cheap.
    """
    out = F.regexp_replace(trim_space(name), _EDGE_NON_WORD_RE, "")
    if patterns:
        ordered = F.array(*[F.lit(p) for p in patterns * SUFFIX_PASSES])
        out = F.aggregate(ordered, out, lambda acc, p: trim_space(F.regexp_replace(acc, p, F.lit(""))))
    out = F.regexp_replace(out, ",+$", "")
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    out = trim_space(F.regexp_replace(out, _TRAILING_GROUP_RE, ""))
    return F.lower(out)


def normalized_aliases(aliases: DataFrame, patterns: list[str]) -> DataFrame:
    """Normalized alias and its canonical name (the smallest when several match)."""
    return (aliases.select(normalize_name(F.col("alias"), patterns).alias("publisher_normalized"), "canonical")
            .groupBy("publisher_normalized").agg(F.min("canonical").alias("canonical")))


def normalized_names(df: DataFrame, column: str, patterns: list[str], aliases: DataFrame) -> DataFrame:
    """Distinct raw names with their normalized and alias-merged forms.

    Normalization is a long chain of regular expressions, so it runs once per
    distinct name rather than once per record; joining the result back is a
    runtime-sized join that adaptive execution broadcasts when it is small.
    """
    names = df.select(column).where(F.col(column).isNotNull()).distinct()
    normalized = names.withColumn("publisher_normalized", normalize_name(F.col(column), patterns))
    return (normalized.join(aliases, "publisher_normalized", "left")
            .select(column, "publisher_normalized", F.coalesce("canonical", "publisher_normalized").alias("publisher_merged")))


def alias_merge_report(df: DataFrame, before: str = "publisher_normalized", after: str = "publisher") -> DataFrame:
    """Distinct non-null publishers before and after the alias merge, and the reduction."""
    return df.agg(F.count_distinct(before).alias("distinct_before"),
                  F.count_distinct(after).alias("distinct_after")).withColumn(
        "reduction", F.col("distinct_before") - F.col("distinct_after"))


RUN = 3


def with_tier(df: DataFrame, tiers: DataFrame, publisher: str = "publisher") -> DataFrame:
    """Add ``publisher_category``: the tier of the smallest priority whose fragment occurs in the lower-cased name.

    A name can only hold fragments whose first ``RUN`` characters stand in it,
    so names and fragments are joined on such runs and then compared in full.
    Neither table has a row limit, and each distinct name is searched once.
    """
    name = F.lower(publisher)
    fragments = tiers.where(F.col("fragment").isNotNull()).select(
        "tier", "priority", "fragment", F.substring("fragment", 1, RUN).alias("run")).distinct()
    # shorter runs, down to the empty one, find fragments that are shorter themselves
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1))), lambda at: F.array(
        *[F.col("name").substr(at, F.lit(n)) for n in range(RUN + 1)])))
    names = df.select(name.alias("name")).where(F.col("name").isNotNull()).distinct()
    found = (names.select("name", F.explode(F.array_distinct(runs)).alias("run")).join(fragments, "run")
             .where(F.contains("name", "fragment")).groupBy("name").agg(F.min(F.struct("priority", "tier"))["tier"].alias("_tier"))
             .withColumnRenamed("name", "_name"))
    category = F.when(F.col(publisher).isNull(), "unknown").otherwise(F.coalesce("_tier", F.lit("other")))
    return df.join(found, name == F.col("_name"), "left").withColumn("publisher_category", category).drop("_name", "_tier")


PUBLISHER_SIZE_BINS = [(1, 1, "unique"), (2, 5, "small"), (6, 20, "medium"), (21, 50, "large")]


def publisher_size(df: DataFrame, publisher: str = "publisher") -> DataFrame:
    """Add ``publisher_game_count`` (records sharing the publisher) and its bin.

    The count is a partial aggregate joined back; adaptive execution splits the
    hot publisher's partition on the record side.
    """
    counts = df.where(F.col(publisher).isNotNull()).groupBy(publisher).agg(
        F.count(F.lit(1)).alias("publisher_game_count"))
    out = df.join(counts, publisher, "left").withColumn(
        "publisher_game_count", F.coalesce("publisher_game_count", F.lit(0)).cast("bigint"))
    c = F.col("publisher_game_count")
    cat = F.when(c == 0, F.lit(None).cast("string"))
    for lo, hi, label in PUBLISHER_SIZE_BINS:
        cat = cat.when(c.between(lo, hi), F.lit(label))
    return out.withColumn("publisher_game_count_cat", cat.otherwise(F.lit("major")))
