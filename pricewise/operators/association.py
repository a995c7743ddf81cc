"""Associations between catalog attributes: Cramér's V, Spearman, correlation ratio.

Contingency tables for every column pair come from one aggregation over an
exploded (pair, a, b) projection, so the pass over the records is shared by
all pairs; the per-pair statistics are further aggregations over those cells.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.stats import cumulative_counts, join_ranks, unpivot


def contingency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts per (column_a, column_b, a, b) for every unordered pair of columns (nulls as '0')."""
    vals = {c: F.coalesce(F.col(c).cast("string"), F.lit("0")) for c in columns}
    pairs = [F.struct(F.lit(a).alias("ca"), F.lit(b).alias("cb"), vals[a].alias("a"), vals[b].alias("b"))
             for a, b in itertools.combinations(columns, 2)]
    return df.select(F.inline(F.array(*pairs))).groupBy("ca", "cb", "a", "b").agg(F.count(F.lit(1)).alias("o"))


def cramers_v_from_counts(cells: list[tuple[str, str, int]]) -> float:
    """Bias-corrected Cramér's V of one contingency table (Yates' correction on 2 x 2)."""
    rows, cols, n = {}, {}, 0
    for a, b, o in cells:
        rows[a] = rows.get(a, 0) + o
        cols[b] = cols.get(b, 0) + o
        n += o
    r, k = len(rows), len(cols)
    if n <= 1:
        return 0.0
    observed = {(a, b): o for a, b, o in cells}
    chi2 = 0.0
    for a, ra in rows.items():
        for b, cb in cols.items():
            e = ra * cb / n
            diff = abs(observed.get((a, b), 0) - e)
            if r == 2 and k == 2:
                diff = max(0.0, diff - 0.5)
            chi2 += diff * diff / e
    phi2 = max(0.0, chi2 / n - (k - 1) * (r - 1) / (n - 1))
    rc = r - (r - 1) ** 2 / (n - 1)
    kc = k - (k - 1) ** 2 / (n - 1)
    denom = min(kc - 1, rc - 1)
    return math.sqrt(phi2 / denom) if denom > 0 else 0.0


def cramers_v_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Symmetric matrix (column_a, column_b, value) with 1 on the diagonal.

    Every statistic is an aggregation over the contingency cells, so no table
    passes through the driver. Cells never observed add their expected count
    to chi-squared, which is n minus the expected counts of the observed
    cells; 2 x 2 tables take Yates' correction per cell, so their four-cell
    grid is built in full (four rows per pair, whatever the data size).
    """
    spark: SparkSession = df.sparkSession
    columns = list(columns)
    pair = ["ca", "cb"]
    cells = contingency(df, columns)
    row_tot = cells.groupBy(*pair, "a").agg(F.sum("o").alias("ra"))
    col_tot = cells.groupBy(*pair, "b").agg(F.sum("o").alias("cb_tot"))
    shape = (row_tot.groupBy(*pair).agg(F.count(F.lit(1)).alias("r"), F.sum("ra").alias("n"))
             .join(col_tot.groupBy(*pair).agg(F.count(F.lit(1)).alias("k")), pair))
    expected = F.col("ra") * F.col("cb_tot") / F.col("n")
    observed = (cells.join(row_tot, [*pair, "a"]).join(col_tot, [*pair, "b"]).join(shape, pair)
                .where(~((F.col("r") == 2) & (F.col("k") == 2)))
                .withColumn("e", expected)
                .groupBy(*pair).agg(F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")).alias("_seen"),
                                    F.sum("e").alias("_seen_e"), F.first("n").alias("n")))
    general = observed.select(*pair, (F.col("_seen") + F.greatest(F.col("n") - F.col("_seen_e"), F.lit(0.0)))
                              .alias("chi2"))
    two = shape.where((F.col("r") == 2) & (F.col("k") == 2))
    grid = (row_tot.join(two, pair, "left_semi").join(col_tot, pair).join(two, pair)
            .join(cells, [*pair, "a", "b"], "left").withColumn("e", expected))
    diff = F.greatest(F.abs(F.coalesce(F.col("o"), F.lit(0)) - F.col("e")) - 0.5, F.lit(0.0))
    yates = grid.groupBy(*pair).agg(F.sum(diff * diff / F.col("e")).alias("chi2"))
    chi2 = general.unionByName(yates).join(shape, pair)
    n, r, k = F.col("n"), F.col("r"), F.col("k")
    phi2 = F.greatest(F.col("chi2") / n - (k - 1) * (r - 1) / (n - 1), F.lit(0.0))
    denom = F.least(k - (k - 1) ** 2 / (n - 1) - 1, r - (r - 1) ** 2 / (n - 1) - 1)
    value = F.when((n > 1) & (denom > 0), F.sqrt(phi2 / denom)).otherwise(F.lit(0.0))
    stats = chi2.select(*pair, value.alias("value"))
    pos = {c: i for i, c in enumerate(columns)}
    names = spark.createDataFrame([(a, b, pos[a], pos[b]) for a, b in itertools.combinations(columns, 2)],
                                  "ca string, cb string, ia int, ib int")
    both = names.join(stats, pair, "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    diagonal = spark.createDataFrame([(c, c, i, i, 1.0) for c, i in pos.items()],
                                     "column_a string, column_b string, ia int, ib int, value double")
    out = (both.select(F.col("ca").alias("column_a"), F.col("cb").alias("column_b"), "ia", "ib", "value")
           .unionByName(both.select(F.col("cb").alias("column_a"), F.col("ca").alias("column_b"),
                                    F.col("ib").alias("ia"), F.col("ia").alias("ib"), "value"))
           .unionByName(diagonal))
    return out.orderBy("ia", "ib").select("column_a", "column_b", F.col("value").cast("double"))


def average_ranks(df: DataFrame, value: str, by: Sequence[str], out: str, counted: DataFrame | None = None) -> DataFrame:
    """Average 1-based rank of ``value`` within ``by`` groups, ties sharing their mean; ``counted`` as in ``percentile_rank``."""
    rank = F.col("_below") + (F.col("_cnt") + 1) / 2.0
    return join_ranks(df, cumulative_counts(df if counted is None else counted, value, by), value, rank, out, by)


def spearman(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Spearman's rho of each feature with the target on pairwise-complete rows."""
    long = unpivot(df.withColumn("_y", F.col(target).cast("double")), features, "feature", "x", ids=["_y"])
    long = long.where(F.col("x").isNotNull() & F.col("_y").isNotNull())
    ranked = average_ranks(average_ranks(long, "x", ["feature"], "rx"), "_y", ["feature"], "ry", counted=long)
    return ranked.groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_samp("rx", "ry"), F.stddev_samp("rx") * F.stddev_samp("ry")).alias("rho"))


def correlation_ratio(df: DataFrame, categories: Sequence[str], target: str) -> DataFrame:
    """Correlation ratio eta of a numeric target across each categorical column's groups."""
    return _eta(unpivot(df.withColumn("_y", F.col(target).cast("double")), categories, "feature", "cat",
                        ids=["_y"], value_type="string"))


def correlation_ratio_by_class(df: DataFrame, numbers: Sequence[str], target: str) -> DataFrame:
    """Correlation ratio eta of each numeric column across the groups of a categorical target."""
    return _eta(unpivot(df.withColumn("cat", F.col(target).cast("string")), numbers, "feature", "_y", ids=["cat"]))


def cramers_v_with(df: DataFrame, categories: Sequence[str], target: str) -> DataFrame:
    """Bias-corrected Cramér's V of each categorical column with a categorical target, on rows where the target is known."""
    known = df.where(F.col(target).isNotNull())
    return (cramers_v_matrix(known, [target, *categories]).where((F.col("column_a") == target) & (F.col("column_b") != target))
            .select(F.col("column_b").alias("feature"), F.col("value").alias("v"), F.lit(known.count()).cast("bigint").alias("pairs")))


def _eta(long: DataFrame) -> DataFrame:
    """Correlation ratio of ``_y`` across the groups ``cat`` of each ``feature``."""
    long = long.where(F.col("cat").isNotNull() & F.col("_y").isNotNull())
    groups = long.groupBy("feature", "cat").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("m"))
    overall = long.groupBy("feature").agg(F.avg("_y").alias("mu"), F.var_pop("_y").alias("v"),
                                          F.count(F.lit(1)).alias("pairs"))
    between = groups.join(overall, "feature").groupBy("feature").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("mu")) ** 2).alias("ssb"), F.first("v").alias("v"),
        F.first("pairs").alias("pairs"))
    return between.select("feature", "pairs", F.sqrt(F.try_divide(F.col("ssb"), F.col("v") * F.col("pairs"))).alias("eta"))


def mixed_association_matrix(complete: DataFrame, id_col: str, numeric: Sequence[str],
                             categorical: Sequence[str], method: str = "spearman") -> DataFrame:
    """Association of every pair of columns: (column_a, column_b, kind, value).

    Number-number pairs use Spearman's rho (or Pearson's r), category-category
    pairs the bias-corrected Cramér's V, mixed pairs the correlation ratio.
    ``complete`` must hold only rows with no null in any listed column; ranks
    come from the distributed rank helper, and every other statistic from
    one aggregation over all pairs at once.
    """
    spark: SparkSession = complete.sparkSession
    numeric, categorical = list(numeric), list(categorical)
    out = [(c, c, "self", 1.0) for c in numeric + categorical]
    if len(numeric) > 1:
        if method == "spearman":
            long = unpivot(complete, numeric, "feature", "x", ids=[id_col])
            ranked = average_ranks(long, "x", ["feature"], "r")
            wide = ranked.groupBy(id_col).pivot("feature", numeric).agg(F.first("r"))
        else:
            wide = complete.select(id_col, *[F.col(c).cast("double").alias(c) for c in numeric])
        pairs = list(itertools.combinations(numeric, 2))
        # a column that does not vary has no correlation
        row = wide.agg(*[F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias(f"_p{i}")
                         for i, (a, b) in enumerate(pairs)]).collect()[0]
        for i, (a, b) in enumerate(pairs):
            out += [(a, b, "num-num", row[f"_p{i}"]), (b, a, "num-num", row[f"_p{i}"])]
    if len(categorical) > 1:
        for r in cramers_v_matrix(complete, categorical).where(F.col("column_a") != F.col("column_b")).collect():
            out.append((r["column_a"], r["column_b"], "cat-cat", r["value"]))
    if numeric and categorical:
        cells = complete.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("cn"), F.col(c).cast("string").alias("cv"), F.lit(n).alias("nn"),
                     F.col(n).cast("double").alias("y"))
            for c in categorical for n in numeric])))
        groups = cells.groupBy("cn", "nn", "cv").agg(F.count(F.lit(1)).alias("k"), F.avg("y").alias("m"))
        overall = cells.groupBy("cn", "nn").agg(F.avg("y").alias("mu"), F.var_pop("y").alias("v"),
                                                F.count(F.lit(1)).alias("n"))
        eta = (groups.join(overall, ["cn", "nn"]).groupBy("cn", "nn")
               .agg(F.sum(F.col("k") * (F.col("m") - F.col("mu")) ** 2).alias("ssb"),
                    F.first("v").alias("v"), F.first("n").alias("n"))
               .select("cn", "nn", F.sqrt(F.try_divide(F.col("ssb"), F.col("v") * F.col("n"))).alias("eta")))
        for r in eta.collect():
            out += [(r["cn"], r["nn"], "cat-num", r["eta"]), (r["nn"], r["cn"], "num-cat", r["eta"])]
    return spark.createDataFrame(out, "column_a string, column_b string, kind string, value double")


def strength(value: float) -> str:
    """Marks for the sign and size of an association."""
    if value > 0.3:
        return "+++"
    if value > 0.1:
        return "++"
    if value > 0:
        return "+"
    if value > -0.1:
        return "-"
    if value > -0.3:
        return "--"
    return "---"
