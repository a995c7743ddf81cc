"""Discount targets from merged histories: waits, early discounts, censored labels.

A record's release date and base price are joined onto its merged history
once; all thresholds and windows are then conditional aggregates of a single
group-by, so the history is read and shuffled once for every target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise import AS_OF

THRESHOLDS = [10, 25, 33, 50, 75]
EARLY_WINDOWS = [(30, 5), (60, 10)]  # (days after release, percent off that counts as early)
LABELS = [(50, 1, "1"), (75, 3, "3"), (33, 0.6, "0_6")]  # (depth, horizon in years, name part)

# Wait classes; each bound is the largest day count of its class.
WAIT_CLASSES = [(91, "0-3_mois"), (181, "3-6_mois"), (366, "6-12_mois"), (731, "1-2_ans")]
NEVER = "jamais_ou_plus"
TOO_RECENT = "moins_de_2_ans_sans_baisse"
WAIT_LABELS = [label for _, label in WAIT_CLASSES] + [NEVER, TOO_RECENT]
NEVER_AGE_DAYS = 730


def days_col(t: int) -> str:
    return f"days_to_{t}_percent_discount"


def reaches(t: int) -> Column:
    """Whether an entry (date, price) lies ``t`` percent or more below base price, from release on."""
    p = F.col("price")
    return (F.col("date") >= F.col("release_date")) & (p >= 0.1) & (p <= F.col("base_price") * (1 - F.lit(t) / 100))


def discount_metrics(merged: DataFrame, attrs: DataFrame) -> DataFrame:
    """Days to each depth, best early discounts and days to the first entry, for every record of ``attrs``.

    ``attrs`` holds record_id, release_date and base_price, which the result
    keeps; a record without history has null metrics.

    Histories are never broadcast: where they come out of nested lists, Spark
    takes them for a small part of their table, though they are most of it.
    """
    j = attrs.select("record_id", "release_date", "base_price").join(merged.hint("merge"), "record_id", "left")
    r, b, p, d = F.col("release_date"), F.col("base_price"), F.col("price"), F.col("date")
    aggs = [F.min(F.when(reaches(t), F.datediff(d, r))).alias(days_col(t)) for t in THRESHOLDS]
    for n, _ in EARLY_WINDOWS:
        aggs.append(F.min(F.when((p >= 0.1) & d.between(r, F.date_add(r, n)), p)).alias(f"_m{n}"))
    aggs.append(F.min(d).alias("_first"))
    aggs.append(F.first(r).alias("release_date"))
    aggs.append(F.first(b).alias("base_price"))
    g = j.groupBy("record_id").agg(*aggs)
    cols = [F.col("record_id"), r, b] + [F.col(days_col(t)).cast("int") for t in THRESHOLDS]
    for n, _ in EARLY_WINDOWS:
        cols.append(F.when(b > 0, F.round((b - F.col(f"_m{n}")) / b * 100, 2))
                    .alias(f"discount_pct_at_{n}d"))
    cols.append(F.when(r.isNotNull() & F.col("_first").isNotNull(), F.greatest(F.datediff("_first", r), F.lit(0)))
                .alias("days_to_first_price_record"))
    return g.select(*cols)


def early_flag_columns() -> dict[str, Column]:
    return {f"has_{pct}pct_discount_at_{n}d": F.when(F.coalesce(F.col(f"discount_pct_at_{n}d"), F.lit(0.0)) >= pct, 1)
            .otherwise(0).cast("int") for n, pct in EARLY_WINDOWS}


def age_days(release: Column, as_of: str = AS_OF) -> Column:
    return F.datediff(F.lit(as_of).cast("date"), release)


def wait_class(days: Column, age: Column) -> Column:
    expr = F.when(days.isNull() & F.coalesce(age >= NEVER_AGE_DAYS, F.lit(False)), F.lit(NEVER))
    expr = expr.when(days.isNull(), F.lit(TOO_RECENT))
    for bound, label in WAIT_CLASSES:
        expr = expr.when(days <= bound, F.lit(label))
    return expr.otherwise(F.lit(NEVER))


def wait_class_columns(age: Column) -> dict[str, Column]:
    return {f"{days_col(t)}_category": wait_class(F.col(days_col(t)), age) for t in THRESHOLDS}


def label_name(depth: int, part: str) -> str:
    return f"has_{depth}_percent_discount_before_{part}_year"


def label_columns(age: Column) -> dict[str, Column]:
    """Right-censored labels: 1 reached in time, 0 old enough to know it did not, else null."""
    out = {}
    for depth, years, part in LABELS:
        h = int(round(years * 365))
        d = F.col(days_col(depth))
        out[label_name(depth, part)] = (F.when(d.isNotNull() & (d < h), F.lit(1))
                                        .when(age >= h, F.lit(0)).cast("int"))
    return out
