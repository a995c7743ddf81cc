"""When products go on sale: waits until each discount depth, and sales through the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.operators import targets as T
from pricewise.plans.context import CatalogContext


def discount_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of products that reach each discount depth within a number of days after release.

    A Kaplan-Meier estimate: a product not yet at the depth counts as at risk
    up to its age and as unknown afterwards.  Products are first counted per
    depth and day, so the running products see at most one row a day.
    """
    ctx = CatalogContext(spark, folder)
    age = T.age_days(F.col("release_date"), ctx.as_of)
    waits = F.array(*[F.struct(F.lit(t).alias("threshold"), F.coalesce(T.days_col(t), age).alias("day"),
                               F.col(T.days_col(t)).isNotNull().alias("reached")) for t in T.THRESHOLDS])
    per_day = (ctx.discounts().where((age >= 0) & (F.col("base_price") > 0)).select(F.inline(waits))
               .groupBy("threshold", "day").agg(F.count_if("reached").alias("reached"), F.count(F.lit(1)).alias("_leaving")))
    from_day_on = Window.partitionBy("threshold").orderBy(F.desc("day"))
    up_to_day = Window.partitionBy("threshold").orderBy("day")
    return (per_day.withColumn("at_risk", F.sum("_leaving").over(from_day_on)).where(F.col("reached") > 0)
            .withColumn("share_reached", 1 - F.product(1 - F.col("reached") / F.col("at_risk")).over(up_to_day))
            .select("threshold", "day", "reached", "at_risk", "share_reached"))


def discount_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the products seen in each month that were at or below each discount depth.

    Every month between the first and the last price is listed, with a null
    share where no product was seen.
    """
    ctx = CatalogContext(spark, folder)
    priced = ctx.attrs().where(F.col("base_price") > 0)
    seen = (ctx.merged.where(F.col("price") >= 0.1).join(priced, "record_id")
            .where(F.col("date") >= F.col("release_date"))
            .groupBy("record_id", F.trunc("date", "month").alias("month"))
            .agg(F.min("price").alias("lowest"), F.first("base_price").alias("base_price")))
    depth = {t: F.col("lowest") <= F.col("base_price") * (1 - F.lit(t) / 100) for t in T.THRESHOLDS}
    monthly = ctx.checkpoint(seen.groupBy("month").agg(
        F.count(F.lit(1)).alias("observed"), *[F.count_if(reached).alias(f"at_{t}") for t, reached in depth.items()]))
    months = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).where(F.col("a").isNotNull()).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"at_{t}").alias("discounted")) for t in T.THRESHOLDS])
    return (months.join(monthly, "month", "left").fillna(0)
            .select("month", "observed", F.inline(rows))
            .select("month", "threshold", "observed", "discounted",
                    F.try_divide("discounted", "observed").alias("share")))
