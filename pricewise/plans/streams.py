"""Streaming jobs, run to completion over what has arrived (resumable from their checkpoints)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.plans.context import CatalogContext
from pricewise.session import new_output_dir
from pricewise.streaming import histories as S


def streaming_history_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merged price histories maintained by a stream over the price feed."""
    out = out_dir or new_output_dir(spark, "history_stream")
    S.run_history_merge(spark, f"{folder.rstrip('/')}/price_points.parquet", out)
    return S.current_history(spark, out)


def streaming_discount_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Running counts of records that reached each discount depth while entries stream in."""
    ctx = CatalogContext(spark, folder)
    out = out_dir or new_output_dir(spark, "discount_stream")
    attrs = ctx.checkpoint(ctx.attrs())
    S.run_discount_counts(spark, f"{folder.rstrip('/')}/price_points.parquet", attrs, out)
    return S.running_counts(spark, out)
