"""Building small crawl folders for tests: lookups copied, raw rows made by the test."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from pricewise.sources.tables import PRICE_POINTS_SCHEMA, RAW_RECORDS_SCHEMA, read_table

LOOKUPS = ["publisher_aliases", "publisher_tiers", "name_suffixes", "rating_codes", "language_codes",
           "tag_genres", "feature_tags"]


def make_folder(spark: SparkSession, out: str, lookup_folder: str, records: list[dict], points: list[tuple]) -> str:
    """Write raw_records from dicts (provider objects as Python values) and price_points from tuples."""
    rows = []
    for i, r in enumerate(records):
        def enc(v):
            return v if isinstance(v, str) or v is None else json.dumps(v, ensure_ascii=False)
        rows.append((r["record_id"], r.get("dump_file", "catalog-dump-00000.json"), r.get("dump_pos", i),
                     r.get("slug", f"slug-{i}"), r.get("request", "games_ps5"), enc(r.get("ps")), enc(r.get("gg")),
                     enc(r.get("pp")), None))
    raw = spark.createDataFrame(rows, RAW_RECORDS_SCHEMA.replace("fetched_at timestamp", "fetched_at timestamp"))
    raw.write.parquet(f"{out}/raw_records.parquet")
    pts = spark.createDataFrame([(*p, None) for p in points], PRICE_POINTS_SCHEMA)
    pts.write.parquet(f"{out}/price_points.parquet")
    for name in LOOKUPS:
        read_table(spark, lookup_folder, name).write.parquet(f"{out}/{name}.parquet")
    return out


def by_id(df, key: str = "record_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


def plan_text(df) -> str:
    """The physical plan that Spark made for ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()
