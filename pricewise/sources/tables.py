"""Reading the crawl tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_RECORDS_SCHEMA = (
    "record_id bigint, dump_file string, dump_pos int, slug string, request string, "
    "ps_store string, gg_deals string, plat_prices string, fetched_at timestamp")
PRICE_POINTS_SCHEMA = (
    "record_id bigint, provider string, entry_pos int, x string, y string, fetched_at timestamp")

SCHEMAS = {
    "raw_records": RAW_RECORDS_SCHEMA,
    "price_points": PRICE_POINTS_SCHEMA,
    "publisher_aliases": "alias string, canonical string",
    "publisher_tiers": "tier string, priority int, fragment string",
    "name_suffixes": "ordinal int, suffix string",
    "rating_codes": "code string, pegi int, esrb string",
    "language_codes": "code string, language string",
    "tag_genres": "tag string, genre string",
    "feature_tags": "tag string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Inputs:
    """The crawl tables of one folder, read lazily."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def raw_records(self) -> DataFrame:
        return self.table("raw_records")

    @property
    def price_points(self) -> DataFrame:
        return self.table("price_points")

    @property
    def publisher_aliases(self) -> DataFrame:
        return self.table("publisher_aliases")

    @property
    def publisher_tiers(self) -> DataFrame:
        return self.table("publisher_tiers")

    @property
    def name_suffixes(self) -> DataFrame:
        return self.table("name_suffixes")

    @property
    def rating_codes(self) -> DataFrame:
        return self.table("rating_codes")

    @property
    def language_codes(self) -> DataFrame:
        return self.table("language_codes")

    @property
    def tag_genres(self) -> DataFrame:
        return self.table("tag_genres")

    @property
    def feature_tags(self) -> DataFrame:
        return self.table("feature_tags")
