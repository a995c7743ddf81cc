"""Reading the crawler's JSON dump files into record and price-entry tables.

A dump file is one JSON array of single-key objects ``{slug: record}``.  A
record names its crawl list under ``Request`` and holds up to three provider
objects (``PSStore``, ``GGDeals``, ``PlatPrices``); the deals site and the
price tracker carry their price history under ``SalesHistory``.

The output has the shape of the ``raw_records`` and ``price_points`` tables:
provider objects stay JSON text (minus their histories), and every history
entry becomes one row with its provider and position.  A JSON array cannot
be split, so each dump file is parsed by one task; parallelism comes from the
number of files, which the crawler keeps bounded in size.  Files laid out in
``dump_file=<name>`` folders keep that name; otherwise the file name is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# provider column -> key of the provider object in a dump record
PROVIDER_KEYS = {"ps_store": "PSStore", "gg_deals": "GGDeals", "plat_prices": "PlatPrices"}
# providers whose objects carry a price history, as named in price_points.provider
HISTORY_PROVIDERS = ["GGDeals", "PlatPrices"]
HISTORY_KEY = "SalesHistory"
ENTRY_TYPE = "array<struct<x:string,y:string>>"


def read_dump_texts(spark: SparkSession, path: str) -> DataFrame:
    """One row per dump file: ``dump_file``, ``fetched_at`` (file modification time), ``value``."""
    texts = spark.read.text(path, wholetext=True)
    name = F.col("dump_file") if "dump_file" in texts.columns else F.element_at(
        F.split(F.col("_metadata.file_path"), "/"), -1)
    return texts.select(name.alias("dump_file"), F.col("_metadata.file_modification_time").alias("fetched_at"),
                        "value")


def parse_dump(texts: DataFrame) -> DataFrame:
    """One row per record: dump_file, dump_pos, slug, fetched_at and the record as a variant."""
    items = texts.select("dump_file", "fetched_at", F.posexplode(
        F.from_json("value", "array<map<string,variant>>")).alias("dump_pos", "_item"))
    return items.select("dump_file", "dump_pos", "fetched_at", F.explode("_item").alias("slug", "_rec"))


def record_id(dump_file: Column, dump_pos: Column, slug: Column) -> Column:
    """A stable record identity from the record's place in the dump; an object may hold several slugs."""
    return F.xxhash64(dump_file, dump_pos, slug)


def _provider_text(key: str) -> Column:
    obj = F.variant_get(F.col("_rec"), f"$.{key}", "map<string,variant>")
    return F.to_json(F.map_filter(obj, lambda k, _: k != HISTORY_KEY))


def dump_records(parsed: DataFrame) -> DataFrame:
    """Records in the ``raw_records`` shape."""
    return parsed.select(
        record_id(F.col("dump_file"), F.col("dump_pos"), F.col("slug")).alias("record_id"), "dump_file",
        F.col("dump_pos").cast("int").alias("dump_pos"), "slug",
        F.variant_get(F.col("_rec"), "$.Request", "string").alias("request"),
        *[_provider_text(key).alias(col) for col, key in PROVIDER_KEYS.items()],
        F.col("fetched_at").cast("timestamp").alias("fetched_at"))


def dump_price_points(parsed: DataFrame) -> DataFrame:
    """History entries in the ``price_points`` shape, one row per delivered entry."""
    def entries(provider: str) -> Column:
        history = F.coalesce(F.variant_get(F.col("_rec"), f"$.{provider}.{HISTORY_KEY}", ENTRY_TYPE),
                             F.array().cast(ENTRY_TYPE))
        return F.transform(history, lambda e, i: F.struct(F.lit(provider).alias("provider"), i.alias("entry_pos"),
                                                         e["x"].alias("x"), e["y"].alias("y")))

    per_provider = [entries(p) for p in HISTORY_PROVIDERS]
    rid = record_id(F.col("dump_file"), F.col("dump_pos"), F.col("slug")).alias("record_id")
    return (parsed.select(rid, F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                          F.inline(F.concat(*per_provider)))
            .select("record_id", "provider", "entry_pos", "x", "y", "fetched_at"))


def read_raw_dump(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records, price entries) of the dump files under ``path``.

    Both are lazy and each re-reads the files; a caller writing both should
    land the parsed dump once (see ``pricewise.sources.landing``).
    """
    parsed = parse_dump(read_dump_texts(spark, path))
    return dump_records(parsed), dump_price_points(parsed)
