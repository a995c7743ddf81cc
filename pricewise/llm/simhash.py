"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit for each of 64 positions: set where over
half of its word shingles' hashes have it set.  Near copies differ in few bits.

Links are found without comparing all fingerprints: each one is split into
blocks, and two that differ in at most two bits must agree on all but two
blocks (pigeonhole principle).  So fingerprints are joined on
combinations of blocks, and each pair's distance is verified.

Where very many fingerprints agree on the same blocks, pairs would grow with
the square of their number.  There, members are linked through the
fingerprints half way between them: two fingerprints differ in at most two
bits exactly if some value is within one bit of both.  This is exact too and
takes a fixed number of rows for each fingerprint.

Defined results: a null or empty text has no words and fingerprint zero, linked
like any other; a text of any length is hashed whole; exact copies and repeated
rows share a fingerprint; a null doc_id never names a component unless no
reachable document has an id, which gives null; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.batches import bound_text_batches
from pricewise.llm.components import connected_components
from pricewise.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2  # the half-way links of crowded blocks hold for this distance only
BLOCKS = 4
HASH_SEED = 42
CROWDED = 32


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a long with the same bits."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(values.view(np.int64))

    return hashed(text)


def fingerprint_links(spark: SparkSession, nodes: DataFrame, blocks: int = BLOCKS, crowded_at: int = CROWDED) -> DataFrame:
    """Links (u, v) between the ids of distinct fingerprints (fp, id) that connect all pairs within MAX_BITS bits.

    Blocks that more than ``crowded_at`` fingerprints share are linked half way.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
             for chosen in combinations(range(blocks), blocks - MAX_BITS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for i, m in enumerate(signed)])
    blocked = materialize(spark, nodes.select("fp", "id", F.explode(keys).alias("block")).select("fp", "id", "block.*"), "blocks")
    shared = blocked.groupBy("mask", "bits").agg(F.count("fp").alias("n")).where("n > 1")
    joinable = shared.where(F.col("n") <= crowded_at).select("mask", "bits")
    left = blocked.join(joinable, ["mask", "bits"], "left_semi")
    right = left.select("mask", "bits", F.col("fp").alias("other"), F.col("id").alias("v"))
    pairs = (left.join(right, ["mask", "bits"])
             .where((F.col("fp") < F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= MAX_BITS))
             .select(F.col("id").alias("u"), "v"))
    crowded = (blocked.join(shared.where(F.col("n") > crowded_at).select("mask", "bits"), ["mask", "bits"], "left_semi")
               .select("fp", "id").distinct())
    reach = [0, *[1 << i for i in range(63)], -(1 << 63)]
    half_way = materialize(spark, crowded.select("id", F.explode(F.transform(
        F.array(*[F.lit(b).cast("long") for b in reach]), lambda b: F.col("fp").bitwiseXOR(b))).alias("middle")), "middles")
    nearest = half_way.groupBy("middle").agg(F.min("id").alias("v"), F.count("id").alias("n")).where("n > 1").drop("n")
    stars = half_way.join(nearest, "middle").where(F.col("id") != F.col("v")).select(F.col("id").alias("u"), "v")
    return pairs.unionByName(stars)


def _number_of_nameless(fp: Column) -> Column:
    """A number for a fingerprint that only rows without doc_id have; larger than every doc_id."""
    return fp.cast("decimal(20,0)") + F.lit(str(1 << 64)).cast("decimal(20,0)")


def _numbered_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, fp, component) for each row; the component is the smallest doc_id reachable, else the smallest such number."""
    bound_text_batches(spark)
    prints = materialize(spark, docs.select("doc_id", fingerprint(F.col("text")).alias("fp")), "fingerprints")
    number = F.coalesce(F.min("doc_id").cast("decimal(21,0)"), _number_of_nameless(F.col("fp")).cast("decimal(21,0)"))
    nodes = materialize(spark, prints.groupBy("fp").agg(number.alias("id")), "fingerprints")
    parts = connected_components(spark, fingerprint_links(spark, nodes))
    found = nodes.join(parts, nodes["id"] == parts["node"], "left").select("fp", F.coalesce("component", "id").alias("component"))
    return prints.join(materialize(spark, found, "components"), "fp", "left").select("doc_id", "fp", "component")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, fp, component_id) for each row of ``docs``; the component is the smallest doc_id reachable."""
    named = F.when(F.col("component") < F.lit(str(1 << 63)).cast("decimal(21,0)"), F.col("component").cast("long"))
    return _numbered_groups(spark, docs).select("doc_id", "fp", named.alias("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group, the row with the smallest doc_id stays (one, if repeated).

    Rows without a doc_id stay only in groups where no row has one, and then
    one for each group.
    """
    groups = _numbered_groups(spark, docs)
    ids = groups.where(F.col("doc_id") == F.col("component")).select("doc_id").distinct()
    kept = docs.join(ids, "doc_id", "left_semi")
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND doc_id IS NOT NULL").select("doc_id")
    repeated = materialize(spark, repeated, "repeated_ids")
    unnamed = groups.where(F.col("component") == _number_of_nameless(F.col("fp"))).select("fp").distinct()
    nameless = docs.where(F.col("doc_id").isNull()).withColumn("_fp", fingerprint(F.col("text")))
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
            .unionByName(nameless.join(unnamed, F.col("_fp") == unnamed["fp"], "left_semi").dropDuplicates(["_fp"]).drop("_fp")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
