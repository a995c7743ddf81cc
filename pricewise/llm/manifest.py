"""A Merkle tree over a document table, with a membership proof for every row.

Each row's digest is a leaf.  Leaves of one language, by doc_id, form a tree,
and the roots of these trees, by language, form another one whose root stands
for the whole table.  A changed row no longer leads to that root.

Of each tree only every eighth level is stored.  What lies between is made
again where it is needed: the 256 stored nodes below one stored node are a
*block*, and a task that holds a block can hash its way up from them, hand out
the siblings on each node's way, and forget the nodes between.  Proofs are made
from the top down, so that a block gets the rest of the way from above once.

Defined results: a null value counts as ``-``, not as an empty text; null is a
language of its own, the first one; rows without doc_id come first; rows with
the same doc_id are ordered by digest, and equal ones are separate leaves; an
empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.numbering import number_rows
from pricewise.session import materialize

STORED_EVERY = 8  # levels
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(digests: Sequence[str]) -> str:
    """The digest of digests, joined as hexadecimal text."""
    return sha256("".join(digests).encode()).hexdigest()


def next_level(nodes: list[str]) -> list[str]:
    """The parents of all pairs of nodes; a last node without a partner has a parent of its own."""
    return [joined_digest(nodes[i:i + 2]) for i in range(0, len(nodes), 2)]


def ways_up(nodes: list[str], levels: int) -> list[list[str]]:
    """For each node of a block the siblings on its way up, marked ``<`` where they stand left of it and ``>`` where right.

    A level where the node has no partner is marked ``=``.
    """
    ways: list[list[str]] = [[] for _ in nodes]
    for level in range(levels):
        for i, way in enumerate(ways):
            at = i >> level ^ 1
            way.append(("<" if at < i >> level else ">") + nodes[at] if at < len(nodes) else "=")
        nodes = next_level(nodes)
    return ways


def root_from(leaf: str, way: Sequence[str]) -> str:
    """The root that a leaf leads to by the siblings on its way."""
    for step in way:
        leaf = joined_digest((step[1:], leaf) if step[0] == "<" else (leaf, step[1:]))
    return leaf


def tree_table(sizes: DataFrame, key: str) -> DataFrame:
    """Number the trees by ``key``, one small row each, and add their heights."""
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    return sizes.select(F.col(key).alias("key"), height.alias("height"),
                        (F.row_number().over(Window.orderBy(F.col(key).asc_nulls_first())) - 1).alias("tree"))


def with_blocks(nodes: DataFrame, trees: DataFrame, base: int) -> DataFrame:
    """Nodes of level ``base`` with their ``block`` and the number of ``levels`` to climb in it."""
    levels = F.least(F.greatest(F.col("height") - base, F.lit(0)), F.lit(STORED_EVERY))
    return nodes.join(trees.select("tree", levels.alias("levels")), "tree").withColumn("block", F.shiftright("pos", STORED_EVERY))


def stored_levels(spark: SparkSession, leaves: DataFrame, trees: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees with their blocks, from the leaves to the level where each tree has one node."""
    def top(table: pa.Table) -> pa.Table:
        digests = table.sort_by("pos")["digest"].to_pylist()
        for _ in range(table["levels"][0].as_py()):
            digests = next_level(digests)
        return pa.table({"tree": table["tree"][:1], "pos": table["block"][:1], "digest": digests})

    height = trees.agg(F.max("height")).first()[0] or 1
    levels = [with_blocks(leaves, trees, 0)]
    for base in range(STORED_EVERY, height + STORED_EVERY, STORED_EVERY):
        above = (levels[-1].select("tree", "block", "pos", "digest", "levels").groupBy("tree", "block")
                 .applyInArrow(top, "tree int, pos long, digest string"))
        levels.append(with_blocks(materialize(spark, above, "manifest_level"), trees, base))
    return levels


def descend(nodes: DataFrame, above: DataFrame, finish: Callable[[pa.Table, list[list[str]]], pa.Table], schema: str) -> DataFrame:
    """What ``finish`` makes of each block of ``nodes`` and their ways to the root, given the ``way`` of the nodes ``above``."""
    def block(below: pa.Table, top: pa.Table) -> pa.Table:
        below, rest = below.sort_by("pos"), top["way"][0].as_py()
        ways = ways_up(below["digest"].to_pylist(), below["levels"][0].as_py())
        return finish(below, [way + rest for way in ways])

    return (nodes.groupBy("tree", "block")
            .cogroup(above.select("tree", F.col("pos").alias("block"), "way").groupBy("tree", "block"))
            .applyInArrow(block, schema))


def inner_ways(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The ways to the root from the nodes of the lowest of ``levels``, given those from the highest."""
    def keep(below: pa.Table, ways: list[list[str]]) -> pa.Table:
        return below.select(["tree", "pos"]).append_column("way", pa.array(ways, pa.list_(pa.string())))

    for level in reversed(levels[:-1]):
        top = descend(level, top, keep, "tree int, pos long, way array<string>")
    return top


def prove_documents(spark: SparkSession, docs: DataFrame, claimed: Column) -> DataFrame:
    """Each document's ``leaf``, ``subroot``, ``root`` and ``proof``, and the ``folded_root`` that its ``claimed`` digest leads to.

    ``claimed`` is an expression over ``docs``: the digest of the row as someone
    received it.  ``proof`` joins the siblings on the leaf's way to the root.
    """
    def proofs(below: pa.Table, ways: list[list[str]]) -> pa.Table:
        return below.select(["tree", "doc_id", "digest"]).append_column(
            "proof", pa.array(["".join(step[1:] for step in way) for way in ways], pa.string())).append_column(
            "folded_root", pa.array([root_from(c, way) for c, way in zip(below["claimed"].to_pylist(), ways)], pa.string()))

    digests = materialize(spark, docs.select("doc_id", "lang", row_digest([F.col(c) for c in FIELDS]).alias("digest"),
                                             claimed.alias("claimed")), "manifest_digests")
    order = ["doc_id", "digest"]
    placed, sizes = number_rows(spark, digests.repartitionByRange("lang", *order), "lang", order, "pos", "manifest_leaves")
    trees = materialize(spark, tree_table(sizes, "lang"), "manifest_trees")
    leaves = placed.join(trees.select("key", "tree"), F.col("lang").eqNullSafe(F.col("key"))).drop("lang", "key")
    levels = stored_levels(spark, leaves, trees)

    # the roots of all languages are the leaves of one more tree
    subroots = levels[-1].select("tree", F.col("digest").alias("subroot"))
    roots = subroots.select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("pos"), F.col("subroot").alias("digest"))
    table_tree = tree_table(roots.groupBy("tree").agg(F.count("*").alias("size")), "tree")
    table_levels = stored_levels(spark, roots, table_tree)
    root = table_levels[-1].first()

    ways = inner_ways(table_levels, table_levels[-1].select("tree", "pos", F.array().cast("array<string>").alias("way")))
    ways = inner_ways(levels[1:], ways.select(F.col("pos").cast("int").alias("tree"), F.lit(0).cast("long").alias("pos"), "way"))
    proven = descend(levels[0], ways, proofs, "tree int, doc_id long, digest string, proof string, folded_root string")
    return proven.join(subroots, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "proof", "folded_root")


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, checked after a seventh of them had ``n_chars`` changed on the way."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    received = row_digest([n_chars if c == "n_chars" else F.col(c) for c in FIELDS])
    return prove_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
