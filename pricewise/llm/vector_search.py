"""Exact top-k search by inner product with MaxScore pruning.

Vectors are rounded down to whole numbers, so scores are exact.  A vector's
dimensions are the terms of a query, and a shard of candidates stores them
column by column, as one posting list each.  From the largest and smallest
value in a list follows the most that its term can add to a score.

For each query, the terms that together can't lift a candidate into the top k
are non-essential.  The other lists are traversed; candidates whose partial
score plus what the rest could add stays below the k-th best so far are
dropped, and only the competitive ones are probed in the remaining lists.  The
shards' best rows are then merged.

Queries go to the shards in blocks of a fixed number of vectors, so what is
broadcast doesn't grow with the table; every block is held against all rows.

Defined results: vectors that are null, or hold a null or a value that isn't
finite, take no part, nor do rows without an id; a query never finds its own
id; of equal scores the smaller id comes first; fewer candidates than k give
fewer rows; a repeated candidate row counts each time, a repeated query once;
vectors of another length than the query's aren't comparable and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 5
SCALE = 256
QUERY_EVERY = 50
QUERIES_AT_ONCE = 4096
SHARD_ROWS = 8192


class Shard:
    """Candidates of one length as posting lists (rows of ``columns``), with each list's extremes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # equal scores then stand in order of id
        self.ids, self.columns = ids[order], np.ascontiguousarray(vectors[order].T)
        self.highest, self.lowest = self.columns.max(axis=1), self.columns.min(axis=1)

    def best(self, own: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the up to k best candidates that reach ``floor``, in order."""
        most = np.maximum(query * self.highest, query * self.lowest)
        order = np.argsort(most - np.minimum(query * self.highest, query * self.lowest), kind="stable")[::-1]
        query, most = query[order], most[order]
        rest = np.append(np.cumsum(most[::-1])[::-1], 0.0)  # what the terms from each on can add at most
        # essential: up to a quarter of the lists at first, more only while all candidates stay competitive
        at, step = 0, max(len(query) // 4, 1)
        rows, scores = None, np.zeros(len(self.ids))
        while at < len(query):
            terms = slice(at, at + step)
            lists = self.columns[order[terms]]
            scores = scores + query[terms] @ (lists if rows is None else lists[:, rows])
            at += step
            could = scores + rest[min(at, len(query))]
            keep = np.flatnonzero(could >= floor)
            if len(keep) < 0.7 * len(scores):
                rows, scores = (keep if rows is None else rows[keep]), scores[keep]
        ids = self.ids if rows is None else self.ids[rows]
        good = np.flatnonzero((scores >= floor) & (ids != own))
        if len(good) > k:
            least = np.partition(scores[good], len(good) - k)[len(good) - k]
            good = good[scores[good] >= least]
        good = good[np.argsort(-scores[good], kind="stable")[:k]]
        return ids[good], scores[good]


def search(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best of ``vectors`` for each of ``queries``; both are (vec_id, vector).

    Vectors are arrays of whole numbers as doubles, none of them null.
    """
    # the driver holds one block of queries at a time; their number gives the blocks
    blocks = -(-queries.select("vec_id").distinct().count() // QUERIES_AT_ONCE)
    found = []
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).collect()
        shared = spark.sparkContext.broadcast([(r["vec_id"], np.array(r["vector"])) for r in part])

        def shard_best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            floors: dict[int, np.ndarray] = {}
            for batch in batches:
                for at in range(0, len(batch), SHARD_ROWS):
                    piece = batch.slice(at, SHARD_ROWS)
                    ids, lists = piece["vec_id"].to_numpy(zero_copy_only=False), piece["vector"]
                    flat = lists.flatten().to_numpy(zero_copy_only=False)
                    lengths = np.diff(lists.offsets.to_numpy())
                    starts = np.cumsum(lengths) - lengths
                    out = []
                    for length in np.unique(lengths).tolist():
                        own = np.flatnonzero(lengths == length)
                        shard = Shard(ids[own], flat[starts[own][:, None] + np.arange(length)])
                        for query_id, query in shared.value:
                            if len(query) == length:
                                # the k-th best of this task's earlier shards is the bar for the next
                                so_far = floors.get(query_id, np.zeros(0))
                                bar = so_far[-1] if len(so_far) == k else -np.inf
                                near, scores = shard.best(query_id, query, k, bar)
                                floors[query_id] = np.sort(np.append(so_far, scores))[::-1][:k]
                                out += zip([query_id] * len(near), near.tolist(), scores.astype(np.int64).tolist())
                    columns = list(zip(*out)) or [[], [], []]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        found.append(vectors.mapInArrow(shard_best, "query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with components scaled and rounded down, of the rows that can take part."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return search(spark, vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
