"""Score texts for toxicity by their nearest labelled examples.

Examples come from the labels table, at most MAX_EXAMPLES of them, chosen by a
hash of their id.  Texts are compared by the cosine of their TF-IDF vectors
over all their words.  Words and word beginnings (which catch inflected forms)
that toxic examples use more than chance explains form a second part of the
vector, of fixed weight however long the text is, so a few insults count in a
long text too.  Near copies with the same label count once among the examples.

A text's neighbours are the examples with the highest cosine, found exactly in
an inverted index with block maxima.  Examples lie in blocks of similar ones.
The lists of rarer terms are summed in full; the long lists of the most
frequent terms are kept with their highest weight in each block, and are only
opened for blocks that can still hold one of the nearest examples.  Weights are
whole numbers of 1/SCALE, so that sums don't depend on their order.  Neighbours vote with a power of their similarity, so
a near copy outweighs many distant texts; the votes are drawn towards the
share of toxic examples.  The neighbours are returned as evidence.

Defined results: a null or empty text has no neighbours and gets the share of
toxic examples as its score; texts of any length are read whole; of equally
near examples the one with the smallest id counts; repeated rows get equal
scores; without any usable label every score is 0; an empty table gives an
empty result; other columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.batches import bound_text_batches
from pricewise.session import materialize

MAX_EXAMPLES = 20_000
LEAST_GAIN = 25.0  # log-likelihood ratio of a telling term; chance alone exceeds it once in over a million terms
LEAST_ALIKE = 0.8  # share of common terms from which examples are copies
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.02
TELLING_WEIGHT = 2.0  # length of a vector's telling part, where the part of all words has length 1
VOTE_POWER = 4
WEIGHT_BITS = 12  # of a posting's 32; the others hold the example's place, up to a million
SCALE = 2048  # products of two vectors stay below 2**24, where single precision holds whole numbers exactly
COMMON_TERMS = 256  # those whose lists are skipped by blocks
LEADING_TERMS = 64  # texts whose heaviest of these is the same lie together
TOGETHER = 192
BLOCK = 64
MOST_MET, LONGEST_MET = 20_000, 20  # words whose places a task remembers, and their length
STEMS = (4, 5)
WORD = re.compile(r"[^\W\d_]+")


def example_terms(text: str | None) -> tuple[int, list[str]]:
    """A signature that near copies mostly share (least hash of three words in a row), and the distinct terms."""
    words = WORD.findall((text or "").lower())
    signature = min((xxhash.xxh64_intdigest(f"{a} {b} {c}") for a, b, c in zip(words, words[1:], words[2:])),
                    default=xxhash.xxh64_intdigest(" ".join(words)))
    terms = set(words)
    return signature >> 1, sorted(terms.union(*({w[:n] + "~" for w in terms if len(w) > n} for n in STEMS)))


def word_keys(words: Iterable[str]) -> np.ndarray:
    """64-bit hashes that stand for words, equal to Spark's ``xxhash64``."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(42)), np.uint64)


class ExampleIndex:
    """The examples' unit vectors by term.

    ``idf`` weighs the words with the given ``keys``, which take a tenth of the
    memory of the words themselves; ``telling`` weighs the terms of the second part.
    """

    def __init__(self, keys: np.ndarray, idf: np.ndarray, prior: float, telling: dict[str, float] | None = None, unseen: float = 0.0):
        telling = telling or {}
        self.prior = prior
        order = np.argsort(keys)
        self.keys = keys[order]
        self.met: dict[str, int] = {}
        self.telling_numbers = {t: len(keys) + 1 + i for i, t in enumerate(telling)}
        self.weights = np.concatenate([idf[order], [unseen], list(telling.values())])
        self.beginnings = {t.rstrip("~")[:STEMS[0]] for t in telling}
        none = np.zeros(0, dtype=np.int64)
        self.add(none, none, none, none, none)

    def places(self, words: Iterable[str]) -> np.ndarray:
        """The term number of each word; words that no example has share the number after the last."""
        places = np.array(list(map(self.met.get, words, repeat(-1))), dtype=np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            words = list(compress(words, (places < 0).tolist()))
            keys = word_keys(words)
            at = np.searchsorted(self.keys, keys)
            if len(self.keys):
                at[self.keys[np.minimum(at, len(self.keys) - 1)] != keys] = len(self.keys)
            places[new] = at
            if len(self.met) < MOST_MET:
                self.met.update((w, i) for w, i in zip(words, at.tolist()) if len(w) <= LONGEST_MET)
        return places

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights (times SCALE) of the text's unit vector; words that no example has only add to its length."""
        counts = Counter(WORD.findall((text or "").lower()))
        telling: Counter[int] = Counter()
        for word in [w for w in counts if w[:STEMS[0]] in self.beginnings]:
            for term in (word, *(word[:n] + "~" for n in STEMS if len(word) > n)):
                if term in self.telling_numbers:
                    telling[self.telling_numbers[term]] += counts[word]
        unseen = len(self.keys)
        at = self.places(counts)
        terms, weights = [], []
        for part, n, length in ((at, counts.values(), 1.0),
                                (np.fromiter(telling, np.int64, len(telling)), telling.values(), TELLING_WEIGHT)):
            weight = (1 + np.log(np.fromiter(n, float, len(part)))) * self.weights[part]
            terms.append(part)
            weights.append(weight * length / max(np.sqrt(weight @ weight), 1e-12))
        term, weight = np.concatenate(terms), np.concatenate(weights)
        weight = np.rint(weight * SCALE / max(np.sqrt(weight @ weight), 1e-12))
        return term[term != unseen], weight[term != unseen]

    def add(self, ids: np.ndarray, toxic: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> ExampleIndex:
        """Index examples whose vectors, of the given sizes, stand one after the other in ``terms`` and ``weights``."""
        self.sizes = np.bincount(terms, minlength=len(self.weights))
        common = np.argsort(-self.sizes, kind="stable")[:COMMON_TERMS]
        self.rows = np.full(len(self.sizes), -1)
        self.rows[common] = np.arange(len(common))
        example = np.repeat(np.arange(len(ids)), sizes)
        row = self.rows[terms]
        self.blocks = -(-len(ids) // BLOCK)
        table = np.zeros((len(common), self.blocks * BLOCK), np.uint16)
        table[row[row >= 0], example[row >= 0]] = weights[row >= 0]
        order = np.argsort(table[:LEADING_TERMS, :len(ids)].argmax(axis=0), kind="stable") if len(ids) else ids
        table[:, :len(ids)] = table[:, order]
        # each block's weights lie together, ready to be multiplied
        self.table = table.reshape(len(common), self.blocks, BLOCK).swapaxes(0, 1).astype(np.float32, order="C")
        self.highest = self.table.max(axis=2).T
        self.ids, self.toxic = ids[order], toxic[order].astype(float)
        place = np.argsort(order)[example]
        rare = np.flatnonzero(row < 0)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.postings = (place[rare] << WEIGHT_BITS | weights[rare].astype(np.int64)).astype(np.uint32)
        self.sizes[common] = 0
        self.starts = np.cumsum(self.sizes) - self.sizes
        return self

    def frequent(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The weights of the most frequent terms in each vector."""
        table = np.zeros((len(vectors), len(self.highest)), np.float32)
        for i, (terms, weights) in enumerate(vectors):
            row = self.rows[terms]
            table[i, row[row >= 0]] = weights[row >= 0]
        return table

    def products(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> np.ndarray:
        """The cosine of each vector with each example, times the square of SCALE; too low where it can't be among the k highest."""
        found = np.zeros((len(vectors), self.blocks * BLOCK), np.float32)
        frequent = self.frequent(vectors)
        for i, (terms, weights) in enumerate(vectors):
            row = self.rows[terms]
            rare = terms[row < 0]
            sizes, starts = self.sizes[rare], self.starts[rare]
            if sizes.any():
                postings = np.concatenate([self.postings[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())])
                weight = (postings & (1 << WEIGHT_BITS) - 1) * np.repeat(weights[row < 0], sizes)
                found[i] = np.bincount(postings >> WEIGHT_BITS, weight, minlength=found.shape[1])
        bests = found.reshape(len(vectors), self.blocks, BLOCK).max(axis=2)
        # the k-th highest maximum of a block is at most the k-th highest product
        least = np.partition(bests, -k, axis=1)[:, -k, None] if self.blocks > k else 0
        open_blocks = bests + frequent @ self.highest >= least
        for block, table in enumerate(self.table):
            texts = np.flatnonzero(open_blocks[:, block])
            if len(texts):
                found[texts, block * BLOCK:(block + 1) * BLOCK] += frequent[texts] @ table
        return found[:, :len(self.ids)]

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> list[list[tuple[float, int]]]:
        """For each vector the k examples with the highest cosine above 0, as (cosine, position)."""
        result = []
        for products in self.products(vectors, k):
            starts = np.arange(0, len(products), BLOCK)
            highest = np.maximum.reduceat(products, starts) if len(products) else products
            least = np.partition(highest, -k)[-k] if len(highest) > k else 0
            some = np.flatnonzero(products >= max(least, 1))
            some = some[np.lexsort((self.ids[some], -products[some]))[:k]]
            result.append(list(zip((products[some] / SCALE ** 2).tolist(), some.tolist())))
        return result

    def scores(self, texts: Iterable[str | None]) -> list[tuple[float, list[dict]]]:
        """For each text the chance that it is toxic, and the neighbours it rests on."""
        vectors = [self.vector(t) for t in texts]
        # similar texts open the same blocks
        leading = self.frequent(vectors)[:, :LEADING_TERMS]
        order = np.argsort(leading.argmax(axis=1), kind="stable").tolist() if leading.size else range(len(vectors))
        result = [(0.0, [])] * len(vectors)
        for start in range(0, len(order), TOGETHER):
            part = order[start:start + TOGETHER]
            for text, near in zip(part, self.nearest([vectors[i] for i in part])):
                votes = [s ** VOTE_POWER for s, _ in near]
                toxic = sum(v * self.toxic[i] for v, (_, i) in zip(votes, near))
                result[text] = (float((toxic + PRIOR_WEIGHT * self.prior) / (sum(votes) + PRIOR_WEIGHT)),
                                [{"doc_id": int(self.ids[i]), "similarity": s, "toxic": int(self.toxic[i])} for s, i in near])
        return result


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for tests: one id in five, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_examples(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Build the index from the labelled documents that aren't held out.

    Term counts are Spark aggregates; the driver gets the examples' words and
    vectors as Arrow columns, both bounded by the number of examples.
    """
    bound_text_batches(spark)
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))

    @F.arrow_udf("signature long, terms array<string>")
    def described(texts: pa.Array) -> pa.Array:
        signatures, terms = zip(*[example_terms(t.as_py()) for t in texts]) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(signatures, pa.int64()), pa.array(terms, pa.list_(pa.string()))],
                                          ["signature", "terms"])

    # at most max_examples pairs of numbers, so the texts needn't be shuffled
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = materialize(spark, labelled.select("doc_id", "toxic", "text", described("text").alias("is"))
                           .withColumn("row", F.monotonically_increasing_id()), "toxic_examples")
    # copies and repeated ids are told by row numbers, so neither texts nor terms are shuffled
    first = (examples.groupBy("is.signature", "toxic").agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"), F.count("row").alias("n"))
             .where("n > 1").select("row"))
    first = examples.join(F.broadcast(first), "row").select(
        F.col("row").alias("first"), F.col("is.signature").alias("signature"), F.col("toxic").alias("label"), F.col("is.terms").alias("other"))
    alike = F.size(F.array_intersect("is.terms", "other")) >= LEAST_ALIKE * F.size(F.array_union("is.terms", "other"))
    copies = (examples.join(F.broadcast(first), (F.col("is.signature") == F.col("signature")) & (F.col("toxic") == F.col("label"))
                            & (F.col("row") != F.col("first"))).where(alike).select("row"))
    single = materialize(spark, examples.select("doc_id", "row").join(F.broadcast(copies), "row", "left_anti")
                         .groupBy("doc_id").agg(F.min("row").alias("row")).select("row"), "toxic_examples")
    examples = examples.join(F.broadcast(single), "row", "left_semi")
    total, toxic = examples.agg(F.count("toxic"), F.sum("toxic")).first()
    if not total:
        return ExampleIndex(word_keys([]), np.zeros(0), 0.0)
    share = toxic / total
    a, n = F.col("toxic"), F.col("n")

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    gain = 2 * (part(a, n * share) + part(n - a, n * (1 - share)))
    telling = (gain >= LEAST_GAIN) & (a > n * share)
    terms = (examples.select("toxic", F.explode("is.terms").alias("term")).groupBy("term")
             .agg(F.count("toxic").alias("n"), F.sum("toxic").alias("toxic"))
             .select(F.xxhash64("term").alias("key"), "n", (~F.endswith("term", F.lit("~"))).alias("word"), F.when(telling, F.col("term")).alias("telling"))
             .where("word or telling is not null").toArrow())
    words = terms.filter(terms["word"])
    chosen_terms = terms.filter(pc.is_valid(terms["telling"])).sort_by("telling")

    def idf(n: np.ndarray | int) -> np.ndarray:
        return np.log((1 + total) / (1 + n)) + 1

    index = ExampleIndex(words["key"].to_numpy().view(np.uint64), idf(words["n"].to_numpy()), share,
                         dict(zip(chosen_terms["telling"].to_pylist(), idf(chosen_terms["n"].to_numpy()).tolist())), float(idf(0)))
    del words, terms
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("terms array<int>, weights array<float>")
    def vectors(texts: pa.Array) -> pa.Array:
        terms, weights = zip(*[shared.value.vector(t.as_py()) for t in texts]) if len(texts) else ((), ())
        ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0), *part]), kind))
            for part, kind in ((terms, pa.int32()), (weights, pa.float32()))], ["terms", "weights"])

    placed = examples.select("doc_id", "toxic", vectors("text").alias("is")).select("doc_id", "toxic", "is.*").toArrow().combine_chunks()
    shared.destroy()
    return index.add(*(column.to_numpy() for column in (
        placed["doc_id"], placed["toxic"], pc.list_value_length(placed["terms"]), pc.list_flatten(placed["terms"]),
        pc.list_flatten(placed["weights"]))))


def toxicity(spark: SparkSession, text: Column, index: ExampleIndex) -> Column:
    """Struct of the text's score and its evidence: the nearest examples with similarity and label."""
    bound_text_batches(spark)
    shared = spark.sparkContext.broadcast(index)
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct(
        [("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])))])

    @F.arrow_udf("score double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([{"score": s, "evidence": e} for s, e in shared.value.scores(texts.to_pylist())], kind)

    return scored(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out of the training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    index = learn_examples(spark, docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(spark, F.col("text"), index).alias("is"))
            .select("doc_id", "held_out", F.col("is.score").alias("score"),
                    (F.col("is.score") >= 0.5).cast("int").alias("predicted"), F.col("is.evidence").alias("evidence")))
