"""Align the tokens of two tokenizers over a corpus, and count which ids end at the same places.

Tokenizer A is a byte-level BPE vocabulary (JSON), B a sentencepiece model that
puts a space before each text; A gets that space from here.  Places where a
token of both ends cut a text into *groups*; the two tokens that end there are
*linked*.

Most groups hold one token of each side with the same bytes.  Such a link needs
only its A id, as an array made once from both vocabularies gives the B id, and
is counted in a vector as long as A's vocabulary.  Only links of irregular
groups are shuffled as pairs.  In any pair the bytes of one token end those of
the other, so the number of distinct pairs is bounded by the lengths of all
tokens of both vocabularies, whatever the corpus: about a million rows here,
which is what the scoring step gets as arrays.

Defined results: null and empty texts have no tokens, nor have texts that B
changes before it splits them (their tokens would not add up to the text).
Strings of special tokens are plain text.  Texts of any length are aligned
whole; repeated rows count each time; an empty table gives an empty result;
other columns of the input may have any name.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewise.llm.batches import bound_text_batches
from pricewise.llm.bpe import byte_letters, small_batches
from pricewise.session import materialize

# how byte-level vocabularies of this family cut a text before merging
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_TOKEN = -1
BATCH_ROWS = 64
ALIGNED = "n_a long, n_b long, n_groups long, groups string, plain_links binary, other_links binary"


def read_bytes_a(path: str) -> dict[bytes, int]:
    """Ids of a byte-level vocabulary file by their bytes, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["id"] for t in spec["added_tokens"]}
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    return {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}


def read_bytes_b(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece of a model; pieces that stand for no text have none."""
    def piece_bytes(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:-1], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return [piece_bytes(i) for i in range(model.get_piece_size())]


def same_bytes(a: dict[bytes, int], b: list[bytes]) -> np.ndarray:
    """For each A id the B id with the same bytes, or ``NO_TOKEN``; of several B ids the last, a piece before a lone byte."""
    ids = {token: i for i, token in enumerate(b) if token}
    same = np.full(max(a.values()) + 1, NO_TOKEN, dtype=np.int64)
    for token, i in a.items():
        same[i] = ids.get(token, NO_TOKEN)
    return same


def id_type(a_size: int, b_size: int) -> np.dtype:
    """How ids are packed: in 16 bits where both vocabularies allow it, else in 32."""
    return np.dtype("<u2" if max(a_size, b_size) <= 1 << 16 else "<u4")


@dataclass
class Batch:
    """Tokens of several texts in one row, and the groups they form."""

    a: np.ndarray
    b: np.ndarray
    a_stop: np.ndarray  # for each group, the place after its last A token
    b_stop: np.ndarray
    text_groups: np.ndarray  # for each text, the number of groups up to its end
    text_a: np.ndarray
    text_b: np.ndarray


class Aligner:
    """Both tokenizers with their tokens' bytes, loaded once in each task."""

    def __init__(self, a_path: str, b_path: str):
        ids = read_bytes_a(a_path)
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.b_bytes = read_bytes_b(self.b)
        self.same = same_bytes(ids, self.b_bytes)
        self.a_sizes = np.zeros(len(self.same), dtype=np.int64)
        self.a_sizes[list(ids.values())] = [len(token) for token in ids]
        self.b_sizes = np.array([len(token) for token in self.b_bytes], dtype=np.int64)
        self.ids = id_type(len(self.a_sizes), len(self.b_sizes))
        self.numbers = [str(i) for i in range(max(len(self.a_sizes), len(self.b_sizes)))]
        self.plain_text = [f"{a}|{b}" for a, b in enumerate(self.same.tolist())]

    def tokens(self, texts: list[str | None]) -> tuple[list[Sequence[int]], list[Sequence[int]]]:
        """A and B ids of each text; none where B's do not add up to a space and the text.

        A's always do: every character is in one of its words, and every byte in its vocabulary.
        """
        a_ids, b_ids = [], []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = text and b"".join(map(self.b_bytes.__getitem__, b)) == (" " + text).encode()
            a_ids.append(self.a.encode_ordinary(" " + text) if whole else [])
            b_ids.append(b if whole else [])
        return a_ids, b_ids

    def align(self, texts: list[str | None]) -> Batch:
        """Cut the tokens of all texts into groups at once: a text's end is always a common end."""
        a_ids, b_ids = self.tokens(texts)
        text_a, text_b = (np.cumsum([len(t) for t in ids]) for ids in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), dtype=np.int64) for ids in (a_ids, b_ids))
        _, a_at, b_at = np.intersect1d(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]), assume_unique=True,
                                       return_indices=True)
        return Batch(a, b, a_at + 1, b_at + 1, np.searchsorted(a_at + 1, text_a, side="right"), text_a, text_b)

    def columns(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns named in ``ALIGNED`` for each text."""
        of = self.align(texts)
        a_last, b_last = of.a[of.a_stop - 1], of.b[of.b_stop - 1]
        single = (np.diff(of.a_stop, prepend=0) == 1) & (np.diff(of.b_stop, prepend=0) == 1)
        plain = single & (self.same[a_last] == b_last)
        labels = list(map(self.plain_text.__getitem__, a_last.tolist()))
        a, b = (list(map(self.numbers.__getitem__, ids.tolist())) for ids in (of.a, of.b))
        a_stop, b_stop = [0, *of.a_stop.tolist()], [0, *of.b_stop.tolist()]
        for g in np.flatnonzero(~plain).tolist():
            labels[g] = f"{','.join(a[a_stop[g]:a_stop[g + 1]])}|{','.join(b[b_stop[g]:b_stop[g + 1]])}"
        ends = of.text_groups.tolist()
        spans = list(zip([0, *ends], ends))
        plain_until = np.concatenate([[0], np.cumsum(plain)])
        plain_ids = a_last[plain].astype(self.ids)
        other_ids = np.stack([a_last[~plain], b_last[~plain]], axis=1).astype(self.ids)
        return [
            pa.array(np.diff(of.text_a, prepend=0)), pa.array(np.diff(of.text_b, prepend=0)),
            pa.array(np.diff(of.text_groups, prepend=0)),
            pa.array([";".join(labels[i:j]) for i, j in spans], pa.string()),
            pa.array([plain_ids[plain_until[i]:plain_until[j]].tobytes() for i, j in spans], pa.binary()),
            pa.array([other_ids[i - plain_until[i]:j - plain_until[j]].tobytes() for i, j in spans], pa.binary()),
        ]


def align_documents(spark: SparkSession, docs: DataFrame, a_path: str, b_path: str,
                    keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` with their texts' token numbers, groups and links.

    ``groups`` reads ``a1,a2|b1;a3|b2``.  ``plain_links`` packs the A ids of
    links between tokens with the same bytes, ``other_links`` the (A, B) ids of
    all others, as little-endian integers of the ``id_type`` of both vocabularies.
    """
    bound_text_batches(spark)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for part in small_batches(batches, BATCH_ROWS):
            aligner = aligner or Aligner(a_path, b_path)
            columns = aligner.columns(part.column(part.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=names)

    kept = docs.select(*keep, F.col("text"))
    schema = StructType([*kept.schema.fields[:-1], *spark.createDataFrame([], ALIGNED).schema.fields])
    names = schema.names
    return kept.mapInArrow(aligned, schema)


def count_plain_links(aligned: DataFrame, vocabulary_size: int, ids: np.dtype) -> DataFrame:
    """How often each A id is linked to the B id with its bytes: one vector a task, summed by id."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(unpacked(batch.column(0), ids), minlength=vocabulary_size)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], names=["a", "n"])

    return aligned.select("plain_links").mapInArrow(counted, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))


def count_other_links(aligned: DataFrame, ids: np.dtype) -> DataFrame:
    """How often each other pair of ids is linked: distinct pairs of each task, summed by pair."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in batches:
            met, times = np.unique(pair_keys(unpacked(batch.column(0), ids)), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, met]), return_inverse=True)
            summed = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(summed, place, np.concatenate([counts, times]))
            counts = summed
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    return aligned.select("other_links").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def unpacked(packed: pa.Array, ids: np.dtype) -> np.ndarray:
    """All ids of a column of packed ones, in a row."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype=ids).astype(np.int64)


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """One integer for each (A, B) pair in a row of ids."""
    return ids[::2] << 32 | ids[1::2]


def link_counts(aligned: DataFrame, same: np.ndarray, ids: np.dtype) -> dict[str, np.ndarray]:
    """Counts of all linked pairs, as arrays bounded by the vocabularies, with whether a count is its B id's highest."""
    plain_n = np.zeros(len(same), dtype=np.int64)
    plain = count_plain_links(aligned, len(same), ids).toArrow()
    plain_n[plain["a"].to_numpy()] = plain["n"].to_numpy()
    other = count_other_links(aligned, ids).orderBy("pair").toArrow()
    pairs, other_n = other["pair"].to_numpy(), other["n"].to_numpy()
    other_b = pairs & 0xFFFFFFFF
    highest = np.zeros(max(same.max(), other_b.max(initial=0)) + 1, dtype=np.int64)
    known = same != NO_TOKEN
    np.maximum.at(highest, same[known], plain_n[known])
    np.maximum.at(highest, other_b, other_n)
    return {"plain_n": plain_n, "plain_best": known & (plain_n == highest[same]),
            "pairs": pairs, "other_n": other_n, "other_best": other_n == highest[other_b]}


def score_links(spark: SparkSession, aligned: DataFrame, counts: dict[str, np.ndarray], ids: np.dtype) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are their B id's most frequent, and ``count_sum``, the sum of their counts."""
    shared = spark.sparkContext.broadcast(counts)

    def sums(values: np.ndarray, packed: pa.Array, width: int) -> np.ndarray:
        ends = np.cumsum([len(p) // width for p in packed.to_pylist()], dtype=np.int64)
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends], prepend=0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value
        for batch in small_batches(batches):
            plain, other = batch.column("plain_links"), batch.column("other_links")
            a, pair = unpacked(plain, ids), np.searchsorted(of["pairs"], pair_keys(unpacked(other, ids)))
            best, total = (sums(of[f"plain_{name}"][a], plain, ids.itemsize) + sums(of[f"other_{name}"][pair], other, 2 * ids.itemsize)
                           for name in ("best", "n"))
            kept = batch.drop_columns(["plain_links", "other_links"])
            yield kept.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))

    fields = [f for f in aligned.schema.fields if f.name not in ("plain_links", "other_links")]
    added = spark.createDataFrame([], "n_best long, count_sum long").schema.fields
    return aligned.mapInArrow(scored, StructType([*fields, *added]))


def document_alignment(spark: SparkSession, folder: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document, with a digest of its groups and how common its links are in the corpus."""
    a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = materialize(spark, align_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), a_path, b_path).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "plain_links", "other_links"),
        "token_alignment")
    b_bytes = read_bytes_b(sentencepiece.SentencePieceProcessor(model_file=b_path))
    same = same_bytes(read_bytes_a(a_path), b_bytes)
    ids = id_type(len(same), len(b_bytes))
    return score_links(spark, aligned, link_counts(aligned, same, ids), ids)
