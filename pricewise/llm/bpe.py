"""Encode texts with a byte-pair vocabulary, and decode them, in numpy batches.

The vocabulary file is a public tokenizer's JSON: a BPE model over byte
symbols with a word-end suffix, texts put in composed form and lower case, and
no decoder.  The merge rules are read once on the driver and broadcast; their
number is fixed by the file.

Texts are cut at white space, and each distinct piece is encoded once per task.
New pieces are merged together in rounds: the symbols of all their words stand
in one flat array, each adjacent pair is looked up by binary search among the
sorted pair keys, and every word merges its lowest-ranked pair.

Defined results: a null or empty text gives no tokens and decodes to an empty
text; texts of any length are encoded whole; repeated rows give equal tokens;
an empty table gives an empty result; the named columns are kept.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from pricewise.llm.batches import bound_text_batches

WHITE_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PIECES = regex.compile(rf"[^{WHITE_SPACE}]+")
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
SEPARATORS = regex.compile(r"[\x1C-\x1F]")
WORD_END = "</w>"
NO_RANK = np.iinfo(np.int64).max
BATCH_ROWS = 256
CACHED_PIECES = 100_000  # beyond it, pieces that were not met since the last time are forgotten


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """The file's tables as arrays: pair keys in order with rank and merged id, first symbols of bytes, token texts."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = [""] * (max([*ids.values(), *special.values()]) + 1)
    for text, i in [*ids.items(), *special.items()]:
        texts[i] = text
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys)
    letters = byte_letters()
    return {"keys": keys[order], "ranks": order.astype(np.int64),
            "merged": np.array([ids[a + b] for a, b in merges], dtype=np.int64)[order],
            "inner": np.array([ids[c] for c in letters], dtype=np.int64),
            "last": np.array([ids[c + WORD_END] for c in letters], dtype=np.int64),
            "special": special, "texts": texts}


def merge_words(words: list[bytes], vocabulary: dict) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and where each word begins in it (with the end as a last entry)."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    raw = np.frombuffer(b"".join(words), dtype=np.uint8)
    symbols = vocabulary["inner"][raw]
    ends = np.cumsum(sizes)
    symbols[ends - 1] = vocabulary["last"][raw[ends - 1]]
    word = np.repeat(np.arange(len(words)), sizes)
    done_symbols, done_words = [], []
    keys = vocabulary["keys"]
    while len(symbols):
        pair = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        rank = np.where((keys[at] == pair) & (word[:-1] == word[1:]), vocabulary["ranks"][at], NO_RANK)
        rank, at = np.append(rank, NO_RANK), np.append(at, 0)
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.minimum.reduceat(rank, begins)
        lengths = np.diff(begins, append=len(word))
        lowest = np.repeat(lowest, lengths)
        ready = lowest == NO_RANK
        done_symbols.append(symbols[ready])
        done_words.append(word[ready])
        hit = (rank == lowest) & ~ready
        # in a run like "aaaa" the same pair overlaps itself: take every second one from the run's start
        places = np.flatnonzero(hit)
        if len(places):
            run = np.cumsum(np.diff(places, prepend=-2) != 1)
            first = places[np.searchsorted(run, run)]
            places = places[(places - first) % 2 == 0]
        symbols[places] = vocabulary["merged"][at[places]]
        stay = ~ready
        stay[places + 1] = False
        symbols, word = symbols[stay], word[stay]
    word = np.concatenate(done_words) if done_words else word
    order = np.argsort(word, kind="stable")
    ids = np.concatenate(done_symbols)[order] if done_symbols else symbols
    return ids, np.searchsorted(word[order], np.arange(len(words) + 1))


def piece_words(piece: str) -> list[bytes]:
    """The words of a piece without white space, in composed form and lower case, as UTF-8."""
    if not piece.isascii():
        # a sigma at the end of a word is not treated apart, as str.lower() would
        piece = unicodedata.normalize("NFC", piece).replace("\u03A3", "\u03C3")
    piece = piece.lower()
    return [piece.encode()] if piece.isalpha() else [w.encode() for w in WORDS.findall(piece)]


class Encoder:
    """Encodes batches of texts, keeping the tokens of pieces it has seen."""

    def __init__(self, vocabulary: dict):
        self.vocabulary = vocabulary
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary["special"])) + ")")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Add the packed tokens of new pieces to ``known``."""
        parts: list[tuple[str, list]] = []
        words: dict[bytes, int] = {}
        for piece in pieces:
            of = []
            for text in self.special.split(piece) if "<|" in piece else [piece]:
                if text in self.vocabulary["special"]:
                    of.append(-self.vocabulary["special"][text])
                elif text:
                    of.extend(words.setdefault(w, len(words)) for w in piece_words(text))
            parts.append((piece, of))
        if words:
            ids, starts = merge_words(list(words), self.vocabulary)
            packed, starts = ids.astype("<u4").tobytes(), (4 * starts).tolist()
        for piece, of in parts:
            self.known[piece] = b"".join((-w).to_bytes(4, "little") if w < 0 else packed[starts[w]:starts[w + 1]] for w in of)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        # str.split() also cuts at four control characters that are no white space here
        pieces = [PIECES.findall(t) if SEPARATORS.search(t) else t.split() for t in (t or "" for t in texts)]
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        new = set().union(*pieces).difference(self.known)
        seen = new.intersection(self.older)  # pieces still in use move over, the rest goes next time
        self.known.update((p, self.older[p]) for p in seen)
        self.learn(new - seen)
        known = self.known
        return [b"".join([known[p] for p in of]) for of in pieces]


def encode_texts(spark: SparkSession, docs: DataFrame, path: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` with its texts' ``tokens``, packed as little-endian unsigned 32-bit integers."""
    bound_text_batches(spark)
    shared = spark.sparkContext.broadcast(read_vocabulary(path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in small_batches(batches):
            tokens = pa.array(encoder.encode(part.column("_text").to_pylist()), pa.binary())
            yield part.drop_columns("_text").append_column("tokens", tokens)

    kept = docs.select(*keep, F.col("text").alias("_text"))
    return kept.mapInArrow(encoded, StructType([*kept.schema.fields[:-1], StructField("tokens", BinaryType())]))


def decode_tokens(spark: SparkSession, encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its tokens: their own texts with spaces between, as there is no decoder."""
    shared = spark.sparkContext.broadcast(read_vocabulary(path)["texts"])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value.__getitem__
        for part in small_batches(batches):
            texts = [" ".join(map(of, np.frombuffer(t.as_py() or b"", "<u4").tolist())) for t in part.column("tokens")]
            yield part.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decoded, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: what comes of them is larger, and is handed on before the next ones are read."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def vocabulary_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, the packed ``tokens`` and their number for each document."""
    return (encode_texts(spark, docs, path or vocabulary_path())
            .withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long")))


def token_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = encode_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), path)
    return decode_tokens(spark, encoded, path or vocabulary_path()).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
