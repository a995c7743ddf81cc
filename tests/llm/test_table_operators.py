"""Token alignment, table manifests and sharding against brute-force versions, on small invented rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pricewise.llm import manifest, numbering, sharding, token_alignment
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long, slot string, part string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", None) for r in rows], DOCS)


def written(frame, folder):
    frame.write.parquet(f"{folder}/documents.parquet")
    return folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


TEXTS = ["The quick brown fox", "a  b\n\n\tc   ", "naïve café Übergröße 12345", "日本語のテキスト 🙂🙂", "<|endoftext|> </s> <s>", "▁odd▁",
         "x" * 5000, " ", "\n", "\x00\x01 nul", "don't DON'T we'll", None, "", "The quick brown fox", "é ‍﻿ ﬁ"]


def slow_alignment(texts):
    """Groups and links of each text, token by token, with the public libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    byte = {chr(b if b in plain else next(spare)): b for b in range(256)}

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    result = []
    for text in texts:
        a = [(i, bytes(byte[c] for c in a_model.id_to_token(i)))
             for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids] if text else []
        b = [(i, b_bytes(i)) for i in b_model.encode(text)] if text else []
        if b"".join(t for _, t in a) != b"".join(t for _, t in b) or not text:
            a = b = []
        groups, links, at_a, at_b, left, right = [], [], 0, 0, [], []
        b = list(b)
        for i, raw in a:
            left.append(i)
            at_a += len(raw)
            while at_b < at_a:
                j, raw = b.pop(0)
                right.append(j)
                at_b += len(raw)
            if at_a == at_b:
                groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                links.append((left[-1], right[-1]))
                left, right = [], []
        result.append((len(a), ";".join(groups), links, sum(g.split("|")[1].count(",") + 1 for g in groups)))
    return result


def test_alignment_equals_token_by_token_version(spark, scratch_dir):
    rng = random.Random(3)
    texts = TEXTS + ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(32, 127), rng.randrange(160, 0x3100)]))
                             for _ in range(60)) for _ in range(200)]
    folder = written(table(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]), scratch_dir)
    slow = slow_alignment(texts)
    count = Counter(link for _, _, links, _ in slow for link in links)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    rows = {r["doc_id"]: r for r in token_alignment.document_alignment(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, (n_a, groups, links, n_b) in enumerate(slow):
        r = rows[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, len(links), len(links)), texts[i]
        assert r["groups_sha256"] == (sha(groups) if groups else "")
        assert r["n_best"] == sum(count[link] == highest[link[1]] for link in links)
        assert r["count_sum"] == sum(count[link] for link in links)
    assert any(n_a == 0 and t for t, (n_a, *_) in zip(texts, slow))


def test_alignment_of_an_empty_table(spark, scratch_dir):
    assert token_alignment.document_alignment(spark, written(table(spark, []), scratch_dir)).count() == 0


def slow_manifest(rows):
    """The tree of all rows, level by level, and each leaf's siblings."""
    def digest(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def climb(level):
        ways = {i: [] for i in range(len(level))}
        under = [[i] for i in range(len(level))]
        while len(level) > 1:
            for at, leaves in enumerate(under):
                for i in leaves:
                    ways[i] += [(at ^ 1, level[at ^ 1])] if at ^ 1 < len(level) else [None]
            level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
            under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
        return level[0], ways

    def record(r):
        doc_id, text, lang, source, n_chars = r
        return doc_id, source, lang, n_chars, text

    trees = {}
    for lang in sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        of = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, digest(record(r))))
        trees[lang] = of, *climb([digest(record(r)) for r in of])
    root, tops = climb([subroot for _, subroot, _ in trees.values()])
    found = []
    for t, (of, subroot, ways) in enumerate(trees.values()):
        for i, r in enumerate(of):
            siblings = [s[1] for s in ways[i] + tops[t] if s]
            doc_id, source, lang, n_chars, text = record(r)
            changed = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0 and n_chars is not None
            found.append((doc_id, digest(record(r)), subroot, root, sha("".join(siblings)), not changed))
    return found


@pytest.mark.parametrize("n", [0, 1, 2, 700])
def test_manifest_equals_level_by_level_version(spark, scratch_dir, n):
    rng = random.Random(n)
    rows = [(rng.randrange(10**6), rng.choice(TEXTS), rng.choice(["en", "en", "en", "de", "é", "", None]),
             rng.choice(["a", None]), rng.choice([None, 5, 70])) for _ in range(n)]
    rows += [*rows[:3], (None, None, None, None, None), (None, "", None, None, None)] if n > 2 else []
    got = manifest.verified_documents(spark, written(table(spark, rows), scratch_dir)).collect()
    found = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got]
    assert sorted(found, key=repr) == sorted(slow_manifest(rows) if rows else [], key=repr)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_jump_shard_gives_published_values(spark):
    for key, shards, expected in [(1, 1, 0), (42, 57, 43), (0xDEAD10CC, 1, 0), (0xDEAD10CC, 666, 361), (256, 1024, 520), (-1, 3, None)]:
        got = spark.range(1).select(sharding.jump_shard(F.lit(key).cast("long"), shards)).first()[0]
        assert got == (slow_jump(key, shards) if expected is None else expected)


def slow_jump(key, shards):
    key, shard, following = key % 2**64, -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_shards_number_their_rows_and_grow_only_into_the_new_one(spark, scratch_dir):
    rows = [(i, TEXTS[i % len(TEXTS)], None, None, None) for i in range(4000)]
    rows += [(7, "same", None, None, None)] * 2000 + [(None, None, None, None, None)] * 3
    got = sharding.sharded_documents(spark, written(table(spark, rows).repartition(7), scratch_dir)).collect()
    assert len(got) == len(rows)
    places = sorted((r["shard"], r["slot"]) for r in got)
    sizes = Counter(r["shard"] for r in got)
    assert places == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]
    assert len({(r["doc_id"], r["shard"], r["grown_shard"]) for r in got}) == 4001
    moved = [r for r in got if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {8} and 300 < len({r["doc_id"] for r in moved}) < 600
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[None]["size"] == 1 and by_id[2]["size"] == len(TEXTS[2].encode()) + 1
    assert by_id[2]["text_crc32"] == zlib.crc32(TEXTS[2].encode())


def test_rows_are_numbered_beside_columns_of_any_name(spark):
    rows = spark.createDataFrame([(g, i, "x", "y") for g in ("a", None) for i in range(50)], "g string, i int, row string, place string")
    numbered, sizes = numbering.number_rows(spark, rows.repartitionByRange(4, "g", "i"), "g", ["i"], "n", "test")
    assert all(r["n"] == r["i"] and (r["row"], r["place"]) == ("x", "y") for r in numbered.collect())
    assert {r["g"]: r["size"] for r in sizes.collect()} == {"a": 50, None: 50}
