"""Corpus operators against brute-force versions, on small invented rows with nulls, empty texts, ties and repeats."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewise.llm import (bpe, html_text, license_rules, license_scan, line_quality, mixing, simhash, toxicity, url_rules,
                           vector_search)
from pricewise.llm.components import connected_components

SYLLABLES = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, None if i % 3 else "en", sources[i % len(sources)], None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def written(frame, folder, name):
    frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices([a + b for a in SYLLABLES for b in SYLLABLES], k=n))


def by_id(frame):
    return {r["doc_id"]: r.asDict(recursive=True) for r in frame.collect()}


def filled_by_rounds(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight, cap, and share the excess again until no target is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        open_weight = sum(weight[s] for s in order if s not in full) or 1
        shares = {s: left * weight[s] / open_weight for s in order if s not in full}
        over = {s: most * sizes[s] for s in shares if shares[s] > most * sizes[s] + 1e-9}
        if not over:
            return full | shares
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 900, "c": 50, None: 40}, {"a": 0, "b": 5}, {"x": 7}, {None: 3, "é": 1, "z": 200}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table, (5, 2, 1), 3).collect()}
    assert got == pytest.approx(filled_by_rounds(sizes))


def test_mix_takes_near_the_target_and_repeats_itself(spark, scratch_dir):
    texts = [prose(i, 20 + i % 9) for i in range(3000)] + [None, "", " \t "]
    folder = written(documents(spark, texts, ("a", "b", "c", None)), scratch_dir, "documents")
    rows = by_id(mixing.mixed_documents(spark, folder))
    taken, variance = defaultdict(int), defaultdict(int)
    for i, r in rows.items():
        assert r["taken"] <= 3 * r["size"]
        taken[i % 4] += r["taken"]
        variance[i % 4] += r["size"] ** 2 / 4  # of one even draw for each document, the most there can be
    assert len(rows) == len(texts) and all(abs(taken[s] - rows[s]["target"]) < 3 * variance[s] ** 0.5 for s in range(4))
    assert rows == by_id(mixing.mixed_documents(spark, folder))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mixing.mix_sources(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows.values())


def test_license_phrases_match_a_word_scan(spark, scratch_dir):
    parts = ["MIT", "License", "license", "GNU General Public License,", "apache-license", "cc", "BY", "été", "x", "\n", "Lesser", "9"]
    texts = [" ".join(random.Random(i).choices(parts, k=30)) for i in range(60)] + [None, "", "under the GNU Lesser General Public License"]
    found = by_id(license_scan.document_licenses(spark, written(documents(spark, texts), scratch_dir, "documents")))
    phrases = dict(license_scan.BASE_PHRASES)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                  if words[at:at + phrase.count(" ") + 1] == phrase.split()]
        row = found[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((p for p, _ in places), default=None)
        assert row["last_word"] == max((p for p, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
    assert found[len(texts) - 1]["labels"] == "lgpl"  # the GPL's name inside the claimed interval is suppressed


def test_license_signatures(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
    bsd = ("Copyright (c) 2020, Somebody. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without "
           "modification, are permitted provided that the following conditions are met:")
    texts = {
        "GPLv3": "gpl", "license: BSD-3-Clause": "bsd-3-clause", "Licensed under the MPL 2.0.": "mpl", mit: "mit", bsd: "bsd",
        bsd + " 1. Redistributions must keep this. 3. Neither the name of the owner": "bsd-3-clause",
        "SPDX-License-Identifier: MIT-0": "mit-0", '"license": "MIT",': "mit", "License :: OSI Approved :: MIT License": "mit",
        "released under MIT": "mit", "GNU Lesser General Public License v2.1 or later": "lgpl", "CC0": "cc0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "MIT or BSD-2-Clause": "bsd-2-clause",
        "Apache License, Version 2.0, and the ISC license": "apache,isc", "The software is available under Linux; Vim is an editor": "",
        "She asked for permission to use the public pool, and a warranty": "", "a simple example": ""}
    found = license_scan.scan_licenses(documents(spark, list(texts)).withColumnsRenamed({"score": "words", "source": "n"})).collect()
    assert {r["text"]: ",".join(r["license_scan"]["labels"]) for r in found} == texts
    assert {r["words"] for r in found} == {"clash"}
    apache, isc = next(r["license_scan"]["detections"] for r in found if r["text"].startswith("Apache"))
    assert (apache["start"], apache["end"], isc["start"], isc["end"]) == (0, 5, 7, 9)


def test_each_license_signature_passes_the_search_for_mentions():
    for label, expression, keyword, _ in license_rules.signatures():
        declared = license_rules.DECLARED in expression and license_rules.DECLARED + "?" not in expression
        named = re.search("licen", expression.replace(license_rules.DECLARED, "").replace(license_rules.VERSION, ""))
        assert declared or named or re.search(license_rules.MENTION, f" {keyword} "), (label, expression)


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    texts = [prose(i % 40, 60 + i % 40) + (f" tail{i}" if i % 4 else "") for i in range(240)] + [None, "", "one", "one", "ONE  two"]
    docs = documents(spark, texts)
    prints = [simhash.simhash(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(spark, docs).collect()}
    assert got == dict(enumerate(component))
    kept = simhash.keep_one_of_each_group(spark, docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component)) and kept.columns == docs.columns


def test_rows_without_id_link_their_neighbours(spark, monkeypatch):
    prints = {"a": 0, "b": 0b11, "c": 0b1111, "x": -1, "y": -4}
    monkeypatch.setattr(simhash, "fingerprint", lambda text: F.element_at(F.create_map(*[F.lit(v) for p in prints.items() for v in p]), text)
                        .cast("long"))
    docs = spark.createDataFrame([(4, "a"), (None, "b"), (7, "c"), (None, "x"), (None, "y")], "doc_id long, text string")
    got = {r["fp"]: r["component_id"] for r in simhash.near_duplicate_groups(spark, docs).collect()}
    assert got == {0: 4, 0b11: 4, 0b1111: 4, -1: None, -4: None}
    kept = [r["text"] for r in simhash.keep_one_of_each_group(spark, docs).collect()]
    assert len(kept) == 2 and "a" in kept and set(kept) & {"x", "y"}


@pytest.mark.parametrize("crowded_at", [0, 1000])
def test_both_ways_of_linking_fingerprints_are_whole(spark, crowded_at):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(5)}
    for v in list(values):
        values |= {v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(40)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame(list(zip(signed, range(len(values)))), "fp long, id long")
    linked = connected_components(spark, simhash.fingerprint_links(spark, nodes, crowded_at=crowded_at))
    got = {r["node"]: r["component"] for r in linked.collect()}
    want = list(range(len(values)))
    for _ in range(8):
        want = [min(want[j] for j in range(len(values)) if (values[i] ^ values[j]).bit_count() <= 2) for i in range(len(values))]
    assert [got.get(i, i) for i in range(len(values))] == want


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 201), (201, 200)], "u long, v long")
    got = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert got == {i: 0 for i in range(61)} | {200: 200, 201: 200}


def test_search_equals_all_products(spark, scratch_dir):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=12).round(2)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(9)]  # ties
    odd = [(2000, None), (2001, [None] * 12), (2050, [float("nan")] * 12), (None, rows[0][1])]
    written(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), scratch_dir, "embeddings")
    got = defaultdict(list)
    for r in vector_search.nearest_embeddings(spark, scratch_dir).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 256) for i, v in rows}
    want = {q: sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]
            for q in whole if q % 50 == 0}
    assert dict(got) == want


def test_page_text_keeps_the_article_only(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav>"
            "<div class='cookie-notice'>Accept</div>{slogan}<article><h1>A &amp; B</h1><p>One<br>two <b>three\n <p>Four &lt;5&gt;"
            "<div class=ad>Buy</div><form><p>Mail</form></article><aside>Side</aside><section id=comments><p>First!</section>"
            "<footer>&copy;</footer></body></html>")
    slogan = "<div><p>Same everywhere</p></div><div class=lead>Lead {i}</div>"
    rows = [(i, f"http://site.example/{i}", page.format(slogan=slogan.format(i=i))) for i in range(12)]
    rows += [(50, None, None), (51, "x", ""), (52, "http://b.example/", "<article><p>Cut &am</p><p>off</"), (53, "y", "a < b <i>c</i>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_pages(spark, pages).collect()}
    assert got[3] == "Lead 3\n\nA & B\n\nOne two three\n\nFour <5>"  # the style tree found the repeated slogan
    assert (got[50], got[51], got[52], got[53]) == ("", "", "Cut &am\n\noff", "a < b c")


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><article><p>Story</article></div>", "Story"),
    ("<div class=sidebar><ul class=menu><li>Home</ul><article><p>Story</article></div>", "Story"),
    ("<header>Site</header><article><header>Title</header><p>Story</article>", "Title\n\nStory"),
    ("<p>One <span class=ad>buy <b class=x><span>now</span></b> this</span>two</p>", "One two"),
    ("<p title='a hidden gem' data-role=menu aria-hidden=false>Shown</p><p hidden>Not shown</p>", "Shown"),
    ("<main><p>Story</p><ol class=comments><li><article>A reader's comment, longer than the story</article></ol></main>", "Story"),
])
def test_page_text_of_odd_markup(page, text):
    assert "\n\n".join(found for _, _, found in html_text.page_blocks(page)) == text


def test_style_tree_equals_plain_counting(spark):
    words = "red green blue one two three".split()
    chosen = random.Random(5)
    pages = [(f"h{i % 2}", i, f"<div class=top><p>Always the same {chosen.choice(words)}</p></div>" + "<h2></h2>" * chosen.randrange(2)
              + "<p>" + " ".join(chosen.choices(words, k=5)) + "</p>") for i in range(30)]
    pages += pages[:1] * 40  # copies of a page count as one
    got = {(r["host"], r["node"]): r for r in html_text.node_importance(
        html_text.style_nodes(spark.createDataFrame(pages, "host string, page long, html string"))).collect()}
    seen = defaultdict(dict)
    for host, number, page in pages:
        below = re.sub("<p.*?</p>", "p ", re.sub("<div.*?</div>", "div.top ", page)).replace("<h2></h2>", "h2 ").split()
        first, second = re.findall("<p>(.*?)</p>", page)
        for path, text, layout in (("p/div.top/", first, "p"), ("p/", second, " ".join(below))):
            seen[host, html_text.node_number(path)][number] = (set(zip(text.split(), text.split()[1:])), layout)
    assert got.keys() == seen.keys()
    for key, found in seen.items():
        pairs = Counter(pair for some, _ in found.values() for pair in some)
        layouts = Counter(layout for _, layout in found.values())
        lost = [sum(n * math.log(n) for n in c.values()) / sum(c.values()) / math.log(len(found) + html_text.PRIOR_PAGES)
                for c in (pairs, layouts)]
        assert got[key]["pages"] == len(found)
        assert got[key]["importance"] == pytest.approx(1 - 0.9 * lost[0] - 0.1 * lost[1])


def test_tokens_equal_the_tokenizer(spark, scratch_dir):
    draw = random.Random(11)
    letters = [chr(c) for c in [*range(0x20, 0x250), 0x3A3, 0x300, 0x301, 0x2028, 0x3000, 0x1F600, 0x1C, 0x85]] + ["<|endoftext|>", "'ll", " "]
    texts = [None, "", "  ", "aaaaaaa", "ΣΑΣ Don't", "x" * 20_000, *("".join(draw.choices(letters, k=60)) for _ in range(300))]
    got = by_id(bpe.token_round_trip(spark, written(documents(spark, texts), scratch_dir, "documents")))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
             ("block", "example.com", ""), ("allow", "example.com", "/en/a/b"), ("block", "example.com", "/en/a/b")]
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "myexample.com", "community", "x.net", "net", "", "a.b.org:80"]
    paths = ["", "/", "/en", "/en/", "/en/a/b/c?q=/en/", "/es/1#x", "/EN/"]
    urls = [None, "no-scheme/en/", *(f"http://{h}{p}" for h in hosts for p in paths)] * 2
    pages = spark.createDataFrame([(i // 2, u) for i, u in enumerate(sorted(urls, key=str))], "page_id long, url string")
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = url_rules.judge_urls(spark, pages, table).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path = re.match(r"([^/?#]*)([^?#]*)", r["url"].split("://", 1)[1]).groups() if r["url"] and "://" in r["url"] else ("", "")
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict), r["url"]
    assert url_rules.judge_urls(spark, pages, table.limit(0)).where("rule IS NOT NULL").count() == 0


def test_url_with_very_many_labels(spark):
    host = "a." * 60_000 + "example.com"
    pages = spark.createDataFrame([(1, f"http://{host}/en/1"), (2, f"http://{host}.org/")], "page_id long, url string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "verdict string, host string, path string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(spark, pages, rules).collect()}
    assert (got[1]["rule"], got[1]["host"], got[2]["rule"]) == ("example.com/en/", host, None)


def test_toxicity_on_held_out_examples(spark, scratch_dir):
    # "blurgh" and forms of "snark" stand in for insults
    texts = [prose(i) + (f" blurgh snark{SYLLABLES[i % 7]}" if i % 4 == 0 else "") for i in range(600)] + [None, ""]
    written(documents(spark, texts), scratch_dir, "documents")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(600)] + [(5, None, None), (None, 1, 1), (8, 1, 1)]
    written(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), scratch_dir, "labels")
    scored = by_id(toxicity.document_toxicity(spark, scratch_dir))
    assert len(scored) == len(texts) and 60 < sum(r["held_out"] for r in scored.values()) < 180
    assert all(r["predicted"] == int(i < 600 and i % 4 == 0) for i, r in scored.items())
    assert all(0 <= r["score"] <= 1 for r in scored.values()) and scored[0]["evidence"]


def test_toxicity_compares_all_words(spark, scratch_dir):
    # one example is labelled toxic though none of its words is telling; document 8 has its words in another order
    texts = [prose(i) for i in range(300)]
    texts[8] = " ".join(reversed(texts[1].split()))
    written(documents(spark, texts), scratch_dir, "documents")
    written(spark.createDataFrame([(i, 1, int(i == 1)) for i in range(300) if i != 8], "doc_id long, quality int, toxic int"),
            scratch_dir, "labels")
    scored = by_id(toxicity.document_toxicity(spark, scratch_dir))
    assert scored[8]["predicted"] == 1 and scored[8]["evidence"][0]["doc_id"] == 1
    assert sum(r["predicted"] for r in scored.values()) == 2


def test_only_verified_copies_leave_the_examples(spark):
    triples = [prose(i, 3) for i in range(20_000)]
    shared = min(triples, key=lambda t: toxicity.example_terms(t)[0])
    texts = [f"{shared} {prose(i, 30)}" for i in range(40)]
    texts += [texts[0], texts[0], texts[0]]
    assert len({toxicity.example_terms(t)[0] for t in texts}) < 5
    labels = [(i, int(i == 41)) for i in range(len(texts))]
    index = toxicity.learn_examples(spark, documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    used = {r[0] for r in spark.range(len(texts)).where(~toxicity.held_out(F.col("id"))).collect()}
    assert {0, 41, 42} <= used and set(index.ids) == used - {40, 42}  # 41 has another label


def test_block_max_search_equals_all_cosines(monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON_TERMS", 20)
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    draw = random.Random(2)
    words = [a + b for a in SYLLABLES for b in SYLLABLES[:5]]
    index = toxicity.ExampleIndex(toxicity.word_keys(words), np.array([1 + draw.random() for _ in words]), 0.1)
    # each example draws from a few neighbouring words, so that most blocks are out of reach of a query
    vectors = [index.vector(" ".join(draw.choices(words[i % 50 * 4:][:30], k=6) + draw.choices(words[:5], k=2))) for i in range(1501)]
    terms, weights = zip(*vectors)
    index.add(np.arange(1501)[::-1], np.arange(1501) % 2, np.array(list(map(len, terms))), np.concatenate(terms), np.concatenate(weights))
    as_dicts = [dict(zip(t.tolist(), w.tolist())) for t, w in vectors]
    skipped = 0
    for query, near in zip(as_dicts[:60], index.nearest(vectors[:60], 10)):
        every = {1500 - i: sum(w * v.get(t, 0) for t, w in query.items()) / toxicity.SCALE ** 2 for i, v in enumerate(as_dicts)}
        assert [(s, index.ids[i]) for s, i in near] == [(every[i], i) for i in sorted(every, key=lambda i: (-every[i], i))[:10]]
    for query, found in zip(as_dicts[:60], index.products(vectors[:60], 10)):
        skipped += sum(found[i] < sum(w * as_dicts[1500 - index.ids[i]].get(t, 0) for t, w in query.items()) for i in range(1501))
    assert skipped > 1000


def test_quality_counts_equal_plain_counting(spark, scratch_dir):
    # junk lines are made up for the test
    junk = "\n".join(["BUY!! NOW!! CHEAP!! " + " ".join(f"W{i}!!" for i in range(n, n + 20)) for n in range(9)])
    clean = ". ".join(prose(i, 12).capitalize() for i in range(8)) + "."
    repeated = " ".join(["the same eight words again and once more"] * 6)
    texts = [None, "", "a b", clean, junk, repeated, clean + "\n \n" + clean, "x " * 40, "#* $ % é|"]
    got = by_id(line_quality.document_quality(spark, written(documents(spark, texts), scratch_dir, "documents")))
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[a:a + 8]) for a in range(len(words) - 7)]
        many = Counter(windows)
        covered = {b for a, w in enumerate(windows) if many[w] > 1 for b in range(a, a + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (got[i]["n_symbols"], got[i]["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    assert [got[i]["kept"] for i in range(6)] == [False, False, False, True, False, False]


def test_long_lines_are_judged_by_every_character():
    line = "Abcdef " * 80  # every seventh character is a capital
    assert line_quality.line_features(line)[1:] == line_quality.line_features(line[:399])[1:]
