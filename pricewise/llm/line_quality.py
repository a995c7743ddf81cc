"""Decide which documents to keep by labelling their lines as content or boilerplate.

A linear-chain conditional random field reads a document's lines in order and
labels each by its form (length, letter case, repeated words, separators,
sentence marks, typical words of menus and footers) and by its neighbours; it
is trained from the small labelled table below.  A document stays if enough of
its characters stand in content lines.

Two plain rules come first: documents with fewer than 20 words, or with over
30% of their words in repeated runs of eight, are dropped.

Defined results: a null text has no words, all counts are 0 and it is dropped;
texts of any length are read whole; repeated rows get equal verdicts; an empty
table gives an empty result; other columns pass through.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.batches import bound_text_batches
from pricewise.llm.crf import LinearChainCrf

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_CONTENT = 0.5
CUES = {"cookie", "cookies", "privacy", "copyright", "login", "log", "sign", "subscribe", "newsletter", "menu", "home", "share",
        "terms", "rights", "reserved", "next", "previous", "sitemap", "advertisement", "comments", "click", "contact"}

# Invented pages, divided by blank lines; lines after "-" are boilerplate, those after "+" content.
LABELLED = """
- Home | News | Sport | Weather | Contact
- Sign in
+ The council agreed on Monday to rebuild the old bridge over the river.
+ Work starts in spring, and the road will stay open to buses and bicycles throughout.
- Share this article
- Copyright 2021 Example Press. All rights reserved.

+ Short notes from a long walk.
+ We left before dawn, with the valley still under fog, and reached the first hut by nine.
+ It was closed.
+ The keeper, who had seen us from the ridge, came down with bread, cheese and a great deal of advice.

- MENU HOME ABOUT SHOP
- BUY NOW!! CHEAP!! BEST!! PRICE!! EVER!! CLICK!! HERE!!
- WIN!! WIN!! WIN!! FREE!! MONEY!! TODAY!! ONLY!!
- BUY NOW!! CHEAP!! BEST!! PRICE!! EVER!! CLICK!! HERE!!

+ Der Zug hielt auf freier Strecke, und niemand wusste warum.
+ Nach einer Stunde kam der Schaffner und verteilte Wasser, was die Stimmung kaum hob.
- Impressum | Datenschutz | Kontakt
- Cookies akzeptieren

+ Les enfants couraient vers la place, où la fanfare jouait déjà depuis une heure.
+ Personne ne remarqua la pluie.
- Accueil | Actualités | Contact | Plan du site

- red red red red red red red red red red red red blue blue blue blue blue blue blue blue
- shoes shoes shoes shoes shoes shoes shoes shoes shoes shoes shoes shoes shoes
- cheap cheap cheap cheap cheap cheap cheap cheap watch watch watch watch watch watch

- one | two | three | four | five | six | seven | eight | nine | ten | eleven
- left | right | above | below | inside | outside | over | under
- shirts, | Trousers | hats. | socks | Shoes | belts | gloves, | scarves | coats | ties. | boots | bags | rings | Watches | pens.
- 12 | 45 | 18 | 77 | 30 | 21 | 90 | 11

+ El mercado abre a las siete, pero los puestos de pescado ya están llenos a las seis.
+ Conviene llegar pronto, llevar monedas y preguntar por el precio antes de elegir.
- Leer más >> | << Anterior | Siguiente >>

+ Results were clear in every group that we tested, and they held after a year.
+ See the appendix for the figures.
+ In the second trial, half of the plants got no water at all for ten days, yet most recovered.
- *** *** *** ***
- # # # # $ $ $ %

- Great### deals*** on%%% every$$$ phone&&& and*** tablet,### this$$$ week%%% only.*** Call&&& now### to*** save$$$ more%%% money.###
- Our*** new%%% store&&& opens### on*** Monday.%%% Come$$$ early,*** bring&&& friends### and%%% get*** a$$$ free### cup%%% of*** tea,&&& a%%% pen### or$$$ a*** small&&& bag.***
- bread, | Milk | butter. | eggs | flour | Sugar | salt. | rice | beans, | pasta | tomatoes | onions | Apples | pears. | plums | figs | nuts | dates | honey | jam.
- Best$$$ of%%% all*** free### gifts&&& for%%% you.***
- Order&&& today*** and### win.$$$

- Subscribe to our newsletter
- Log in | Register
- Next >
+ A letter arrived for him that morning, folded twice and sealed with plain wax.
+ He read it standing.
- Terms | Privacy | Cookies

+ First, heat the oil. Add the onions and stir until they are soft and golden.
+ Then pour in the stock, a little at a time, and let it simmer for half an hour.
+ Serve warm.
"""


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words inside windows that occur again."""
    raw = text.encode()
    words = raw.split()  # bytes are cut at ASCII white space only
    n = len(words)
    chars = len(text) - sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    symbols = sum(raw.count(SYMBOLS[i:i + 1]) for i in range(len(SYMBOLS)))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    repeated_lines = len(lines) - len(set(lines))
    repeated = 0
    if n > WINDOW:
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
        width = 1
        while width < WINDOW and len(numbers) < n:
            # a window is named by its two halves' numbers, so equal names mean equal words
            ids = np.unique(ids[:-width] * n + ids[width:], return_inverse=True)[1]
            width *= 2
        if len(numbers) < n:
            again = np.bincount(ids)[ids] > 1
            steps = np.zeros(n + 1, dtype=np.int64)
            steps[:len(again)] += again
            steps[WINDOW:WINDOW + len(again)] -= again
            repeated = int((np.cumsum(steps)[:n] > 0).sum())
    return n, chars, symbols, repeated_lines, repeated


N_SLOTS, SLOT = 9, 16


def line_features(line: str) -> list[int]:
    """One feature for each aspect of a line's form."""
    words = line.split()
    n, size = len(words), len(line)
    letters, upper = sum(map(str.isalpha, line)), sum(map(str.isupper, line))
    marks = line.count("!") + line.count("?")
    signs = sum(map(line.count, "|<>#*$%&"))
    last = line.rstrip()[-1:]
    values = (
        min(n, 3) if n < 6 else min(4 + n // 20, 7),
        min(int(10 * upper / max(letters, 1)), 9) if n > 1 or letters > 3 else 10,
        min(int(10 * marks / max(n, 1)), 9),
        min(int(10 * signs / max(n, 1)), 9),
        int(10 * len(set(words)) / n) if n > 7 else 11,
        "." == last or 2 * (last in ("!", "?")) or 3 * (last in ":;,") or 4 * last.isalnum(),
        min(int(10 * letters / max(size, 1)), 9),
        min(sum(w.lower().strip(".,") in CUES for w in words), 3) if n < 12 else 4,
        min((line.count(",") + line.count(". ") + 2) // 2, 3),
    )
    return [1 + slot * SLOT + int(v) for slot, v in enumerate(values)]


@cache
def trained_model() -> LinearChainCrf:
    """The model learnt from the labelled pages; label 1 is content."""
    pages = [page.splitlines() for page in LABELLED.strip().split("\n\n")]
    features = np.array([line_features(line[2:]) for page in pages for line in page])
    labels = np.array([int(line[0] == "+") for page in pages for line in page])
    return LinearChainCrf(1 + N_SLOTS * SLOT, 2).fit(features, [len(p) for p in pages], labels, penalty=0.02)


def content_shares(texts: list[str]) -> list[float]:
    """The share of each text's characters that stand in content lines; 0 for a text without any."""
    pages = [[line for line in t.split("\n") if line and not line.isspace()] for t in texts]
    features = [line_features(line) for page in pages for line in page]
    if not features:
        return [0.0] * len(texts)
    labels = trained_model().decode(np.array(features), [len(p) for p in pages]).tolist()
    shares, at = [], 0
    for page in pages:
        sizes = list(map(len, page))
        shares.append(sum(s for s, own in zip(sizes, labels[at:at + len(page)]) if own) / max(sum(sizes), 1))
        at += len(page)
    return shares


QUALITY = pa.struct([(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                    + [("content_share", pa.float64())])


def text_quality(text: Column) -> Column:
    """Struct of the text's counts and its share of content."""
    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double")
    def measured(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), 256):
            part = [t or "" for t in texts.slice(at, 256).to_pylist()]
            rows += [(*text_counts(t), share) for t, share in zip(part, content_shares(part))]
        columns = list(zip(*rows)) or [()] * len(QUALITY)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, QUALITY)], fields=list(QUALITY))

    return measured(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, content share and the verdict of every document."""
    bound_text_batches(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (docs.select("doc_id", text_quality(F.col("text")).alias("quality")).select("doc_id", "quality.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= LEAST_CONTENT)))
