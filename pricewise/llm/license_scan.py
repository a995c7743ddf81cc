"""Find licence notices with ordered signature rules.

The rules (see ``license_rules``) are regular expressions over a text's words:
sentences of the licences, notices in file headers, full and short names, and
declarations in package metadata.  Only texts with something that every rule
needs are looked at closely, and there only the rules whose keyword occurs are
tried.

Each match is a detection, an interval of words.  A detection inside another
one is suppressed, so "licensed under the GNU Lesser General Public License"
isn't also reported as the GPL; of equal intervals, the rule that stands first
wins.  Detections that only overlap both stay.

Besides, four base phrases are reported wherever their words stand together.

Defined results: a null text is an empty one, with no words, null positions,
empty labels and score 0; a text of any length is scanned whole; repeated rows
and ties are scanned alike; an empty table gives an empty result; other columns
stay, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.license_rules import MENTION, signatures

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BASE_PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SWEPT_TOGETHER = 200


def spaced_words(text: Column) -> Column:
    """The text's words with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), BETWEEN_WORDS, " ")


def count_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once; a lambda would otherwise repeat it for each element."""
    return F.transform(F.array(value), body)[0]


def detected_licenses(words: Column) -> Column:
    """Array of (start, end, label, sure): the detections that aren't inside others, by their first word.

    ``words`` are in lower case; ``end`` is the number of the word behind.
    """
    rules = F.array(*[F.struct(F.lit(i).alias("priority"), F.lit(label).alias("label"), F.lit(expression).alias("expression"),
                               F.lit(keyword).alias("keyword"), F.lit(sure).alias("sure"))
                      for i, (label, expression, keyword, sure) in enumerate(signatures())])
    kind = "array<struct<start:int,behind:int,priority:int,end:int,label:string,sure:double>>"

    def matches(rule: Column) -> Column:
        # texts hold no control characters any more, so these can mark the first and last words of matches
        marked = F.split(F.regexp_replace(words, rule["expression"], F.lit("\x01$0\x02")), " ")

        def places(mark: str) -> Column:
            numbered = F.transform(marked, lambda word, i: F.when(F.contains(word, F.lit(mark)), i))
            return F.filter(numbered, lambda i: i.isNotNull())

        return F.zip_with(places("\x01"), places("\x02"), lambda first, last: F.struct(
            (first - 1).alias("start"), (-last).alias("behind"), rule["priority"].alias("priority"), last.alias("end"),
            rule["label"].alias("label"), rule["sure"].alias("sure")))

    tried = F.filter(rules, lambda r: F.contains(words, r["keyword"]) & F.regexp_like(words, r["expression"]))
    # by start, longest first, then by priority: a match is inside another if an earlier one reaches as far
    found = F.array_sort(F.flatten(F.transform(tried, matches)).cast(kind))
    return F.transform(bound(found, lambda m: outermost(m, kind)), lambda m: F.struct(*[m[name].alias(name) for name in ("start", "end", "label", "sure")]))


def outermost(matches: Column, kind: str) -> Column:
    """The ordered matches that reach further than all before them.

    Arrays can't grow in place, so parts of the list are swept on their own,
    each with how far the parts before it reach.
    """
    def reaches(parts: Column) -> Column:
        return F.aggregate(parts, F.array(F.lit(0)), lambda done, part: F.concat(done, F.array(
            F.greatest(F.element_at(done, -1), F.array_max(F.transform(part, lambda m: m["end"]))))))

    def sweep(state: Column, match: Column) -> Column:
        return F.when(match["end"] <= state["reach"], state).otherwise(
            F.struct(match["end"].alias("reach"), F.concat(state["kept"], F.array(match)).alias("kept")))

    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(SWEPT_TOGETHER)),
                        lambda i: F.slice(matches, i, SWEPT_TOGETHER))
    return F.flatten(bound(parts, lambda parts: F.zip_with(
        parts, F.slice(reaches(parts), 1, F.size(parts)), lambda part, reach: F.aggregate(
            part, F.struct(reach.alias("reach"), F.array().cast(kind).alias("kept")), sweep, lambda s: s["kept"]))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``license_scan``: word and phrase counts, phrase positions, detections, labels and a score.

    ``labels`` joins the base labels with the detections' ones; ``score`` is
    the highest confidence among them, 1 for a base phrase.
    """
    words = F.col("words")
    pieces = [F.split(words, f"(?i)(?<= ){phrase}(?= )") for phrase, _ in BASE_PHRASES]
    places = [F.size(p) - 1 for p in pieces]
    first = [F.when(n > 0, count_spaces(p[0]) - 1) for p, n in zip(pieces, places)]
    last = [F.when(n > 0, F.col("n") - phrase.count(" ") - 1 - (count_spaces(F.element_at(p, -1)) - 1))
            for p, n, (phrase, _) in zip(pieces, places, BASE_PHRASES)]
    base = F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for n, (_, label) in zip(places, BASE_PHRASES)]))
    closely = F.struct(sum(places[1:], places[0]).cast("long").alias("n_base"),
                       F.least(*first).cast("long").alias("first_word"), F.greatest(*last).cast("long").alias("last_word"),
                       base.alias("base_labels"), detected_licenses(F.col("lower")).alias("found"))
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "license_scan"])
    # only the count and one search read every text; the rest is done where a licence may be mentioned
    scanned = (docs.select(others.alias("row"), F.col("text"))
               .withColumn("n", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)))
               .withColumn("words", F.when(F.regexp_like("text", F.lit(MENTION)), spaced_words(F.col("text"))))
               # a column of its own: inside the rules' loop it would be worked out for each rule
               .withColumn("lower", F.translate("words", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
               .withColumn("scan", F.when(F.col("words").isNotNull(), closely)))
    none = F.array().cast("array<string>")
    labels = F.array_sort(F.array_distinct(F.concat(F.col("scan.base_labels"), F.col("scan.found.label"))))
    score = F.when(F.col("scan.n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("scan.found.sure"), F.lit(0.0)))
    result = F.struct(
        F.col("n").cast("long").alias("n_words"), F.coalesce("scan.n_base", F.lit(0).cast("long")).alias("n_base"),
        F.col("scan.first_word").alias("first_word"), F.col("scan.last_word").alias("last_word"),
        F.coalesce(F.array_sort("scan.base_labels"), none).alias("base_labels"), F.coalesce(labels, none).alias("labels"),
        score.alias("score"), F.coalesce("scan.found", F.array()).alias("detections"))
    return scanned.select("row.*", result.alias("license_scan"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels, phrase counts and positions of every document."""
    scan = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return scan.select("doc_id", "license_scan.*").drop("detections").withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")})
