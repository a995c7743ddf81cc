"""Allow or block URLs by host and path rules with a sort-merge range join.

A rule covers its host, all subdomains of it, and every path that starts with
the rule's.  Written with reversed labels (``com.example.``) a host is a prefix
of all its subdomains, so a rule's reach is one interval of the sorted keys,
and the intervals of two rules are either nested or apart.  URLs and interval
ends are sorted together and swept once, with the stack of rules open at each
point.

A URL is looked up once for each suffix of its host that a rule can have, with
the path appended (``com /en/1``, ``com.example /en/1``, ...): there a path rule is an interval
too, the innermost open rule is the longest for that suffix, and the state
kept is one rule, however many rules a host has.

Defined results: a null URL, or one without ``://``, has an empty host and
path and gets the default verdict; of fitting rules the longest text wins, and
at equal length the longer host; repeated rows each get their row; an empty
rule or URL table works.  The named row columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# (verdict, host, path): news and shopping mirrors are crawled in English only
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DEFAULT_VERDICT = "allow"
BREAK, LAST_CHARACTER = "\u0001", "\U0010FFFF"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www``."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_events(rules: DataFrame) -> DataFrame:
    """Interval ends (key, order, stack) of a table (verdict, host, path); the stack's top is the rule in force.

    A rule's start puts it on top; its end brings back the longest rule that
    encloses it, found by an equality join on the host and the rule's own
    shorter prefixes.
    """
    rule = F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                    F.concat("host", "path").alias("rule"), F.col("verdict"))
    keyed = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))  # block beats allow
             .select("host", "path", F.concat(reversed_host(F.col("host")), F.lit(BREAK), F.col("path")).alias("key"), rule.alias("top")))
    prefixes = (keyed.where(F.length("path") > 0)
                .select("host", "key", F.explode(F.sequence(F.lit(0), F.length("path") - 1)).alias("n"), "path")
                .select("host", "key", F.expr("substring(path, 1, n)").alias("path")))
    outer = (prefixes.join(keyed.select("host", "path", F.col("top").alias("outer")), ["host", "path"])
             .groupBy("key").agg(F.max("outer").alias("outer")))
    starts = keyed.select("key", F.lit(1).alias("order"), F.struct(F.col("top")).alias("stack"))
    ends = (keyed.join(outer, "key", "left")
            .select(F.concat(F.col("key"), F.lit(LAST_CHARACTER)).alias("key"), F.lit(0).alias("order"),
                    F.struct(F.col("outer").alias("top")).alias("stack")))
    return starts.unionByName(ends)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, keep: Sequence[str] = ("page_id", "url"),
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """The ``keep`` columns of ``pages`` (which has ``url``) with host, path, rule and verdict.

    Rows are dealt out by a hash of the kept columns, so a host with a third
    of all pages is spread over all tasks; the interval ends, two rows a rule,
    go to every part.
    """
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    row = F.struct(*keep)
    # no rule fits by more labels than the deepest one has
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    depth = F.least(F.size("labels"), F.lit(deepest))
    suffixes = F.transform(F.sequence(F.lit(1), depth), lambda n: F.array_join(F.slice("labels", 1, n), "."))
    lookups = (pages.select(row.alias("row"), host.alias("host"), path.alias("path"))
               .withColumns({"part": F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"),
                             "labels": F.split(reversed_host(F.col("host")), r"\.")})
               .select("row", "host", "path", "part", depth.alias("size"), F.posexplode(suffixes).alias("at", "suffix"))
               .select("part", F.concat(F.col("suffix"), F.lit(BREAK), F.col("path")).alias("key"), F.lit(2).alias("order"),
                       F.lit(None).cast("struct<top:struct<length:int,host_length:int,rule:string,verdict:string>>").alias("stack"),
                       "row", "host", "path", (F.col("at") == F.col("size") - 1).alias("longest")))
    events = rule_events(rules).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    sweep = Window.partitionBy("part").orderBy("key", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (lookups.unionByName(events, allowMissingColumns=True)
             .withColumn("top", F.last("stack", ignorenulls=True).over(sweep)["top"])
             .where(F.col("order") == 2))
    # all lookups of a URL are in one part, so its longest rule needs no further shuffle
    best = F.max("top").over(Window.partitionBy("part", "row"))
    return (swept.withColumn("best", best).where("longest")
            .select("row.*", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    rules = spark.createDataFrame(SITE_RULES, "verdict string, host string, path string")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(spark, pages, rules).select("page_id", "host", "path", "rule", "verdict")
