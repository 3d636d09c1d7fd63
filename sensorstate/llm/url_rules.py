"""URL filtering by fixed host rules and by association rules mined from labelled URLs.

Spark's FP-growth finds token combinations that occur often among unwanted URLs; those that
are rare enough among the others become rules.  A rule is indexed under its rarest token, so
a URL is compared only with rules that share that token with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstate.llm.shared import joined_by_size, saved_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host(url: str) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: str) -> Column:
    """The distinct runs of letters and digits of a URL, lower-cased; numbers alone say nothing and are left out."""
    found = F.split(F.lower(F.coalesce(F.col(url), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(found, lambda t: (t != "") & ~t.rlike(r"^\p{N}+$")))


def ruled(host_column: str, path_column: str, rules: list[HostRule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = None
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = (((F.col(host_column) == r.host) | F.col(host_column).endswith("." + r.host)) & F.col(path_column).startswith(r.path))
        value = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _token_groups(urls: DataFrame, least_rows: int) -> DataFrame:
    """``(name, group)``: tokens in ``least_rows`` unwanted URLs or more; those that always occur together are one group."""
    each = urls.select("bad", F.xxhash64("items").alias("url"), F.explode("items").alias("token"))
    found = each.groupBy("token").agg(F.sum("bad").alias("rows"), F.count("*").alias("urls"), F.bit_xor("url").alias("which"))
    return (found.where(F.col("rows") >= least_rows).groupBy("rows", "urls", "which")
            .agg(F.min("token").alias("name"), F.sort_array(F.collect_set("token")).alias("group")).select("name", "group"))


def mine(labelled: DataFrame, url: str, unwanted: str, least_rows: int = 25, least_confidence: float = 0.6, span: int = 8) -> DataFrame:
    """``(rule_tokens, confidence, rarest)``: token sets that make a page unwanted.

    ``labelled`` holds URLs and a boolean.  A rule rests on ``least_rows`` unwanted pages, however
    many URLs there are; its confidence is the share of unwanted ones among all URLs with its tokens.

    Tokens that always occur together count as one.  A rule combines such groups only if they stand
    within ``span`` frequent ones in a row, so a URL's rules grow with its length and not exponentially.
    """
    # Equal URLs are counted before anything else happens to them.
    urls = saved_table(labelled.select(tokens(url).alias("items"), F.coalesce(unwanted, F.lit(False)).cast("long").alias("bad"))
                       .groupBy("items").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")))
    bad = urls.where("bad > 0")
    groups = saved_table(_token_groups(urls, least_rows))
    named = joined_by_size(bad.select("items", "bad", F.posexplode("items").alias("at", "name")), groups.select("name"), "name")
    lists = named.groupBy("items", "bad").agg(F.sort_array(F.collect_list(F.struct("at", "name")))["name"].alias("names"))
    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size("names") - span + 1, F.lit(1))), lambda i: F.slice("names", i, span))
    # A URL seen least_rows times makes all its sets frequent already; more repeats would change nothing.
    baskets = saved_table(lists.select(F.explode(parts).alias("items"), F.least("bad", F.lit(least_rows)).cast("int").alias("times"))
                          .select("items", F.explode(F.sequence(F.lit(1), F.col("times")))).select("items"))
    # Half a row less, so that rounding never asks for one more.
    support = min(1.0, (least_rows - 0.5) / max(baskets.count(), 1))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.select(F.sort_array("items").alias("names"))
    whole = (sets.select("names", F.explode("names").alias("name")).join(groups, "name").groupBy("names")
             .agg(F.sort_array(F.flatten(F.collect_list("group"))).alias("rule_tokens")).select("rule_tokens"))

    each = urls.select("items", "n", "bad", F.explode("items").alias("token"))
    single = each.groupBy("token").agg(F.sum("n").alias("n"))
    index = saved_table(whole.withColumn("token", F.explode("rule_tokens")).join(single, "token")
                        .groupBy("rule_tokens").agg(F.min_by("token", F.struct("n", "token")).alias("token")))
    held = (joined_by_size(each, index, "token").where(F.size(F.array_except("rule_tokens", "items")) == 0)
            .groupBy("rule_tokens", F.col("token").alias("rarest")).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    # Overlapping parts of a URL can count a set twice, so its rows are checked here.
    return (held.where(F.col("bad") >= least_rows).withColumn("confidence", F.col("bad") / F.col("n"))
            .where(F.col("confidence") >= least_confidence).select("rule_tokens", "confidence", "rarest"))


def verdicts(urls: DataFrame, rules: list[HostRule], mined: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """``(key, host, path, rule, verdict, mined_rule, confidence)`` for every row.

    A host rule decides first; else a URL with a mined rule's tokens is blocked and any other
    allowed.  Null URLs and those without ``://`` have an empty host and path.
    """
    index = saved_table(mined)
    if index.isEmpty():
        best = urls.withColumns({"mined_rule": F.lit(None).cast("array<string>"), "confidence": F.lit(None).cast("double")})
    else:
        named = urls.select(F.col(url).alias("__url")).distinct().withColumn("tokens", tokens("__url"))
        hits = (joined_by_size(named.withColumn("rarest", F.explode("tokens")), index, "rarest")
                .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
                .groupBy("__url").agg(F.max(F.struct("confidence", "rule_tokens")).alias("hit")))
        best = joined_by_size(urls.withColumn("__url", F.col(url)), saved_table(hits), "__url", "left").withColumns(
            {"mined_rule": F.col("hit.rule_tokens"), "confidence": F.col("hit.confidence")})
    other = F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")
    return (best.select(F.col(key), host(url).alias("host"), path(url).alias("path"), "mined_rule", "confidence")
            .withColumn("found", ruled("host", "path", rules))
            .select(key, "host", "path", "found.rule", F.coalesce("found.verdict", other).alias("verdict"), "mined_rule", "confidence"))
