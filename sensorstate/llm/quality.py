"""Text quality by a learned decision list over simple counts.

Features are DataFrame expressions over whole texts.  Sequential covering learns the list from
labels: a rule grows by the threshold that gains most information on two thirds of the labelled
rows, is pruned on the rest, and the rows it covers are set aside before the next one.  Each
step is one aggregate that returns a count for each feature, bin and label.  The rules become
one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstate.llm.shared import saved_table

SYMBOLS = "#*$%&|<>"
RATIOS = ("mean_word", "symbols_per_word", "repeated_lines", "repeated_words", "capitals_per_word", "n_words")


def counted(texts: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and, for each whole text, the counts and ratios that rules may use.

    * ``n_words``, ``word_chars``: words (runs of anything but ASCII white space) and their characters
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in three-word windows that occur twice or more

    A null text counts as an empty one.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    spaced = texts.select(*keep, raw.alias("raw"), F.translate(raw, "\t\n\x0b\x0c\r", "     ").alias("spaced"))
    words = F.filter(F.split("spaced", " +"), lambda w: w != "")
    lines = F.filter(F.split("raw", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    basic = spaced.select(
        *keep, F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"), lines.alias("lines"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        (F.length("raw") - F.length(F.translate("raw", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length("raw") - F.length(F.translate("raw", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("n_capitals"))
    # The windows sorted by hash put equal ones side by side.  A neighbour that isn't there compares
    # as null, which a filter takes for false.
    windows = F.slice(F.transform("hashes", lambda h, i: F.struct(
        F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("h"), i.alias("i"))), 1, F.greatest(F.size("hashes") - 2, F.lit(0)))
    ordered = basic.withColumn("windows", F.sort_array(windows))
    same = F.filter("windows", lambda w, i: (w["h"] == F.get("windows", i - 1)["h"]) | (w["h"] == F.get("windows", i + 1)["h"]))
    placed = ordered.withColumn("places", F.sort_array(F.transform(same, lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    counts = placed.select(
        *keep, F.size("hashes").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"), F.size("lines").alias("n_lines"), "n_capitals")
    some = F.greatest("n_words", F.lit(1))
    return counts.withColumns({
        "mean_word": F.col("word_chars") / some, "symbols_per_word": F.col("n_symbols") / some,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / some, "capitals_per_word": F.col("n_capitals") / some})


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold``."""

    feature: str
    threshold: float
    above: bool

    def column(self) -> Column:
        return F.col(self.feature) >= self.threshold if self.above else F.col(self.feature) < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """Whether a row meets all conditions of a rule."""
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


def matched(rules: list[Rule]) -> Column:
    """The text of the first rule that a row meets, or null."""
    out = None
    for rule in rules:
        name = F.lit(" and ".join(map(str, rule)))
        out = F.when(holds(rule), name) if out is None else out.when(holds(rule), name)
    return out if out is not None else F.lit(None).cast("string")


def _gain(bad: int, good: int, bad0: int, good0: int) -> float:
    """Information gained on the bad rows by narrowing from the second pair of counts to the first."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad0 / (bad0 + good0))) if bad else 0.0


def _best(rows: DataFrame, edges: dict[str, list[float]]) -> tuple[float, Condition | None, tuple[int, int]]:
    """The condition that gains most on ``rows``, from one count for each feature, bin and label."""
    bins = F.array(*(F.struct(F.lit(f).alias("f"), sum((F.when(F.col(f) >= e, 1).otherwise(0) for e in es), F.lit(0)).alias("b"))
                     for f, es in edges.items()))
    counts = rows.select("bad", F.explode(bins).alias("x")).groupBy("x.f", "x.b").agg(
        F.sum(F.when(F.col("bad"), 1).otherwise(0)).alias("bad"), F.count("*").alias("n")).collect()
    best: tuple[float, Condition | None, tuple[int, int]] = (0.0, None, (0, 0))
    for f, es in edges.items():
        own = {r.b: (r.bad, r.n - r.bad) for r in counts if r.f == f}
        whole = [sum(x[i] for x in own.values()) for i in (0, 1)]
        for k, e in enumerate(es, 1):
            over = [sum(x[i] for b, x in own.items() if b >= k) for i in (0, 1)]
            for above, (bad, good) in ((True, over), (False, [w - o for w, o in zip(whole, over, strict=True)])):
                if bad and (gain := _gain(bad, good, *whole)) > best[0]:
                    best = gain, Condition(f, e, above), (bad, good)
    return best


def learn(labelled: DataFrame, features: tuple[str, ...] = RATIOS, thresholds: int = 24, most_rules: int = 6,
          most_conditions: int = 3, least_precision: float = 0.9, least_rows: int = 5) -> list[Rule]:
    """Rules for bad texts from ``labelled``, which holds the features and a boolean ``bad``.

    A rule is kept if ``least_precision`` of the held-back rows that it covers are bad.  No
    labels, or labels of one kind, give no rules.
    """
    rows = saved_table(labelled.where("bad IS NOT NULL").select("bad", *features, (F.pmod(F.xxhash64(*features), F.lit(3)) == 0).alias("check")))
    shares = [(i + 1) / (thresholds + 1) for i in range(thresholds)] + [0.98, 0.99, 0.995]
    cuts = rows.agg(*(F.percentile_approx(f, shares, 10_000).alias(f) for f in features)).first()
    edges = {f: sorted(set(cuts[f])) for f in features if cuts[f]}
    rules: list[Rule] = []
    while edges and len(rules) < most_rules:
        left = rows.where(~F.coalesce(matched(rules).isNotNull(), F.lit(False)))
        rule: Rule = ()
        while len(rule) < most_conditions:
            gain, condition, (_, good) = _best(left.where(~F.col("check")).where(holds(rule)), edges)
            if condition is None or gain < 1:
                break
            rule += (condition,)
            if not good:
                break
        if not rule:
            break
        # Pruning: the shortest beginning of the rule that is as precise as any on the held-back rows.
        parts = [rule[:i] for i in range(1, len(rule) + 1)]
        held = left.where("check").agg(*(F.count_if(holds(p) & F.col("bad")).alias(f"bad{i}") for i, p in enumerate(parts)),
                                       *(F.count_if(holds(p)).alias(f"all{i}") for i, p in enumerate(parts))).first()
        precise = [held[f"bad{i}"] / held[f"all{i}"] if held[f"all{i}"] else 0.0 for i in range(len(parts))]
        best = max(range(len(parts)), key=lambda i: (round(precise[i], 2), -i))
        if precise[best] < least_precision or held[f"all{best}"] < least_rows:
            break
        rules.append(parts[best])
    return rules
