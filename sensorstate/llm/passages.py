"""Passages that several documents share, found by paragraph MinHash banding and cut out of all but one.

A shared passage seldom starts at a line break, so paragraphs are cut by content: a word
shingle whose hash is the smallest among its neighbours anchors a paragraph of ``PARAGRAPH``
words around it, and so do the first and the last words of a text.  The same passage gives
the same paragraphs wherever it stands.

* Each paragraph has a few bands of MinHash values.  Paragraphs of different documents that
  meet in a band collide; if their shingle sets differ, their exact Jaccard similarity decides.
* Colliding paragraphs form components.  Each component stays in its first document and
  leaves the others.
* From both ends of the removed paragraphs, the words of the text are compared with those of the
  document that keeps them, and go too as far as they are alike.  All else stays.

Null and short texts have no paragraphs.  Repeats within one document are left alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstate.llm.components import components
from sensorstate.llm.shared import joined_by_size, saved_table, texts_in_small_batches, tidy
from sensorstate.llm.words import encoded, shingle_hashes, word_spans

SHINGLE = 5
PARAGRAPH = 20
LEAST_SIMILARITY = 0.8
# A shingle is an anchor if none of so many on either side has a smaller hash.
REACH = 5
# A band holds so many MinHash values.  There are as many bands as it takes to find this share of
# the least similar pairs; equal paragraphs always meet.
ROWS, RECALL = 2, 0.95
# Bytes on either side of matched paragraphs that are compared with the keeper's text.  Wherever
# thirty words in a row are the same there is another match, so this bridges many changed words.
CONTEXT = 1024
# Up to three changed, added or missing words are bridged if as many words as a shingle has follow alike.
EDITS = sorted(((x, y) for x in range(4) for y in range(4) if x or y), key=sum)


def bands_needed(similarity: float, rows: int, recall: float) -> int:
    """The fewest bands of ``rows`` MinHash values in which ``recall`` of all pairs this similar meet."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def least_found(size: int, similarity: float) -> float:
    """The lowest similarity from ``similarity`` on that two sets of ``size`` can have."""
    return min(k / (2 * size - k) for k in range(size + 1) if k >= similarity * (2 * size - k))


BANDS = bands_needed(least_found(PARAGRAPH - SHINGLE + 1, LEAST_SIMILARITY), ROWS, RECALL)
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """Positions whose hash is not above any within REACH.

    Words that recur in a short cycle give an anchor in each cycle.
    """
    padded = np.concatenate([np.full(REACH, ~np.uint64(0)), hashes, np.full(REACH, ~np.uint64(0))])
    near = np.lib.stride_tricks.sliding_window_view(padded, REACH)
    n = len(hashes)
    return np.flatnonzero((hashes <= near[:n].min(1)) & (hashes <= near[REACH + 1:REACH + 1 + n].min(1)))


def _starts(hashes: np.ndarray) -> np.ndarray:
    """First words of the paragraphs of a text with these shingles."""
    last = len(hashes) + SHINGLE - 1 - PARAGRAPH
    if last < 0:
        return np.zeros(0, np.int64)
    inner = _anchors(hashes) - (PARAGRAPH - SHINGLE) // 2
    return np.unique(np.concatenate([[0], inner[(inner >= 0) & (inner <= last)], [last]]))


def _sets(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The shingles of each paragraph, one row for each."""
    return hashes[starts[:, None] + np.arange(PARAGRAPH - SHINGLE + 1)]


def _bands(sets: np.ndarray) -> np.ndarray:
    """Band keys of each paragraph."""
    least = [(sets * m ^ (sets >> np.uint64(29)) * m).min(1) for m in MULTIPLIERS]
    keys = [sum((least[b * ROWS + r] * MULTIPLIERS[r] for r in range(ROWS)), np.uint64(b)) for b in range(BANDS)]
    return np.stack(keys, 1)


def _content(sets: np.ndarray) -> np.ndarray:
    """One hash for each paragraph's shingles in their order."""
    odd = np.random.default_rng(1).integers(0, 2**63, sets.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = (sets * odd).sum(1, dtype=np.uint64)
    return mixed ^ (mixed >> np.uint64(31))


def paragraphs(texts: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, first, last, content, bands)`` of every paragraph; the ends are byte offsets in UTF-8."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, lasts, contents, bands = [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                raw = encoded(value.as_py())
                hashes = shingle_hashes(raw, SHINGLE)
                starts = _starts(hashes)
                if len(starts):
                    begin, end = word_spans(raw)
                    sets = _sets(hashes, starts)
                    rows.append(np.full(len(starts), i))
                    firsts.append(begin[starts])
                    lasts.append(end[starts + PARAGRAPH - 1])
                    contents.append(_content(sets))
                    bands.append(_bands(sets))
            if rows:
                flat = np.concatenate(bands).astype(np.int64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(firsts)),
                     pa.array(np.concatenate(lasts)), pa.array(np.concatenate(contents).astype(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), pa.array(flat))],
                    ["key", "first", "last", "content", "bands"])

    kind = texts.select(key).schema[0].dataType.simpleString()
    return (texts_in_small_batches(texts).where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(tidy(run), f"key {kind}, first long, last long, content long, bands array<long>"))


def _shingle_sets(texts: DataFrame, found: DataFrame, wanted: DataFrame, text: str, key: str) -> DataFrame:
    """``(content, shingles)`` of each wanted content."""
    # One row for each content before the join: a single content can hold half of all paragraphs.
    place = found.groupBy("content").agg(F.min(F.struct("key", "first", "last")).alias("at")).join(wanted, "content").select("content", "at.*")
    places = saved_table(place.groupBy("key").agg(F.collect_list(F.struct("content", "first", "last")).alias("at")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(at["content"], shingle_hashes(encoded(t)[at["first"]:at["last"]], SHINGLE).astype(np.int64))
                    for t, ats in zip(batch["text"], batch["at"], strict=True) for at in ats]
            yield pd.DataFrame(rows, columns=["content", "shingles"])

    own = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return saved_table(joined_by_size(own, places, "key").select("text", "at")
                       .mapInPandas(tidy(run), "content long, shingles array<long>").dropDuplicates(["content"]))


def _without(sets: DataFrame, fewest: int, most: int) -> DataFrame:
    """``(label, rest, kept, left)``: the sets ``(label, shingles)`` without each choice of ``fewest`` to ``most`` shingles.

    ``rest`` is one hash for the shingles ``kept``.  Choices that no similar set can lack are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["shingles"].map(len)):
                hashes = np.stack(rows["shingles"].to_list())
                for left in range(fewest, most + 1):
                    if size - left < LEAST_SIMILARITY * size:
                        break
                    chosen = np.array(list(combinations(range(size), left)), np.int64)
                    rest = np.bitwise_xor.reduce(hashes, 1)[:, None] ^ np.bitwise_xor.reduce(hashes[:, chosen], 2)
                    yield pd.DataFrame({"label": np.repeat(rows["label"].to_numpy(), len(chosen)), "rest": rest.ravel(),
                                        "kept": size - left, "left": left})

    return sets.select("label", "shingles").mapInPandas(tidy(run), "label long, rest long, kept int, left int")


def _similar(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between labels that connect all similar sets of ``sets (label, shingles)``.

    Similar sets are the same but for a few shingles, so they meet where both leave theirs out.  All
    that meet are linked with the one that left out fewest, so links grow with the sets and not with their pairs.
    """
    full = PARAGRAPH - SHINGLE + 1
    # Only a set that repeats shingles, and so has fewer, is similar to one with two or more that it
    # lacks.  Nearly all shingles of that one are then in such smaller sets.
    smaller = sets.where(F.size("shingles") < full).select(F.explode("shingles").alias("shingle")).distinct()
    named = sets.withColumn("set", F.xxhash64("shingles"))
    known = (named.select("label", "set", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")).distinct()
             .join(smaller, "shingle", "left_semi").groupBy("label", "set", "size").agg(F.count("*").alias("known"))
             .where(F.col("known") >= LEAST_SIMILARITY * F.col("size")))
    larger = named.join(known, ["label", "set"], "left_semi")
    rests = _without(sets, 0, 1).union(_without(saved_table(larger), 2, full))
    whole, less = (F.min(F.when(F.col("left") == n, F.col("label"))) for n in (0, 1))
    hubs = saved_table(rests.groupBy("rest").agg(whole.alias("whole"), less.alias("less"), F.min("label").alias("low"), F.max("label").alias("high"))
                       .where("low < high AND coalesce(whole, less) IS NOT NULL")
                       .select("rest", F.coalesce("whole", "less").alias("hub"), F.col("whole").isNull().cast("int").alias("hub_left")))
    alike = F.col("kept") >= LEAST_SIMILARITY * (F.col("kept") + F.col("left") + F.col("hub_left"))
    return (joined_by_size(rests, hubs, "rest").where((F.col("label") != F.col("hub")) & alike)
            .select(F.col("label").alias("a"), F.col("hub").alias("b")).distinct())


def _linked(texts: DataFrame, found: DataFrame, text: str, key: str) -> DataFrame:
    """Components of the contents in ``found (key, first, last, content, band, pivot)`` that are similar enough.

    First all contents of a band are compared with its pivot, which links most of them.  Those that
    this leaves in different components are then compared with each other.
    """
    mixed = found.where("content <> pivot").select("band", "pivot").distinct()
    members = saved_table(found.select("band", "content").distinct().join(mixed, "band"))
    sets = _shingle_sets(texts, found, members.select("content").distinct(), text, key)
    alike = F.size(F.array_intersect("x", "y")) >= LEAST_SIMILARITY * F.size(F.array_union("x", "y"))
    first = (members.where("content <> pivot").select(F.col("content").alias("a"), F.col("pivot").alias("b")).distinct()
             .join(sets.withColumnsRenamed({"content": "a", "shingles": "x"}), "a")
             .join(sets.withColumnsRenamed({"content": "b", "shingles": "y"}), "b").where(alike).select("a", "b"))
    linked = saved_table(components(first))
    labelled = saved_table(members.join(linked, F.col("content") == F.col("node"), "left")
                           .select("band", "content", F.coalesce("component", "content").alias("label")))
    apart = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    named = saved_table(labelled.join(apart, "band").select("content", "label").distinct().join(sets, "content").select(
        "content", "label", F.array_distinct("shingles").alias("shingles")))
    return components(_similar(named).union(linked.select("node", "component")))


def repeated_passages(texts: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, first, last, kept_in)`` of every passage to remove, and the document that keeps it.

    ``first`` and ``last`` are byte offsets in the UTF-8 text.  Passages of a text don't overlap.
    """
    cut = saved_table(paragraphs(texts, text, key))
    banded = cut.select("key", "first", "last", "content", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("content").alias("pivot"), F.min("key").alias("low"), F.max("key").alias("high"))
              .where("low <> high").select("band", "pivot"))
    found = saved_table(banded.join(shared, "band").select("key", "first", "last", "content", "band", "pivot"))
    linked = _linked(texts, found, text, key)
    named = (found.select("key", "first", "last", "content").distinct()
             .join(linked, F.col("content") == F.col("node"), "left")
             .select("key", "first", "last", F.coalesce("component", "content").alias("component")))
    keeper = named.groupBy("component").agg(F.min(F.struct("key", "first", "last")).alias("kept"))
    at = lambda end: F.struct(F.col("kept.key").alias("key"), F.col(f"kept.{end}").alias("at"))
    repeated = named.join(keeper, "component").where("key > kept.key").select(
        "key", "first", "last", at("first").alias("before"), at("last").alias("after"))
    whole = _merged(_extended(texts, saved_table(_merged(repeated)), text, key))
    return whole.select(F.col("key").alias(key), "first", "last", F.col("before.key").alias("kept_in"))


def _merged(spans: DataFrame) -> DataFrame:
    """``spans (key, first, last, before, after)`` with those that overlap, or have only white space between, as one."""
    kind = spans.select(F.struct("first", "last", "before", "after").alias("s")).schema[0].dataType.simpleString()

    def add(done: F.Column, span: F.Column) -> F.Column:
        end = F.element_at(done, -1)
        # A word between them would take three bytes with its white space.
        close = (F.size(done) > 0) & (span["first"] - end["last"] <= 2)
        later = span["last"] > end["last"]
        both = F.struct(end["first"].alias("first"), F.greatest(end["last"], span["last"]).alias("last"), end["before"].alias("before"),
                        F.when(later, span["after"]).otherwise(end["after"]).alias("after"))
        return F.when(close, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))).otherwise(F.concat(done, F.array(span)))

    lists = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "last", "before", "after"))).alias("spans"))
    return lists.select("key", F.explode(F.aggregate("spans", F.expr(f"cast(array() as array<{kind}>)"), add)).alias("s")).select("key", "s.*")


def _alike(own: bytes, kept: bytes, forward: bool) -> int:
    """How many bytes of ``own``, from its start or back from its end, are alike in ``kept``."""
    spans = [m.span() for m in re.finditer(rb"\S+", own)]
    x, y = own.lower().split(), kept.lower().split()
    if not forward:
        spans, x, y = spans[::-1], x[::-1], y[::-1]
    i = j = done = 0
    while True:
        while i < len(x) and j < len(y) and x[i] == y[j]:
            i, j = i + 1, j + 1
            done = i
        step = next(((a, b) for a, b in EDITS if len(x) >= i + a + SHINGLE and x[i + a:i + a + SHINGLE] == y[j + b:j + b + SHINGLE]), None)
        if step is None:
            break
        i, j = i + step[0], j + step[1]
    return 0 if not done else spans[done - 1][1] if forward else len(own) - spans[done - 1][0]


def _context(raw: bytes, at: int, forward: bool) -> bytes:
    """The whole words within CONTEXT bytes after or before a word's end or start."""
    if forward:
        near = raw[at:at + CONTEXT]
        return near if at + CONTEXT >= len(raw) else re.sub(rb"\S+\Z", b"", near)
    near = raw[max(at - CONTEXT, 0):at]
    return near if at <= CONTEXT else re.sub(rb"\A\S+", b"", near)


def _extended(texts: DataFrame, spans: DataFrame, text: str, key: str) -> DataFrame:
    """``spans``, each with the words around it that are alike in the text that keeps it."""
    ends = [("own_before", "key", "first", False), ("own_after", "key", "last", True),
            ("kept_before", "before.key", "before.at", False), ("kept_after", "after.key", "after.at", True)]
    asked = spans.select("*", F.explode(F.array(*(F.struct(
        F.lit(role).alias("role"), F.col(doc).alias("doc"), F.col(at).alias("at"), F.lit(forward).alias("forward"))
        for role, doc, at, forward in ends))).alias("e")).select(*spans.columns, "e.*")
    places = saved_table(asked.select("doc", "at", "forward").distinct().groupBy("doc").agg(F.collect_list(F.struct("at", "forward")).alias("ats")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, a["at"], a["forward"], _context(raw, a["at"], a["forward"]))
                    for doc, t, ats in zip(batch["doc"], batch["text"], batch["ats"], strict=True) for raw in [encoded(t)] for a in ats]
            yield pd.DataFrame(rows, columns=["doc", "at", "forward", "context"])

    @F.pandas_udf("long")
    def alike(own: pd.Series, kept: pd.Series, forward: pd.Series) -> pd.Series:
        return pd.Series([_alike(*v) for v in zip(own, kept, forward, strict=True)], dtype="int64")

    kind = spans.schema["key"].dataType.simpleString()
    own = texts.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    contexts = saved_table(joined_by_size(own, places, "doc").select("doc", "text", "ats")
                           .mapInPandas(tidy(run), f"doc {kind}, at long, forward boolean, context binary"))
    rows = (asked.join(contexts, ["doc", "at", "forward"]).groupBy(*spans.columns)
            .agg(*(F.max(F.when(F.col("role") == role, F.col("context"))).alias(role) for role, *_ in ends)))
    return rows.select("key", (F.col("first") - alike("own_before", "kept_before", F.lit(False))).alias("first"),
                       (F.col("last") + alike("own_after", "kept_after", F.lit(True))).alias("last"), "before", "after")


def without_passages(texts: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``texts`` with the given passages cut out; a text that has no word left gives no row.

    Every other row and column stays as it was, null texts included.
    """
    spans = saved_table(passages.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("__spans")))

    @F.pandas_udf("string")
    def cut(values: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for value, ats in zip(values, spans, strict=True):
            raw, at, rest = encoded(value if ats is not None else None), 0, []
            for span in ats if ats is not None else ():
                rest.append(raw[at:span["first"]])
                at = span["last"]
            rest = b"".join([*rest, raw[at:]])
            out.append(rest.decode("utf-8", "surrogatepass") if rest.split() else None)
        return pd.Series(out, dtype=object)

    both = joined_by_size(texts, spans, key, "left")
    # A deterministic function would run twice, in two Python processes: for the filter below and for the text.
    kept = both.withColumn("__cut", F.when(F.col("__spans").isNotNull(), cut.asNondeterministic()(text, "__spans")))
    return (kept.where("__spans IS NULL OR __cut IS NOT NULL")
            .withColumn(text, F.when(F.col("__spans").isNull(), F.col(text)).otherwise(F.col("__cut")))
            .select(*texts.columns))
