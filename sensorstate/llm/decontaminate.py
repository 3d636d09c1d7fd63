"""Benchmark items that leaked into documents, found by SimHash over item-sized windows.

All steps are DataFrame expressions.

1. Five-word shingles of the documents are looked up among those of the benchmark.  Where one
   occurs, it says where the item would start: a window of the item's length there is a
   candidate.  A window that shares no shingle with an item has similarity 0 to it.
2. Each window and each item gets a 64-bit SimHash, cut into blocks.  Two fingerprints within the
   radius have a block that differs in few bits.  Items are indexed under all values near
   their blocks' and windows look up those near theirs, so the two meet half-way in such a block;
   then the distance is checked.
3. The exact weighted Jaccard similarity of the two shingle collections decides, a shingle
   weighing as much as the times it occurs.

Letters count in lower case; words are runs of anything but ASCII white space.  Null texts and
items of under five words match nothing.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstate.llm.shared import joined_by_size, saved_table

SHINGLE = 5
LEAST_SIMILARITY = 0.8
# Similarity 0.8 puts about 9 of 64 bits apart, and over 19 in fewer than one case of a thousand.
RADIUS = 19
# First bit and width of each block.  Of RADIUS differing bits, at most a fifth can fall into every block.
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
# Bits by which items and windows move from their own blocks; together RADIUS // len(BLOCKS).
ITEM_BITS, WINDOW_BITS = 2, 1


def word_hashes(text: str) -> Column:
    """The hash of each word of a column."""
    words = F.split(F.lower(F.translate(text, "\t\n\x0b\x0c\r", "     ")), " +")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(hashes: str) -> Column:
    """The hash of each run of SHINGLE words of an array column of word hashes."""
    return F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, SHINGLE)))),
                   1, F.greatest(F.size(hashes) - SHINGLE + 1, F.lit(0)))


def simhash(hashes: str) -> Column:
    """The SimHash of an array column of shingle hashes: bits set in over half of them."""
    def bit(total: Column, b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("getbit", h, b))
        return total.bitwiseOR(F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b))
                               .otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def similarity(x: str, y: str) -> Column:
    """Weighted Jaccard similarity of two array columns of shingle hashes."""
    def times(hashes: str, h: Column) -> Column:
        return F.size(F.filter(hashes, lambda v: v == h))
    common = F.aggregate(F.array_intersect(x, y), F.lit(0), lambda n, h: n + F.least(times(x, h), times(y, h)))
    return common / (F.size(x) + F.size(y) - common)


def block_keys(fingerprint: str, bits: int) -> Column:
    """A key for every value within ``bits`` bits of each block of a fingerprint."""
    def near(number: int, first: int, width: int) -> Column:
        flips = F.array(*(F.lit(sum(1 << b for b in some)) for n in range(bits + 1) for some in combinations(range(width), n)))
        own = F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
        return F.transform(flips, lambda flip: own.bitwiseXOR(flip) + F.lit(number << 13))
    return F.concat(*(near(i, *block) for i, block in enumerate(BLOCKS)))


def within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """``(n_words, fingerprint, item_fingerprint)``: all pairs of one length that differ in RADIUS bits or fewer."""
    index = saved_table(items.select("n_words", F.col("fingerprint").alias("item_fingerprint")).distinct()
                        .select("*", F.explode(block_keys("item_fingerprint", ITEM_BITS)).alias("block")))
    asked = windows.select("n_words", "fingerprint").distinct().select("*", F.explode(block_keys("fingerprint", WINDOW_BITS)).alias("block"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    return joined_by_size(asked, index, ["n_words", "block"]).where(near).select("n_words", "fingerprint", "item_fingerprint").distinct()


def _fingerprinted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fingerprint", simhash("shingles"))


def leaks(texts: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
          item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """``(key, item, first_word, n_words, similarity)``: each leaked item's best window in each document."""
    items = saved_table(_fingerprinted(
        benchmark.select(F.col(item_key).alias("item"), word_hashes(item_text).alias("words"))
        .select("item", F.size("words").alias("n_words"), shingles("words").alias("shingles"))
        .where(F.size("shingles") > 0)))
    index = saved_table(items.select("n_words", F.posexplode("shingles").alias("at", "shingle")).distinct())

    own = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    places = own.select("key", word_hashes("text").alias("words")).select("key", F.posexplode(shingles("words")).alias("place", "shingle"))
    start = F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("first_word")
    windows = saved_table(joined_by_size(places, index, "shingle").select("key", start, "n_words").groupBy("key")
                          .agg(F.collect_set(F.struct("first_word", "n_words")).alias("windows")))

    texts_with = joined_by_size(own.where("text IS NOT NULL"), windows, "key")
    cut = (texts_with.select("key", word_hashes("text").alias("all_words"), "windows")
           .select("key", F.explode(F.transform("windows", lambda w: F.struct(
               w["first_word"].alias("first_word"), w["n_words"].alias("n_words"),
               F.slice("all_words", w["first_word"] + 1, w["n_words"]).alias("words")))).alias("w"))
           .select("key", "w.*").select("key", "first_word", "n_words", shingles("words").alias("shingles")))
    printed = saved_table(_fingerprinted(cut.where(F.size("shingles") > 0)))
    named = items.withColumnsRenamed({"shingles": "item_shingles", "fingerprint": "item_fingerprint"})
    pairs = saved_table(within_radius(printed, items))
    found = (joined_by_size(printed, pairs, ["n_words", "fingerprint"]).join(named, ["n_words", "item_fingerprint"])
             .withColumn("similarity", similarity("shingles", "item_shingles"))
             .where(F.col("similarity") >= LEAST_SIMILARITY))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("at"), "n_words")).alias("best")
    return found.groupBy("key", "item").agg(best).select(
        F.col("key").alias(key), F.col("item").alias(item_key), (-F.col("best.at")).alias("first_word"),
        "best.n_words", "best.similarity")
