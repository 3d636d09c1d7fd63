"""Documents drawn by how much they resemble a target collection.

1. Runs of words are counted by hash bucket, over all texts and over the target.  Counts add up
   to one number for each bucket, whatever the size of the input.
2. A bucket's gain is the logarithm of how much more often the target has it; a text's weight is
   the mean gain of its runs, looked up in an array.
3. Noise seeded by the text's key is added (Gumbel noise, so that the highest scores are a draw
   without replacement), and the wanted number of highest scores is taken.  A quickselect finds
   the last of them: random pivots, each with an exact count of the rows before and equal to it,
   narrow the range until a pivot is that row.  Only the winners are sorted.

A-Z count as a-z; words are runs of digits, letters a-z and anything beyond ASCII.  A null or
wordless text has no runs and weight 0, and is never drawn if ``least_words`` is positive.
Equal scores go to the smaller key, null keys first; of repeated rows that are equal in both,
as many are drawn as there is room for.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstate.llm.shared import saved_table, texts_in_small_batches
from sensorstate.llm.words import encoded
from sensorstate.sources.append import number_in_place_order

WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 32
                   for b in range(256))
# Pivots that one pass over the scores tries.
PIVOTS = 16


def run_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each run of 1 to ``longest`` words."""
    words = encoded(text).translate(WORD_BYTES).split()
    spaced = [b" " + w for w in words]
    runs = list(map(crc32, words))
    found = [runs]
    for width in range(1, longest):
        # A longer run's checksum continues that of the run without its last word.
        runs = list(map(crc32, spaced[width:], runs))
        found.append(runs)
    return len(words), np.concatenate([np.array(r, np.int64) for r in found]) % buckets


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(run_buckets(value.as_py(), longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = texts_in_small_batches(texts).select(text).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, both smoothed."""
    n, s, t = len(source), float(source.sum()), float(target.sum())
    return np.array([floor(1000 * log((y + 1.0) * (s + n) / ((x + 1.0) * (t + n))))
                     for x, y in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weighted(texts: DataFrame, gain: np.ndarray, text: str, key: str, longest: int) -> DataFrame:
    """``(key, n_words, n_features, weight)`` of every text."""
    kind = texts.select(key).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                n, found = run_buckets(value.as_py(), longest, len(gain))
                rows.append((n, len(found), int(gain[found].sum()) // max(len(found), 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, np.array(rows, np.int64).reshape(-1, 3).T)], ["key", "n_words", "n_features", "weight"])

    return (texts_in_small_batches(texts).select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, n_words long, n_features long, weight long"))


def noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from the hash of the seed and the key; a null key counts as empty."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln((h + 0.5) / F.lit(4294967296.0))))


def _place(fall: Column, key: Column) -> Column:
    return F.struct(fall.alias("fall"), key.alias("key"))


def place_of(rows: DataFrame, k: int) -> Column:
    """The place ``(fall, key)`` of the k-th row of ``rows`` (from 1) in ascending order, as a literal."""
    kind, place, before = rows.schema["key"].dataType, _place(F.col("fall"), F.col("key")), 0
    turn = 0
    while True:
        turn += 1
        # Hashes that differ from turn to turn pick rows of the range at random.
        picked = (rows.select("fall", "key").orderBy(F.xxhash64("fall", "key", F.lit(turn))).limit(PIVOTS)
                  .distinct().orderBy("fall", "key").collect())
        pivots = [_place(F.lit(p.fall), F.lit(p.key).cast(kind)) for p in picked]
        counts = rows.agg(*(F.count_if(c) for p in pivots for c in (place < p, place == p))).first()
        low = high = None
        for p, less, equal in zip(pivots, counts[::2], counts[1::2], strict=True):
            if before + less >= k:
                high = p
                break
            if before + less + equal >= k:
                return p
            low, upto = p, less + equal
        if low is not None:
            rows, before = rows.where(place > low), before + upto
        if high is not None:
            rows = rows.where(place < high)


def resampled(texts: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, longest: int = 2,
              buckets: int = 10_000, text: str = "text", key: str = "doc_id", target_text: str = "text") -> DataFrame:
    """``(key, n_features, weight, score, rank)`` of every text; ``rank`` counts the drawn ones from 1, others have none.

    Of the texts with ``least_words`` words or more, ``percent`` in a hundred are drawn, rounded down.
    """
    gain = gains(bucket_counts(texts, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    scored = saved_table(weighted(texts, gain, text, key, longest)
                         .withColumn("fall", -(F.col("weight") + noise("key", seed))))
    able = F.col("n_words") >= least_words
    wanted = scored.where(able).count() * percent // 100
    out = ["key", "n_features", "weight", (-F.col("fall")).alias("score")]
    none = F.lit(None).cast("long").alias("rank")
    if wanted:
        won = able & (_place(F.col("fall"), F.col("key")) <= place_of(scored.where(able), wanted))
        ranked, _ = number_in_place_order(scored.where(won).withColumn("__all", F.lit(0)), ["fall", "key"], "__all")
        rank = (F.col("__rank") + 1).cast("long")
        found = ranked.select(*out, F.when(rank <= wanted, rank).alias("rank")).unionByName(scored.where(~won).select(*out, none))
    else:
        found = scored.select(*out, none)
    return found.withColumnRenamed("key", key)
