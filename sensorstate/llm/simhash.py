"""Near-duplicate groups by SimHash, found through Golay-code fuzzy keys.

A 64-bit fingerprint is cut into three segments.  The perfect binary Golay code puts each
segment within three bits of one codeword, and two segments that differ in one bit always
have a codeword in common among those within four bits (one or six of them).  At most three
wrong bits over three segments leave one of two cases:

* one segment is clean and another has at most one wrong bit: the key is the clean value
  with the other's codeword;
* each segment has one wrong bit: the key is two codewords with a clean half of the third.

So every pair in reach meets in a key of 34 bits or more, and the join checks the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstate.llm.components import components
from sensorstate.llm.shared import saved, texts_in_small_batches, tidy
from sensorstate.llm.words import encoded, shingle_hashes

MOST_BITS = 3
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, a generator of the binary Golay code of length 23.
GENERATOR = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
# Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z count as a-z, words are runs of anything but ASCII white space, and a repeated shingle
    counts each time.  Fewer words than a shingle give one hash; no word at all gives 0.
    """
    hashes = shingle_hashes(encoded(text), shingle)
    count = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].astype("<u8").view(np.uint8), bitorder="little")
        count += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(texts: DataFrame, shingle: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint)`` for every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "fingerprint": [fingerprint(t, shingle) for t in batch["text"]]})

    kind = texts.select(key).schema[0].dataType.simpleString()
    return (texts_in_small_batches(texts).select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(tidy(run), f"key {kind}, fingerprint long"))


class GolayKeys:
    """Codeword numbers near 23-bit values."""

    def __init__(self):
        self.remainder = np.zeros(1 << 12, np.int64)  # of the upper 12 bits; the lower 11 are their own
        for bit in range(12):
            value = 1 << (bit + 11)
            while value >> 11:
                value ^= GENERATOR << (value.bit_length() - 12)
            self.remainder[1 << bit:2 << bit] = self.remainder[:1 << bit] ^ value
        near: list[list[int]] = [[] for _ in range(1 << 11)]
        for wrong in range(5):
            for bits in combinations(range(23), wrong):
                error = sum(1 << b for b in bits)
                near[self._syndrome(np.int64(error))].append(error)
        self.count = np.array([len(x) for x in near])
        self.errors = np.array([x + [0] * (6 - len(x)) for x in near])

    def _syndrome(self, value):
        return self.remainder[value >> 11] ^ (value & 0x7FF)

    def near(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to six codeword numbers for each value, the nearest first, and how many there are."""
        s = self._syndrome(values)
        return (values[:, None] ^ self.errors[s]) >> 11, self.count[s]


def _keys(prints: np.ndarray, golay: GolayKeys, nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of keys and positions in ``prints``; with ``nearest``, each segment's nearest codeword alone."""
    whole = prints.view(np.uint64)
    parts = [((whole >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    codes, counts = zip(*(golay.near(p) for p in parts), strict=True)
    most = 1 if nearest else 6
    kind = 0
    for clean in range(3):
        for other in {0, 1, 2} - {clean}:
            for i in range(most):
                at = np.flatnonzero(counts[other] > i)
                yield (kind << 40) | (parts[clean][at] << 12) | codes[other][at, i], at
            kind += 1
    for half in (parts[2] & 0x7FF, parts[2] >> 11):
        for i in range(most):
            for j in range(most):
                at = np.flatnonzero((counts[0] > i) & (counts[1] > j))
                yield (kind << 40) | (half[at] << 24) | (codes[0][at, i] << 12) | codes[1][at, j], at
        kind += 1


def _keyed(prints: DataFrame, nearest: bool) -> DataFrame:
    """``prints (fingerprint, label)`` with each of its keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        golay = GolayKeys()
        for batch in batches:
            value, label = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for key, at in _keys(value, golay, nearest):
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(value[at]), pa.array(label[at])],
                                                 ["key", "fingerprint", "label"])

    return prints.select("fingerprint", "label").mapInArrow(tidy(run), "key long, fingerprint long, label long")


def _near(x: str, y: str, most_bits: int) -> F.Column:
    return F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= most_bits


def fingerprint_components(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``(node, component)`` of all linked values in ``prints (fingerprint)``, which holds no value twice.

    First each key links what it holds to one pivot, so a dense group gives as many links as
    it has keys, not one for each pair.  Pairs that this leaves in different components are
    then compared with each other.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    alone = prints.select("fingerprint", F.col("fingerprint").alias("label"))
    pivots = _keyed(alone, nearest=True).groupBy("key").agg(F.min("fingerprint").alias("a"))
    first = (_keyed(alone, nearest=False).withColumnRenamed("fingerprint", "b").join(pivots, "key")
             .where((F.col("a") != F.col("b")) & _near("a", "b", most_bits)).select("a", "b"))
    found = saved(components(first))
    labelled = alone.join(found, alone.fingerprint == found.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("label"))
    x = _keyed(labelled, nearest=True).select("key", F.col("fingerprint").alias("a"), F.col("label").alias("la"))
    y = _keyed(labelled, nearest=False).select("key", F.col("fingerprint").alias("b"), F.col("label").alias("lb"))
    rest = x.join(y, "key").where((F.col("la") < F.col("lb")) & _near("a", "b", most_bits)).select(
        F.col("la").alias("a"), F.col("lb").alias("b"))
    return components(rest.union(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicates(texts: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row, the component named for its smallest key.

    Fingerprints that differ in at most ``most_bits`` bits are linked, equal ones too; a null
    or empty text has fingerprint 0.  Rows with a null key are returned but name no component.
    """
    prints = saved(fingerprints(texts, shingle, text, key))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    linked = fingerprint_components(distinct, most_bits)
    rooted = saved(distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))
