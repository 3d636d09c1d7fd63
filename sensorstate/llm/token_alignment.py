"""Which tokens of two tokenizers cover the same text, and how common each such pair of ids is.

Each text is tokenised whole by a byte-level BPE and by a SentencePiece model.  Every byte at which
tokens of both end closes a group; the tokens of a group are linked with each other.  Many texts are
aligned at a time, as arrays of all their tokens.

A pair's count is the number of texts that link it.  The counts of the most common pairs are sent
to all tasks.  Their number is bounded by ``MOST_SENT``, and as pairs of equal rank are in one side or
the other, the rest are rare: their links are shuffled by pair, and no pair of them is a hot key.

A null or empty text, and one whose tokens don't give back a space and the text, has no tokens.
Repeated rows count once each.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstate.llm.lattice import SPACE
from sensorstate.llm.shared import saved_table, slices, texts_in_small_batches

# How the byte-level BPE splits a text before it merges bytes; a public tokenizer's pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Parts of a text that no piece crosses: spaces and what follows up to the next space.
UNITS = re.compile(" *[^ ]+| +")
# Tokenised words that a Python process keeps, in two generations of this size; and the longest kept.
KEPT = 300_000
LONGEST_KEPT = 40
# Tokens of one side in a group whose pairs are listed one by one; those of longer groups repeat, and are counted first.
LONGEST_LISTED = 8
# Characters of text that are tokenised at a time.
TEXT_AT_ONCE = 1 << 19
# Pair counts that are sent to all tasks: a few dozen MB.
MOST_SENT = 500_000

ROW = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
       "links array<struct<a: int, b: int, times: long>>")


class Kept(dict):
    """Results by key in two generations: when one is full, what was not asked for since the last time is dropped."""

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is not None:
            self[key] = found
        return found

    def keep(self, key, found) -> None:
        if len(self) >= KEPT:
            self.older = dict(self)
            self.clear()
        self[key] = found


def byte_level_tokens(tokenizer_json: str) -> dict[bytes, int]:
    """The bytes and id of each entry of a byte-level BPE, whose merges must come in the order of their ids."""
    with open(tokenizer_json, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["id"] for t in described["added_tokens"]}
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = {t: i for t, i in described["model"]["vocab"].items() if i not in special}
    merges = [m if isinstance(m, str) else " ".join(m) for m in described["model"]["merges"]]
    order = [entries[m.replace(" ", "")] for m in merges]
    if order != sorted(order):
        raise ValueError(f"the merges of {tokenizer_json} are not in the order of their ids")
    return {bytes(byte[c] for c in t): i for t, i in entries.items()}


class Aligner:
    """Tokenises texts both ways and aligns the tokens.

    Tasks get it as a broadcast.  A Python process sets it up when it first needs it and keeps
    the words it has tokenised for its later tasks.
    """

    def __init__(self, tokens_a: dict[bytes, int], model_b: bytes):
        self.made_of = tokens_a, model_b

    def __reduce__(self):
        return Aligner, self.made_of

    def __getattr__(self, name: str):
        if name == "made_of" or "units" in self.__dict__:
            raise AttributeError(name)
        self._set_up(*self.made_of)
        return getattr(self, name)

    def _set_up(self, tokens_a: dict[bytes, int], model_b: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.a = Encoding("byte level", pat_str=SPLIT, mergeable_ranks=tokens_a, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model_b)
        self.bytes_a = [b""] * (max(tokens_a.values()) + 1)
        for token, i in tokens_a.items():
            self.bytes_a[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i)
                        else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that cross a space are not supported")
        self.size = len(pieces)
        self.size_a, self.size_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        # Each id as text with what follows it: a comma, or the end of its side of a group.
        self.written = np.array([b"%d%c" % (i, end) for ids, ends in ((len(self.bytes_a), b",|"), (self.size, b",;"))
                                 for i in range(ids) for end in ends], object)
        self.units = Kept()

    def _pieces(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text; distinct units are tokenised once."""
        units = [UNITS.findall(t) for t in texts]
        own = {u: self.units[u] for u in set(chain.from_iterable(units))}
        new = [u for u, ids in own.items() if ids is None]
        # The model adds the first space itself, but not to an empty text.
        for unit, ids in zip(new, self.b.encode([u[1:] for u in new]), strict=True):
            own[unit] = array("i", ids or [self.b.piece_to_id(SPACE)]).tobytes()
            if len(unit) <= LONGEST_KEPT:
                self.units.keep(unit, own[unit])
        return [np.frombuffer(b"".join([own[u] for u in us]), np.int32) for us in units]

    def aligned(self, texts: list[str | None]) -> list[tuple | None]:
        """For each text: counts, the hash of the groups, and the distinct linked pairs with their times.

        None stands for a text without tokens.
        """
        out: list[tuple | None] = [None] * len(texts)
        full = [i for i, t in enumerate(texts) if t]
        whole = [" " + texts[i] for i in full]
        kept, ids_a, ids_b = [], [], []
        for i, text, b in zip(full, whole, self._pieces(whole), strict=True):
            a, raw = self.a.encode_to_numpy(text), text.encode()
            if all(b"".join(map(t.__getitem__, ids.tolist())) == raw for t, ids in ((self.bytes_a, a), (self.bytes_b, b))):
                kept.append(i)
                ids_a.append(a)
                ids_b.append(b)
        if kept:
            for i, found in zip(kept, self._linked(ids_a, ids_b), strict=True):
                out[i] = found
        return out

    def _linked(self, ids_a: list[np.ndarray], ids_b: list[np.ndarray]) -> Iterator[tuple]:
        """What ``aligned`` gives for texts whose tokens have the same bytes on both sides."""
        n_a, n_b = (np.array(list(map(len, ids))) for ids in (ids_a, ids_b))
        a, b = (np.concatenate(ids).astype(np.int64) for ids in (ids_a, ids_b))
        # Both sides of a text are equally long, so ends can be counted through all texts.
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ended_a, ended_b = np.zeros((2, ends_a[-1] + 1), bool)
        ended_a[ends_a] = ended_b[ends_b] = True
        closes_a, closes_b = ended_b[ends_a], ended_a[ends_b]
        # Each group's first token and the one after its last.
        stop_a, stop_b = (np.flatnonzero(c) + 1 for c in (closes_a, closes_b))
        start_a, start_b = (np.append(0, s[:-1]) for s in (stop_a, stop_b))
        in_a, in_b = stop_a - start_a, stop_b - start_b
        first_group = np.searchsorted(start_a, np.cumsum(n_a) - n_a)
        n_groups, n_links = np.diff(first_group, append=len(in_a)), np.add.reduceat(in_a * in_b, first_group)

        # The tokens of a group side by side, first those of a.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(start_b, in_a)] = 2 * a + closes_a
        written[np.arange(len(b)) + np.repeat(stop_a, in_b)] = 2 * (len(self.bytes_a) + b) + closes_b
        written = self.written[written].tolist()

        text, span = np.repeat(np.arange(len(n_a)), n_groups), len(self.bytes_a) * self.size
        # Each token of a meets all of b in its group.
        long = (in_a > LONGEST_LISTED) | (in_b > LONGEST_LISTED)
        meets = np.repeat(np.where(long, 0, in_b), in_a)
        other = np.arange(meets.sum()) + np.repeat(np.repeat(start_b, in_a) - np.cumsum(meets) + meets, meets)
        pairs = [np.repeat(np.repeat(text * span, in_a) + a * self.size, meets) + b[other]]
        times = [np.ones(len(other), np.int64)]
        for g in np.flatnonzero(long):
            (x, n), (y, o) = (np.unique(ids, return_counts=True) for ids in (a[start_a[g]:stop_a[g]], b[start_b[g]:stop_b[g]]))
            pairs.append((text[g] * span + np.add.outer(x * self.size, y)).ravel())
            times.append(np.outer(n, o).ravel())
        pairs, times = np.concatenate(pairs), np.concatenate(times)
        order = np.argsort(pairs)
        pairs, times = pairs[order], times[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        pairs, times = pairs[first], np.add.reduceat(times, first)

        ends, cuts = np.cumsum(n_a + n_b).tolist(), np.searchsorted(pairs, np.arange(len(n_a) + 1) * span).tolist()
        for i, (start, end) in enumerate(pairwise([0, *ends])):
            mine = slice(cuts[i], cuts[i + 1])
            yield (int(n_a[i]), int(n_b[i]), int(n_groups[i]), int(n_links[i]), sha256(b"".join(written[start:end])[:-1]).hexdigest(),
                   pairs[mine] - i * span, times[mine])


def linked(texts: DataFrame, tokens_a: dict[bytes, int], model_b: bytes, text: str, key: str) -> DataFrame:
    """``key`` and the columns of ``ROW`` for every text; ``links`` holds its distinct linked id pairs."""
    sent = texts.sparkSession.sparkContext.broadcast(Aligner(tokens_a, model_b))
    kind = texts.select(key).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = sent.value
        none = np.zeros(0, np.int64)
        for batch in batches:
            for i, j in slices(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist(), TEXT_AT_ONCE):
                keys, values = (c.slice(i, j - i) for c in batch.columns)
                rows = [row or (0, 0, 0, 0, "", none, none) for row in aligner.aligned(values.to_pylist())]
                *counts, digest, pairs, times = zip(*rows, strict=True)
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                a, b = np.divmod(np.concatenate(pairs), aligner.size)
                links = pa.StructArray.from_arrays(
                    [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(np.concatenate(times))], ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(c, pa.int64()) for c in counts), pa.array(digest), pa.ListArray.from_arrays(pa.array(ends), links)],
                    ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return (texts_in_small_batches(texts).select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, {ROW}"))


def pair_counts(rows: DataFrame) -> DataFrame:
    """``(a, b, n, best)``: how many texts link each pair of ids, and whether that is the highest count of ``a``."""
    pairs = saved_table(rows.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("n")))
    # At most one row for each id of the first vocabulary.
    highest = pairs.groupBy("a").agg(F.max("n").alias("most"))
    return pairs.join(F.broadcast(highest), "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def aligned(texts: DataFrame, tokens_a: dict[bytes, int], model_b: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``: one row for each text.

    ``n_best`` counts the links whose pair is the most common one of its first id, ties included;
    ``count_sum`` adds up the links' pair counts.
    """
    rows = saved_table(linked(texts, tokens_a, model_b, text, key).withColumn("row", F.monotonically_increasing_id()))
    counts = saved_table(pair_counts(rows))
    # How many pairs have a count of 1, 2 to 3, 4 to 7 and so on: the common ones are those of the upper classes that fit.
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("class")).count().orderBy(F.desc("class")).collect()
    least, total = 1 << 62, 0
    for size in sizes:
        total += size["count"]
        if total > MOST_SENT:
            break
        least = 1 << size["class"]
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.*")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    common = F.broadcast(counts.where(F.col("n") >= least))
    found = links.join(common, ["a", "b"]).groupBy("row").agg(*sums)
    if total > MOST_SENT:
        rare = links.join(common, ["a", "b"], "left_anti").join(counts.where(F.col("n") < least), ["a", "b"])
        found = (found.unionByName(rare.groupBy("row").agg(*sums)).groupBy("row")
                 .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return rows.drop("links").join(found, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256")
