"""Distinct sampled SentencePiece segmentations of whole texts, and their decoding.

A text's segmentations are the paths through a lattice of vocabulary pieces, each as likely as
the product of its pieces.  Samples are drawn without replacement with the Gumbel top-k method:
every path has a log-probability plus Gumbel noise, and a best-first search finds the k largest
sums without listing the paths.  A set of paths is as good as its best one, whose value can be
drawn from the set's summed probability, so the search opens only sets that hold a sample.

Noise comes from a hash of the row's key, so a row gives the same samples wherever it runs.

* Pieces never cross a word's start, so each word has a small lattice of its own; words over 32
  characters are cut.  A character outside the vocabulary becomes its UTF-8 bytes.
* A null text gives one row with null pieces, an empty one a row without pieces.  A text with
  fewer segmentations than samples gives one row for each.
* Rows with equal keys and texts give equal samples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstate.llm.lattice import MAX_UNIT, SPACE, Vocabulary, cut, lattices
from sensorstate.llm.shared import slices, texts_in_small_batches, tidy

UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
# Lattice nodes that a Python process keeps from batch to batch.
KEPT_NODES = 200_000
# Words whose lattices are built at a time, and characters of text that are segmented at a time.
AT_ONCE = 2_000
SLICE = 1 << 17
# Where a path's prefix is less likely than this, sets that leave it there can hold no sample
# that a double could tell from impossible.
LEAST_PREFIX = -45.0
# Edges of a path that are looked at first.
NEAR = 64
# Random numbers that a row draws at a time.
DRAWN = 256
MIX = np.uint64(0x9E3779B97F4A7C15)


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit seeds."""
    x = seed + MIX  # a new array, changed in place from here on
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    x >>= np.uint64(12)
    drawn = x.astype(float)
    drawn *= 2.0**-52
    drawn += 2.0**-54
    return drawn


class _Noise:
    """A row's stream of numbers in (0, 1)."""

    def __init__(self, seed: np.uint64):
        self.seed, self.ready, self.at = seed, np.zeros(0), 0

    def take(self, n: int) -> np.ndarray:
        if self.at + n > len(self.ready):
            more = max(n, DRAWN)
            with np.errstate(over="ignore"):
                self.ready, self.at = _uniform(self.seed + np.arange(1, more + 1, dtype=np.uint64) * MIX), 0
                self.seed = self.seed + np.uint64(more + 1) * MIX
        self.at += n
        return self.ready[self.at - n:self.at]


class _Growing:
    """An array that values are added to; ``data`` may be longer than what it holds."""

    def __init__(self, kind: type, values: tuple = ()):
        self.data, self.size = np.array(values, kind), len(values)

    def add(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            longer = np.zeros(end + end // 4, self.data.dtype)
            longer[:self.size] = self.data[:self.size]
            self.data = longer
        self.data[self.size:end] = values
        self.size = end


class Segmenter:
    """Samples segmentations; remembers the lattices of the words it has met."""

    def __init__(self, vocab: Vocabulary, samples: int, seed: int):
        self.vocab, self.samples, self.seed = vocab, samples, np.uint64(seed)
        self.weights = vocab.rank_probabilities()
        self.start: dict[str, int] = {}
        self.firsts = _Growing(np.int32, (0,))  # each node's first edge; its likeliest edges come first
        self.up_tos = _Growing(np.float32)  # the share of the node's edges so far
        self.tos = _Growing(np.int32)  # the next node, or -1 at the end
        self.pieces = _Growing(np.int32)  # vocabulary size plus code point for unknown characters
        self.logs = _Growing(np.float32)
        self._show()

    def _show(self) -> None:
        self.first, self.up_to, self.to, self.piece, self.log = (
            a.data for a in (self.firsts, self.up_tos, self.tos, self.pieces, self.logs))

    def _learn(self, words: list[str]) -> None:
        net = lattices(self.vocab, words)
        weight = self.weights[net.piece]
        after = net.backward(weight)
        share = weight * after[net.dst] / after[net.src]
        order = np.argsort(net.src - share * 0.999, kind="stable")  # by node, the likeliest edge first
        share, src, dst, piece = share[order], net.src[order], net.dst[order], net.piece[order]
        total = np.cumsum(share)
        new = np.flatnonzero(np.diff(src, prepend=-1))
        base = np.repeat(total[new] - share[new], np.diff(np.append(new, len(share))))
        up_to = np.minimum(total - base, 1.0)
        up_to[np.append(new[1:], len(share)) - 1] = 1.0
        code = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        last = np.zeros(net.nodes, bool)
        last[net.last] = True
        nodes, edges = self.firsts.size - 1, self.tos.size
        self.start.update(zip(words, (net.first + nodes).tolist(), strict=True))
        self.firsts.add(np.searchsorted(src, np.arange(1, net.nodes + 1)) + edges)
        self.up_tos.add(up_to)
        self.tos.add(np.where(last[dst], -1, dst + nodes))
        self.pieces.add(np.where(piece == self.vocab.size, self.vocab.size + code[src].astype(np.int64), piece))
        self.logs.add(np.log(share))
        self._show()

    def _forget(self, start: dict[str, int], nodes: int, edges: int) -> None:
        self.start, self.firsts.size = start, nodes
        for a in (self.up_tos, self.tos, self.pieces, self.logs):
            a.size = edges

    def _walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each node to its word's end: all edges in order, and how many each has."""
        steps, at = [], np.arange(len(nodes))
        count = np.zeros(len(nodes), np.int64)
        while len(at):
            seeds = seeds + MIX
            drawn, edge = _uniform(seeds), self.first[nodes]
            short = np.flatnonzero(self.up_to[edge] <= drawn)
            while len(short):
                edge[short] += 1
                short = short[self.up_to[edge[short]] <= drawn[short]]
            steps.append((at, edge))
            count[at] = len(steps)
            nodes = self.to[edge]
            on = np.flatnonzero(nodes >= 0)
            at, nodes, seeds = at[on], nodes[on], seeds[on]
        first = np.cumsum(count) - count
        out = np.empty(int(count.sum()), np.int64)
        for i, (at, edge) in enumerate(steps):
            out[first[at] + i] = edge
        return out, count

    def _siblings(self, edges: np.ndarray, prefix: float, most: float, noise: _Noise) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of the path before each edge, and the best value among the paths that leave it there."""
        part = NEAR
        while part < len(edges) and prefix + self.log[edges[:part]].sum() > LEAST_PREFIX:
            part *= 2
        log = self.log[edges[:part]]
        before = prefix + np.cumsum(log, dtype=float) - log
        near = before > LEAST_PREFIX
        before, log = before[near], log[near]
        return before, self._best(before, -np.expm1(log), most, noise)

    @staticmethod
    def _best(before: np.ndarray, share: np.ndarray, most: float, noise: _Noise) -> np.ndarray:
        """A Gumbel value, at most ``most``, for sets with the given prefixes and shares of what follows."""
        with np.errstate(divide="ignore"):
            mass = before + np.log(np.where(share > 1e-12, share, 0))
        return np.where(mass > -np.inf, mass - np.log(np.exp(mass - most) - np.log(noise.take(len(mass)))), -np.inf)

    def _search(self, walks: list[tuple[np.ndarray, np.ndarray]], noise: _Noise) -> tuple[list[np.ndarray], float]:
        """Up to ``samples`` distinct paths by falling value, and the value of the first path left out."""
        top = float(-np.log(-np.log(noise.take(1)[0])))
        edges = walks[0][0]
        before, best = self._siblings(edges, 0.0, top, noise)
        paths, open_, used = [edges], [(before, best)], [{}]
        while True:
            values = [b.max(initial=-np.inf) for _, b in open_]
            p = int(np.argmax(values))
            value = values[p]
            if len(paths) == self.samples or value == -np.inf:
                return paths, value
            before, best = open_[p]
            t = int(best.argmax())
            best[t] = -np.inf
            taken = used[p].get(t, []) + [int(paths[p][t])]
            node = int(np.searchsorted(self.first[:self.firsts.size], np.int32(taken[0]), side="right")) - 1
            choice = np.arange(self.first[node], self.first[node + 1])
            choice = choice[~np.isin(choice, taken)]
            share = np.exp(self.log[choice])
            turn = int(choice[min(np.searchsorted(np.cumsum(share), noise.take(1)[0] * share.sum(), side="right"), len(choice) - 1)])
            rest = self._walk(self.to[[turn]], noise.take(1).view(np.uint64))[0] if self.to[turn] >= 0 else edges[:0]
            word = int((self.to[paths[p][:t]] < 0).sum())  # words before the turn
            fresh, ends = walks[len(paths)]
            path = np.concatenate([paths[p][:t], [turn], rest, fresh[ends[word]:]])
            after, new = self._siblings(path[t + 1:], float(before[t] + self.log[turn]), value, noise)
            left = self._best(before[t:t + 1], np.array([share.sum() - np.exp(self.log[turn])]), value, noise)
            open_.append((np.concatenate([before[:t + 1], after]), np.concatenate([np.full(t, -np.inf), left, new])))
            used.append({t: taken})
            paths.append(path)

    def _ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids of the edges, unknown characters as bytes."""
        ids = self.piece[edges]
        other = np.flatnonzero(ids >= self.vocab.size)
        code = ids[other] - self.vocab.size
        if code.max(initial=0) < 128:  # one byte each, such as line breaks
            ids[other] = self.vocab.byte_ids[code]
            return ids
        count = np.ones(len(ids), np.int64)
        raw = {c: chr(c - self.vocab.size).encode("utf-8", "surrogatepass") for c in np.unique(ids[other]).tolist()}
        count[other] = [len(raw[c]) for c in ids[other].tolist()]
        out, first = np.repeat(ids, count), np.cumsum(count) - count
        for c, value in raw.items():
            at = first[other[ids[other] == c]]
            for i, byte in enumerate(value):
                out[at + i] = self.vocab.byte_ids[byte]
        return out

    def rows(self, keys: np.ndarray, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
        """``(row, sample, ids, log_probability, log_inclusion)`` for non-empty texts; keys are hashes."""
        keep = self.start, self.firsts.size, self.tos.size
        words = [_units(t) for t in texts]
        count = np.fromiter(map(len, words), np.int64, len(words))
        units = list(chain.from_iterable(words))
        new = list(dict.fromkeys(filterfalse(self.start.__contains__, units)))
        if new:
            self.start = self.start.copy()
        for i in range(0, len(new), AT_ONCE):
            self._learn(new[i:i + AT_ONCE])
        nodes = np.fromiter(map(self.start.__getitem__, units), np.int64, len(units))
        with np.errstate(over="ignore"):
            seeds = _mixed(keys.astype(np.uint64) ^ self.seed)
            own = np.repeat(seeds, count) + (np.arange(len(nodes)) - np.repeat(np.cumsum(count) - count, count)).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            walks = [self._walk(nodes, _mixed(own + np.uint64(k))) for k in range(self.samples)]
            ends = [np.concatenate([[0], np.cumsum(n)]) for _, n in walks]
            at = np.concatenate([[0], np.cumsum(count)])
            for i in range(len(texts)):
                a, b = at[i], at[i + 1]
                mine = []
                for (edges, _), end in zip(walks, ends, strict=True):
                    # After a turn inside word w, a path goes on with word w + 1.
                    mine.append((edges[end[a]:end[b]], np.append(end[a + 1:b + 1], end[b]) - end[a]))
                paths, first_out = self._search(mine, _Noise(seeds[i]))
                for k, path in enumerate(paths):
                    log = float(self.log[path].sum(dtype=float))
                    inclusion = min(log - first_out, 700.0)
                    chance = float(np.log(-np.expm1(-np.exp(inclusion)))) if inclusion > -30 else inclusion
                    yield i, k, self._ids(path), log, chance
        if self.firsts.size > KEPT_NODES:
            self._forget(*keep)


def _units(text: str) -> list[str]:
    """The parts of a text that no piece crosses."""
    marked = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 in marked or "\0" in marked:
        units = UNITS.findall(marked)
    else:  # the same units, found faster
        units = list(filter(None, marked.replace(SPACE, "\0" + SPACE).replace("\n", "\0\n\0").split("\0")))
    if max(map(len, units)) > MAX_UNIT:
        units = [part for unit in units for part in cut(unit)]
    return units


def _mixed(seeds: np.ndarray) -> np.ndarray:
    return (_uniform(seeds) * 2.0**52).astype(np.uint64) * MIX


class Decoder:
    """Gives back the text of piece ids."""

    def __init__(self, vocab: Vocabulary):
        raw = {int(i): bytes([b]) for b, i in enumerate(vocab.byte_ids)}
        self.pieces = pa.array([raw.get(i, p.replace(SPACE, " ").encode("utf-8")) for i, p in enumerate(vocab.pieces)], pa.binary())

    def texts(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """UTF-8 texts of the ids between each two of ``ends``, without the space that encoding puts first."""
        if not len(ids):
            return [b""] * (len(ends) - 1)
        _, offsets, data = self.pieces.take(pa.array(ids)).buffers()
        at, data = np.frombuffer(offsets, np.int32)[ends].tolist(), memoryview(data)
        return [bytes(data[a + 1:b]) for a, b in zip(at, at[1:], strict=False)]


def segmentations(texts: DataFrame, vocab: Vocabulary, samples: int = 2, seed: int = 42,
                  text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, sample, ids, log_probability, log_inclusion, restored)``: up to ``samples`` rows for each text.

    ``sample`` counts from 0 by falling noisy value.  ``log_inclusion`` is the logarithm of the
    chance that a draw like this one includes the segmentation, for weighting samples.  ``restored``
    says whether the ids, decoded, are the text again; it is null for a null text.
    """
    sent = texts.sparkSession.sparkContext.broadcast((Segmenter(vocab, samples, seed), Decoder(vocab)))
    kind = texts.select(key).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, decoder = sent.value
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(2)), 0).to_pylist()
            for a, b in slices(sizes, SLICE):
                keys, hashes, values = (c.slice(a, b - a) for c in batch.columns)
                hashes, values = hashes.to_numpy(), values.to_pylist()
                full = [i for i, v in enumerate(values) if v]
                rows = [(full[i], *rest) for i, *rest in segmenter.rows(hashes[full], [values[i] for i in full])] if full else []
                rows += [(i, 0, None if v is None else np.zeros(0, np.int32), 0.0, 0.0) for i, v in enumerate(values) if not v]
                at, sample, ids, log, inclusion = zip(*rows, strict=True)
                ends = np.cumsum([0, *(0 if x is None else len(x) for x in ids)]).astype(np.int32)
                flat = np.concatenate([x for x in ids if x is not None] or [np.zeros(0, np.int32)])
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=pa.array([x is None for x in ids]))
                restored = [None if values[i] is None else values[i].encode("utf-8") == back
                            for i, back in zip(at, decoder.texts(flat, ends), strict=True)]
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(at)), pa.array(sample, pa.int32()), lists, pa.array(log),
                                                  pa.array(inclusion), pa.array(restored, pa.bool_())],
                                                 ["key", "sample", "ids", "log_probability", "log_inclusion", "restored"])
            pa.default_memory_pool().release_unused()

    return (texts_in_small_batches(texts).select(F.col(key).alias("key"), F.xxhash64(key).alias("hash"), F.col(text).alias("text"))
            .mapInArrow(tidy(run), f"key {kind}, sample int, ids array<int>, log_probability double, log_inclusion double, restored boolean")
            .withColumnRenamed("key", key))


def decoded(ids: str | Column, vocab: Vocabulary, session) -> Column:
    """The text of each array of piece ids; null for null."""
    sent = session.sparkContext.broadcast(Decoder(vocab))

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        full = [r for r in rows if r is not None]
        back = iter(sent.value.texts(np.concatenate([np.zeros(0, np.int32), *full]).astype(np.int32), np.cumsum([0, *map(len, full)])))
        return pd.Series([None if r is None else next(back).decode("utf-8", "replace") for r in rows], dtype=object)

    return decode(ids)
