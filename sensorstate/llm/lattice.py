"""Segmentation lattices of words over a fixed piece vocabulary, many words at a time.

A word's lattice has a node before, between and after its characters and an edge for each
vocabulary piece that fits there.  A character that the vocabulary lacks gets an edge of its
own.  Sums over all segmentations are taken for a whole batch of words at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPACE = "▁"
# Probability of a character outside the vocabulary.
UNKNOWN = 1e-6
# Longer units are cut, so that products of probabilities stay within a double's range.
MAX_UNIT = 32


class Vocabulary:
    """Pieces of a SentencePiece model file, without its control and byte pieces.

    Only the process that builds it reads the file; tasks get the object as a broadcast.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        self.pieces: list[str] = [""] * self.size
        self.ids: dict[str, int] = {}
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.pieces[i] = piece
                self.ids[piece] = i
        self._index_prefixes()

    def _index_prefixes(self) -> None:
        """Number all prefixes of pieces, and store which one follows from which by what character."""
        letters = sorted({c for piece in self.ids for c in piece})
        self.letter = np.zeros(max(map(ord, letters), default=0) + 2, np.int32)  # 0 for characters without a piece
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        number = {c: i for i, c in enumerate(letters, 1)}
        longer = sorted({piece[:k] for piece in self.ids for k in range(2, len(piece) + 1)}, key=lambda p: (len(p), p))
        number.update(zip(longer, range(len(number) + 1, len(number) + len(longer) + 1), strict=True))
        self.step = len(letters) + 1
        steps = np.array([number[p[:-1]] * self.step + number[p[-1]] for p in longer], np.int64)
        order = np.argsort(steps)
        self.steps, self.reached = np.append(steps[order], -1), np.append(order + self.step, 0).astype(np.int32)
        self.grows = np.zeros(len(number) + 1, bool)
        self.grows[steps // self.step] = True
        self.piece_at = np.full(len(number) + 1, -1, np.int32)
        self.piece_at[[number[p] for p in self.ids]] = list(self.ids.values())

    def matches(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece in a text of code points whose last one is in no piece."""
        letter = self.letter[np.minimum(code, len(self.letter) - 1)]
        start = np.flatnonzero(letter)
        prefix, size, found = letter[start], 1, []
        while len(start):
            piece = self.piece_at[prefix]
            hit = piece >= 0
            found.append((start[hit], start[hit] + size, piece[hit]))
            after = letter[start + size]
            on = self.grows[prefix] & (after > 0)
            start, step = start[on], prefix[on].astype(np.int64) * self.step + after[on]
            at = np.searchsorted(self.steps[:-1], step)
            known = self.steps[at] == step
            start, prefix, size = start[known], self.reached[at[known]], size + 1
        return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (start, start, start)

    def rank_probabilities(self) -> np.ndarray:
        """Piece probabilities by Zipf's law: merge order stands for the frequency rank.

        The entry after the last piece is the probability of an unknown character.
        """
        p = np.zeros(self.size + 1)
        known = np.array(sorted(self.ids.values()))
        p[known] = 1 / (np.arange(len(known)) + 2.7)
        p /= p.sum()
        p[self.size] = UNKNOWN
        return p


def cut(unit: str) -> list[str]:
    """A unit as parts of at most MAX_UNIT characters."""
    return [unit[i:i + MAX_UNIT] for i in range(0, len(unit), MAX_UNIT)]


@dataclass
class Lattices:
    """Lattices of many words in flat arrays; word ``w`` owns nodes ``first[w]`` to ``last[w]``."""

    first: np.ndarray
    last: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    piece: np.ndarray  # the vocabulary's size stands for an unknown character

    @property
    def nodes(self) -> int:
        return int(self.last[-1]) + 1 if len(self.last) else 0

    def _sums(self, into, source, depth, start, weight) -> np.ndarray:
        """Weight of all paths from ``start`` to each node; ``depth`` orders the edges."""
        total = np.zeros((self.nodes, *weight.shape[1:]))
        total[start] = 1
        order = np.argsort(into, kind="stable")
        order = order[np.argsort(depth[order].astype(np.uint8), kind="stable")]
        into, source, weight, depth = into[order], source[order], weight[order], depth[order]
        bounds = np.searchsorted(depth, np.arange(1, (depth[-1] if len(depth) else 0) + 2))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if a < b:
                at = np.flatnonzero(np.diff(into[a:b], prepend=-1))
                total[into[a:b][at]] = np.add.reduceat(total[source[a:b]] * weight[a:b], at)
        return total

    def _ends(self) -> tuple[np.ndarray, np.ndarray]:
        length = self.last - self.first + 1
        return np.repeat(self.first, length), np.repeat(self.last, length)

    def forward(self, weight: np.ndarray) -> np.ndarray:
        """For each node, the summed weight of all segmentations of the text before it."""
        return self._sums(self.dst, self.src, self.dst - self._ends()[0][self.dst], self.first, weight)

    def backward(self, weight: np.ndarray) -> np.ndarray:
        """For each node, the summed weight of all segmentations of the text after it."""
        return self._sums(self.src, self.dst, self._ends()[1][self.src] - self.src, self.last, weight)


def lattices(vocab: Vocabulary, words: list[str]) -> Lattices:
    """The lattices of ``words``, each of 1 to MAX_UNIT characters."""
    # One character between two words makes a character's place in the text the number of its node.
    code = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    last = np.cumsum(length) - 1
    start, end, piece = vocab.matches(code)
    alone = np.ones(len(code), bool)
    alone[last] = False
    alone[start[end - start == 1]] = False
    other = np.flatnonzero(alone)
    return Lattices(last - length + 1, last, np.concatenate([start, other]), np.concatenate([end, other + 1]),
                    np.concatenate([piece, np.full(len(other), vocab.size)]))
