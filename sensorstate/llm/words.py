"""Words and word shingles of whole texts, as hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def shingle_hashes(raw: bytes, width: int) -> np.ndarray:
    """XXH64 of each run of ``width`` words, joined by one space, with A-Z as a-z.

    Words are runs of anything but ASCII white space.  Fewer words than ``width`` give one
    hash, of them all; no word gives none.
    """
    words = raw.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(width, len(words))
    starts = (ends - lengths)[:len(words) - width + 1].tolist()
    spans = zip(starts, ends[width - 1:].tolist(), strict=True)
    return np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(starts))


def word_spans(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the start and end of each word."""
    blank = np.concatenate([[True], SPACES[np.frombuffer(raw, np.uint8)], [True]])
    turns = np.flatnonzero(blank[1:] != blank[:-1])
    return turns[::2], turns[1::2]
