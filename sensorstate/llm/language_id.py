"""Language identification with segmentation-marginalised piece unigrams.

Each language has its own probabilities for the pieces of one fixed public vocabulary.  A
word's probability under a language is the sum over all its segmentations, by the forward
algorithm; a text's is the product over its words.

Only letters count: texts are lower-cased and cut into runs of letters.  A null text and one
without a letter give language ``und`` and score 0.  Equal scores go to the language that
sorts first.  An empty training set gives ``und`` throughout.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorstate.llm.lattice import SPACE, UNKNOWN, Vocabulary, cut, lattices
from sensorstate.llm.shared import slices, texts_in_small_batches, tidy

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
# Words whose scores a Python process keeps; later ones are scored again in each batch.
KEPT_WORDS = 150_000
# Words whose lattices are built at a time, and characters of text that are scored at a time.
AT_ONCE = 5_000
SLICE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and piece probabilities with one column for each of them."""

    vocab: Vocabulary
    languages: tuple[str, ...]
    weights: np.ndarray


def _units(text: str) -> list[str]:
    words = LETTERS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    # The pattern also finds signs for numbers, such as fractions and raised digits.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def _parts(word: str) -> list[str]:
    return cut(SPACE + word)


def _piece_counts(vocab: Vocabulary, words: Counter) -> np.ndarray:
    """Expected piece counts over all segmentations of the counted words, each weighted by rank."""
    parts: Counter = Counter()
    for word, n in words.items():
        for part in _parts(word):
            parts[part] += n
    units, times, total = list(parts), np.fromiter(parts.values(), float, len(parts)), np.zeros(vocab.size + 1)
    for i in range(0, len(units), AT_ONCE):
        net = lattices(vocab, units[i:i + AT_ONCE])
        p = vocab.rank_probabilities()[net.piece]
        before, after, size = net.forward(p), net.backward(p), net.last - net.first + 1
        each = np.repeat(times[i:i + AT_ONCE] / after[net.first], size)
        total += np.bincount(net.piece, before[net.src] * p * after[net.dst] * each[net.src], len(total))
    return total[:vocab.size]


def train(labelled: DataFrame, vocab: Vocabulary, text: str = "text", lang: str = "lang",
          key: str = "doc_id", most_per_language: int = 1500, smoothing: float = 0.05) -> LanguageModel:
    """Learn piece probabilities from at most ``most_per_language`` texts of each language.

    Rows without a text or language are left out.  The sample is fixed by the hash of ``key``.
    What reaches the driver is one count for each language and piece.
    """
    rows = (texts_in_small_batches(labelled)
            .select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"), F.xxhash64(key).alias("hash"))
            .where("text IS NOT NULL AND lang IS NOT NULL"))
    # Hashes are spread evenly, so this share of a language's rows holds its smallest ones, and
    # ranking them moves no other text.  There is one share for each language of the model.
    enough = rows.groupBy("lang").agg((F.lit(1.2 * most_per_language + 200) / F.count("*")).alias("share"))
    near = rows.join(F.broadcast(enough), "lang").where(F.col("hash") / 2.0**64 + 0.5 <= F.col("share"))
    rank = Window.partitionBy("lang").orderBy("hash", "key")
    sample = near.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= most_per_language).select("lang", "text")

    sent = labelled.sparkSession.sparkContext.broadcast(vocab)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                words: Counter = Counter()
                for t in texts:
                    words.update(_units(t))
                if words:
                    n = _piece_counts(sent.value, words)
                    piece = np.flatnonzero(n)
                    yield pd.DataFrame({"lang": name, "piece": piece, "n": n[piece]})

    rows = (sample.mapInPandas(tidy(count), "lang string, piece int, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    names = tuple(sorted({r.lang for r in rows}))
    weights = np.full((vocab.size + 1, len(names)), smoothing)
    column = {name: i for i, name in enumerate(names)}
    for r in rows:
        weights[r.piece, column[r.lang]] += r.n
    weights[vocab.size] = 0
    weights /= np.maximum(weights.sum(0), 1e-9)
    weights[vocab.size] = UNKNOWN
    return LanguageModel(vocab, names, weights)


class _Scorer:
    """Log-probabilities of texts; remembers the words it has scored.

    It is broadcast, and a Python worker keeps broadcast objects from task to task.
    """

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.known = np.zeros((0, len(model.languages)))

    def _score(self, words: list[str]) -> np.ndarray:
        return np.vstack([self._part(words[i:i + AT_ONCE]) for i in range(0, len(words), AT_ONCE)])

    def _part(self, words: list[str]) -> np.ndarray:
        parts = [_parts(w) for w in words]
        net = lattices(self.model.vocab, [p for ps in parts for p in ps])
        sums = np.log(np.maximum(net.forward(self.model.weights[net.piece])[net.last], 1e-300))
        return np.add.reduceat(sums, np.cumsum([0, *map(len, parts[:-1])]))

    def texts(self, texts: list[str | None]) -> np.ndarray:
        """One row for each text; NaN where it has no letter."""
        words = [_units(t) if t else [] for t in texts]
        rows = self.rows
        new = [w for w in dict.fromkeys(w for ws in words for w in ws) if w not in rows]
        known = self.known
        if new:
            known = np.vstack([known, self._score(new)])
            at = dict(zip(new, range(len(self.known), len(known)), strict=True))
            if len(known) <= KEPT_WORDS:
                self.known = known
                rows.update(at)
            else:
                rows = _Either(rows, at)
        out = np.full((len(texts), len(self.model.languages)), np.nan)
        for i, ws in enumerate(words):
            if ws:
                out[i] = known[[rows[w] for w in ws]].sum(0)
        return out


class _Either(dict):
    """Looks a key up in ``rows`` where this dictionary lacks it."""

    def __init__(self, rows: dict, more: dict):
        super().__init__(more)
        self.rows = rows

    def __missing__(self, key):
        return self.rows[key]


def identify(texts: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, its posterior probability, for each row."""
    sent = texts.sparkSession.sparkContext.broadcast(_Scorer(model))
    columns = [F.col(c) for c in keep]
    schema = texts.select(*columns).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = sent.value
        names = np.array([*scorer.model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            got = batch.drop(columns="__text")
            texts = batch["__text"].tolist()
            logs = np.vstack([scorer.texts(texts[a:b]) for a, b in slices((len(t or "") for t in texts), SLICE)])
            known = ~np.isnan(logs).any(1) if logs.shape[1] else np.zeros(len(logs), bool)
            best, score = np.full(len(logs), len(names) - 1), np.zeros(len(logs))
            if known.any():
                best[known] = logs[known].argmax(1)
                score[known] = 1 / np.exp(logs[known] - logs[known].max(1, keepdims=True)).sum(1)
            yield got.assign(lang_pred=names[best], score=score)

    return texts_in_small_batches(texts).select(*columns, F.col(text).alias("__text")).mapInPandas(tidy(run), schema)
