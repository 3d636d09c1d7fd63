"""Secret scans, importance resampling and token alignment against brute-force versions, with odd rows.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import cProfile
import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorstate.llm import importance, token_alignment

DOCS = "doc_id long, text string, key string, rank long, row string"
WORDS = "river Stone lamp green window early market paper silver über garden morning bridge x9 yellow candle".split()


def docs(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1, "r") for i, t in rows], DOCS)


def prose(n: int, seed: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) for _ in range(n))


# ---------------------------------------------------------------- secrets

def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """The fixed forms by the plainest reading of their definition."""
    found = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end()))
    for kind, form, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(form, text) if len(m[0]) >= least]
    return sorted(found)


# ---------------------------------------------------------------- resampling

def brute_resampled(rows, target, percent=25):
    def runs(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return found, [zlib.crc32(x.encode()) % 10_000 for x in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]

    source, wanted = (Counter(b for t in ts for b in runs(t)[1]) for ts in ([t for _, t in rows], target))
    s, t = source.total(), wanted.total()
    out = []
    for key, text in rows:
        found, buckets = runs(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in buckets]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(found) >= 20])
    able = sorted((-r[3], r[0]) for r in out if r[4])
    rank = {key: i for i, (_, key) in enumerate(able[:len(able) * percent // 100], 1)}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in out}


@pytest.mark.parametrize("percent", [25, 0, 100])
def test_resampling_matches_brute_force(spark, percent):
    rows = [(i, prose(15 + i % 40, i % 97)) for i in range(400)] + [(900, None), (901, ""), (902, " !?\x7f "), (903, "word " * 50_000)]
    target = [prose(30, 1), "river river", None]
    found = importance.resampled(docs(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), percent=percent).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == brute_resampled(rows, target, percent)


def test_resampling_draws_as_many_repeated_rows_as_there_is_room_for(spark):
    rows = [(None, prose(30, 1))] * 6 + [(5, prose(30, 2))] * 6
    target = spark.createDataFrame([], "text string")
    ranks = sorted(r["rank"] for r in importance.resampled(docs(spark, rows), target, percent=75).collect() if r["rank"])
    assert ranks == list(range(1, 10))
    assert importance.resampled(docs(spark, []), target).count() == 0


def test_quickselect_finds_every_place(spark):
    own = random.Random(3)
    rows = [(own.randrange(8), own.choice([None, *range(40)])) for _ in range(120)]
    df = spark.createDataFrame(rows, "fall long, key long").cache()
    order = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    for k in (1, 2, 60, 119, 120):
        assert tuple(df.select(importance.place_of(df, k).alias("p")).first().p) == order[k - 1]


# ---------------------------------------------------------------- token alignment

def brute_aligned(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    every = []
    for key, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        raw_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        raw_b = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
            every.append((key, [], [], []))
            continue
        ends = [[sum(map(len, raw[:i + 1])) for i in range(len(raw))] for raw in (raw_a, raw_b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([i for i, e in zip(a, ends[0]) if lo < e <= hi], [i for i, e in zip(b, ends[1]) if lo < e <= hi])
                  for lo, hi in zip([0, *cuts], cuts)]
        every.append((key, a, b, groups))
    count = Counter(p for *_, groups in every for p in {(x, y) for g in groups for x in g[0] for y in g[1]})
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    out = []
    for key, a, b, groups in every:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((key, len(a), len(b), len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
                    sha256(text.encode()).hexdigest() if a else ""))
    return sorted(out, key=str)


@pytest.mark.parametrize("most_sent", [500_000, 40])
def test_alignment_matches_brute_force(spark, monkeypatch, most_sent):
    monkeypatch.setattr(token_alignment, "MOST_SENT", most_sent)
    texts = [prose(40, i) for i in range(20)] + [
        None, "", " ", "a ", " a", "  a  b\n\n  c ", "日本語 text 漢字", "a▁b", "<|endoftext|> <s> </s>", "é\t x\r\n  y", "aaaa" * 40 + " " * 30 + "=" * 70,
        "same same", "same same", "emoji 🙂🙃 end"]
    rows = [*enumerate(texts), (3, "repeated id"), (None, "no id")]
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    tokens = token_alignment.byte_level_tokens(f"{folder}/byte_bpe_50k.json")
    assert sorted(map(tuple, token_alignment.aligned(docs(spark, rows), tokens, model).collect()), key=str) == brute_aligned(rows)
    if most_sent > 40:
        assert token_alignment.aligned(docs(spark, []), tokens, model).count() == 0
        long = token_alignment.aligned(docs(spark, [(1, "ab" * 100_000)]), tokens, model).select(F.col("n_a") > 0).first()
        assert long[0]


def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return token_alignment.Aligner(token_alignment.byte_level_tokens(f"{folder}/byte_bpe_50k.json"), file.read())


def test_alignment_takes_no_step_for_each_token():
    own = random.Random(5)
    text = " ".join("".join(own.choices("abcdefghij", k=300)) for _ in range(100))
    found = aligner()
    found.aligned(["set up"])
    with cProfile.Profile() as profile:
        ((n_a, n_b, n_groups, *_),) = found.aligned([text])
    assert n_groups > 3_000
    assert sum(call.callcount for call in profile.getstats()) < n_groups


def test_groups_of_any_length_are_linked_alike(monkeypatch):
    texts = [prose(40, 1), "日本語 text 漢字", "aaaa" * 40 + " " * 30 + "=" * 70, None, "emoji 🙂🙃 end", "same same"]
    listed = aligner().aligned(texts)
    monkeypatch.setattr(token_alignment, "LONGEST_LISTED", 0)
    for one, other in zip(listed, aligner().aligned(texts), strict=True):
        assert (one and [np.array(x).tolist() for x in one]) == (other and [np.array(x).tolist() for x in other])
