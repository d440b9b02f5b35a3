"""Importance resampling against a direct computation. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import importance_resampling as I

SCHEMA = "doc_id long, text string, weight double, rank string"


def features(text, longest):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def by_hand(rows, target, longest, percent):
    docs = [(i, *features(t, longest)) for i, t, *_ in rows]
    raw = Counter(b for *_, found in docs for b in found)
    wanted = Counter(b for t in target for b in features(t, longest)[1])
    s_all, t_all = sum(raw.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((raw[b] + 1) * (t_all + 10000))))
    out = []
    for i, n_words, found in docs:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    best = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {id(r): n for n, r in enumerate(best[: percent * len(best) // 100], 1)}
    return [(*r, ranks.get(id(r))) for r in out]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = "alpha Beta gamma7 straße 漢字 ÉCOLE it's a-b x\x7fy 42".split(" ")
    texts = [" ".join(rng.choices(words[: rng.randint(2, 10)], k=rng.randint(0, 90))) for _ in range(200)]
    texts += [None, "", " .,; ", "word " * 50_000, "x" * 2_500_000]
    return [(i * 3, t, 0.5, "r") for i, t in enumerate(texts)] + [(None, "no id " * 20, None, None)]


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 50)])
def test_ranks_match_direct_computation(spark, rows, longest, percent):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    target = ["Beta beta 42", None, "alpha straße " * 30]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    out = I.resampling_ranks(docs, benchmark, percent=percent, longest_run=longest)
    assert out.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(map(repr, by_hand(rows, target, longest, percent)))


def test_drawn_documents_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    none = docs.where("false")
    drawn = I.resample(docs, none.select("text"), percent=100)
    assert drawn.columns == docs.columns
    assert drawn.count() == sum(features(t, 1)[0] >= 20 for _, t, *_ in rows)
    assert I.resampling_ranks(none, docs).count() == 0


def test_runs_across_pieces_of_a_long_text(monkeypatch):
    text = "one two  three four five six seven" * 20
    whole = I.feature_buckets(text.encode(), 3, 10000)
    monkeypatch.setattr(I, "PIECE_BYTES", 7)
    n_words, buckets = I.feature_buckets(text.encode(), 3, 10000)
    assert n_words == whole[0] and np.array_equal(np.sort(buckets), np.sort(whole[1]))
