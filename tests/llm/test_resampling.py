"""Importance resampling against a plain computation, one word at a time."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from thermocell.llm import resampling


def _buckets(text, max_words):
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % resampling.BUCKETS for r in runs]


def _expected(docs, target, percent, least_words, max_words):
    found = {i: _buckets(t, max_words) for i, t in docs}
    corpus = Counter(b for _, bs in found.values() for b in bs)
    wanted = Counter(b for t in target for b in _buckets(t, max_words)[1])
    n, m = sum(corpus.values()) + resampling.BUCKETS, sum(wanted.values()) + resampling.BUCKETS
    rows = {}
    for i, (words, bs) in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * n / ((corpus[b] + 1) * m))) for b in bs)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words]
    able = sorted((i for i in rows if rows[i][3] >= least_words), key=lambda i: (-rows[i][2], i))
    ranks = {i: r for r, i in enumerate(able[: len(able) * percent // 100], 1)}
    return {i: (*row[:3], ranks.get(i)) for i, row in rows.items()}


def _texts(seed, count):
    rng = random.Random(seed)
    words = ["Cat", "dog", "x-ray", "été", "ÉTÉ", "42", "b\x00c", "日本", "it's", "\n", "  ", "run"]
    return [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(count)]


def _drawn(spark, docs, target, **options):
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(frame, goal, **options).collect()
    return {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found}


def test_equals_plain_computation(spark):
    docs = list(enumerate([None, "", "one", *_texts(1, 200), "dog " * 30_000]))
    target = [None, *_texts(2, 20)]
    for max_words, percent in ((1, 10), (3, 35)):
        expected = _expected(docs, target, percent, 20, max_words)
        assert _drawn(spark, docs, target, percent=percent, max_words=max_words) == expected


def test_texts_searched_together_do_not_mix():
    alone = [list(resampling.features([t], resampling._Checksums(), 3)) for t in (b"a b", b"", b"c", b"d e f")]
    together = list(resampling.features([b"a b", b"", b"c", b"d e f"], resampling._Checksums(), 3))
    for n in range(3):
        assert together[n][1].tolist() == [b for text in alone for b in text[n][1].tolist()]
    assert together[1][0].tolist() == [0, 3, 3]


def test_without_documents_or_target(spark):
    assert _drawn(spark, [], ["a b"]) == {}
    assert set(_drawn(spark, [(1, "a b"), (2, None)], [], least_words=1, percent=100)) == {1, 2}
