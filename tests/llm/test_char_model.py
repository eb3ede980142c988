"""The gram model against one worked out with plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from thermocell.llm import char_model, quality

SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_text(seed: int, letters: str, count: int = 60) -> str:
    rng = random.Random(seed)
    parts = [a + b for a in letters[:4] for b in letters[4:]]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(count))


def plain_model(trusted: list[str], judged: list[str]):
    """P(last character | the three before) by recursion over counts in dictionaries."""
    size = char_model.ORDER

    def cut(text: str) -> list[str]:
        return [("   " + text)[i : i + size] for i in range(len(text))]

    counts = {size: Counter(g for text in trusted for g in cut(text))}
    for order in range(size - 1, 0, -1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    symbols = {gram[-1] for text in trusted + judged for gram in cut(text)}
    discounts, totals, spare = {}, defaultdict(int), defaultdict(float)
    for order, found in counts.items():
        one, two, three, four = (max(sum(n == k for n in found.values()), 1) for k in (1, 2, 3, 4))
        y = one / (one + 2 * two)
        raw = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
        discounts[order] = [0.0] + [min(max(d, 0.1), k) for k, d in enumerate(raw, 1)]
        for gram, n in found.items():
            totals[order, gram[:-1]] += n
            spare[order, gram[:-1]] += discounts[order][min(n, 3)]

    def probability(gram: str) -> float:
        if not gram:
            return 1 / len(symbols)
        order, key = len(gram), (len(gram), gram[:-1])
        if not totals[key]:
            return probability(gram[1:])
        n = counts[order][gram]
        return (n - discounts[order][min(n, 3)] + spare[key] * probability(gram[1:])) / totals[key]

    return lambda text: -sum(math.log(probability(g)) for g in cut(text)) / len(text)


@pytest.mark.parametrize("most", [10_000, 150])
def test_losses_equal_plain_model(spark, most):
    trusted = [made_up_text(i, "abcdefghij") for i in range(8)] + [made_up_text(i, "бвгдаеиоуя") for i in range(8)]
    judged = [made_up_text(50, "abcdefghij"), made_up_text(51, "бвгдаеиоуя"), "漢字", "x", made_up_text(52, "jihgfedcba")]
    texts = trusted + judged
    rows = [(i, text, "en", "s") for i, text in enumerate(texts)] + [(100, None, None, None), (101, "", "en", "s")]
    rows += [rows[16]] * 2  # repeated rows
    docs = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in range(16)], "doc_id long")
    log_p = char_model.log_probabilities(quality.gram_counts(docs, ids)).cache()
    assert (log_p.count() > 3 * most) == (most == 150)
    found = quality.losses(docs, log_p, frozenset(), most).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    loss = plain_model(trusted, judged)
    for row in found:
        expected = loss(texts[row.doc_id]) if row.doc_id < 100 else None
        assert row.loss == (expected if expected is None else pytest.approx(expected, rel=1e-9))


def test_other_scripts_are_judged_by_their_own_text(spark):
    texts = [made_up_text(i, "бвгдаеиоуя", 200) for i in range(31)]
    texts.append("".join(random.Random(1).choices("бвгдаеиоуя", k=2000)))  # the same letters in no order
    docs = spark.createDataFrame([(i, text, "ru", "s") for i, text in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    assert {r.doc_id for r in quality.judge(docs, labels).collect() if not r.accepted} == {31}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(docs, labels).count() == 0
    one = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert [r.accepted for r in quality.judge(one, labels).collect()] == [True]
