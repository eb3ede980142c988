"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from thermocell.llm import collocations


def _pieces(text):
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", small)]


def _expected(docs, max_words, least, absorbed, best):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for words in _pieces(text):
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    rows = {}
    for (lang, words), a in candidates.items():
        inside = [
            b for (other, longer), b in candidates.items()
            if other == lang and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ]
        if any(100 * b >= absorbed * a for b in inside):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in rows.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1)
    }


def _mined(spark, docs, **options):
    frame = spark.createDataFrame([(t, lang, 7) for t, lang in docs], "text string, lang string, position int")
    return {tuple(r) for r in collocations.collocations(frame.repartition(3), **options).collect()}


def _documents():
    rng = random.Random(3)
    words = ["New", "york", "new", "Été", "sand", "storm", "a", "b", "\x00", "日本"]
    joints = [" "] * 12 + ["\t ", ". ", ",", "\n", "! ", " ; "]
    docs = []
    for i in range(150):
        parts = [w for _ in range(rng.randint(0, 40)) for w in (rng.choice(words), rng.choice(joints))]
        docs.append(("".join(parts), rng.choice(["en", "fr", None])))
    same = "the same line, the same line again"
    return [*docs, (None, "en"), ("", None), (" . ", "fr"), ("word", "de"), *[(same, "en")] * 30, ("up and " * 20_000, "en")]


def test_equals_plain_count(spark):
    docs = _documents()
    for max_words, best in ((3, 2000), (4, 10)):
        expected = _expected(docs, max_words, 10, 50, best)
        assert len(expected) > 20
        assert _mined(spark, docs, max_words=max_words, best=best) == expected


def test_equal_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(collocations.tables, "broadcast_if_small", lambda df: df)
    docs = _documents()[:100]
    assert _mined(spark, docs, least=3) == _expected(docs, 3, 3, 50, 2000)


def test_scores_of_large_counts_are_exact(spark):
    row = "select 9999999967L a, 9999999971L l, 9999999973L r"
    found = spark.sql(row).select(collocations.phrase_score()).first()[0]
    assert found == 1_000_000 * 9999999967**2 // (9999999971 * 9999999973)


def test_empty_table(spark):
    assert _mined(spark, []) == set()


def test_sorted_relations_are_merged_as_they_lie(spark, tmp_path):
    path, tables = str(tmp_path), collocations.tables
    name = tables.bucketed_table(spark, path, "doc BIGINT, position INT, id BIGINT", "doc", ["doc", "position"], 4)
    rows = spark.range(1000).selectExpr("id % 50 as doc", "cast(id div 50 as int) as position", "id")
    rows.repartition(4, "doc").write.insertInto(name)
    spark.catalog.refreshTable(name)
    with tables.merging_buckets(spark):
        pairs = collocations._adjacent(spark.table(name))
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert pairs.count() == 950
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_words_know_the_next_one(spark):
    texts = spark.createDataFrame([(1, "en", "New\t York,  NEW sand"), (2, "en", "\u00c9t\u00e9 A")], "doc long, lang string, text string")
    got = {(r.doc, r.phrase, r.following) for r in collocations._tokens(texts).collect()}
    mark = collocations.MARK
    assert got == {(1, "new", "york"), (1, "york", mark), (1, "new", "sand"), (1, "sand", None), (2, "\u00c9t\u00e9", "a"), (2, "a", None)}
