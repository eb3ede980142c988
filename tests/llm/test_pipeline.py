"""All pipeline stages on a small made-up corpus, and on an empty one."""

from __future__ import annotations

import random

import corpus_pipeline


def _words(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice("stone river cloud window garden letter table winter summer bread".split()) + str(rng.randint(0, 99)) for _ in range(count))


def _folder(spark, tmp_path, rows, item):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents")
    labels = [(r[0], 1, 0) for r in rows if r[0] < 60]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark")
    return str(tmp_path)


def test_stages_take_out_what_they_should(spark, tmp_path):
    item, footer = _words("item", 30), "A footer that all of these sites share."
    texts = [f"{_words(i, 120)}\n{footer}" for i in range(80)]
    texts += [texts[3], "%& $$ #! " * 60, f"{_words(500, 50)} {item} {_words(501, 50)}", None, ""]
    rows = [(i, t, "en", f"site{i % 9}", len(t or "")) for i, t in enumerate(texts)]
    folder = _folder(spark, tmp_path, rows, item)
    docs = spark.read.parquet(f"{folder}/documents")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.tables.stored(stage(spark, docs, folder), "test_stage")
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name == "lines":
            assert docs.where(docs.text.contains(footer)).count() == 0
    clean = set(range(80))
    assert left["quality"] == left["lines"] == clean | {80, 82}
    assert left["near duplicates"] == clean | {82}
    assert left["decontamination"] == left["packing"] == clean
    assert docs.columns[:3] == ["doc_id", "start", "length"]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [], "")).count() == 0
