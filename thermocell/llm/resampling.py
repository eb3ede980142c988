"""Drawing documents that resemble a target collection, by importance weights.

Hashed word features are counted in the whole corpus and in the target texts.
A document's weight sums up how much more frequent its features are in the
target; with Gumbel noise added, the highest scores are a draw without
replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell.llm import tables

BUCKETS = 10_000
# Longest run of words that makes a feature.
MAX_WORDS = 1
# Share of the eligible documents to draw, in percent, and who is eligible.
PERCENT = 10
LEAST_WORDS = 20
SEED = "2024"
# Bytes of text that are searched in one pass, and words a task remembers.
TOGETHER = 4_000_000
MEMO_WORDS = 500_000

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SMALL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SENTINEL = b"\n"


class _Checksums(dict):
    """CRC-32 of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        self[word] = found = zlib.crc32(word)
        return found


def features(texts: list[bytes], checksums: dict, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: the place in `texts` and the bucket of each
    run, found in one pass over all texts.

    The texts are joined by a sentinel that no word holds.  Where each word
    starts tells its text, and runs whose words lie in different texts go.
    """
    joined = SENTINEL.join(texts).translate(SMALL)
    ends = np.cumsum([len(t) + len(SENTINEL) for t in texts])
    matches = list(WORD.finditer(joined))
    words = [m.group() for m in matches]
    starts = np.fromiter((m.start() for m in matches), np.int64, len(matches))
    texts_of = np.searchsorted(ends, starts, side="right")
    sums = list(map(checksums.__getitem__, words))
    yield texts_of, np.array(sums, dtype=np.int64) % BUCKETS
    for more in range(1, max_words):
        sums = [zlib.crc32(b" " + word, so_far) for so_far, word in zip(sums, words[more:], strict=False)]
        within = texts_of[: len(sums)] == texts_of[more:]
        yield texts_of[: len(sums)][within], np.array(sums, dtype=np.int64)[within] % BUCKETS


def _groups(column: pa.ChunkedArray | pa.Array) -> Iterator[list[bytes]]:
    """The texts of a column as UTF-8, null ones empty, in groups of bounded size."""
    group, size = [], 0
    for value in column.cast(pa.binary()):
        data = value.as_py() or b""
        group.append(data)
        size += len(data)
        if size > TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS) -> np.ndarray:
    """How many features of all `texts` fall into each bucket.

    Each task adds up its share; only sums per bucket reach the driver.
    """

    def count(batches):
        total, checksums = np.zeros(BUCKETS, dtype=np.int64), _Checksums()
        for batch in batches:
            for group in _groups(batch.column("text")):
                for _, buckets in features(group, checksums, max_words):
                    total += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    sums = texts.select("text").where("text <> ''").mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in sums.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the
    target to that in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in pairs], dtype=np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, max_words: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row."""
    model = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        gain, checksums = model.value, _Checksums()
        for batch in batches:
            at = 0
            for group in _groups(batch.column("text")):
                words = found = weights = np.zeros(len(group), dtype=np.int64)
                for i, (texts_of, buckets) in enumerate(features(group, checksums, max_words)):
                    n = np.bincount(texts_of, minlength=len(group))
                    words = n if i == 0 else words
                    found = found + n
                    # Sums of doubles are exact here: they stay far below 2 ** 53.
                    weights = weights + np.bincount(texts_of, gain[buckets], len(group)).astype(np.int64)
                ids = batch.column("doc_id").slice(at, len(group))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(words), pa.array(found), pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"]
                )
                at += len(group)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: str = SEED) -> Column:
    """Thousandths of a Gumbel variate that depends on `seed` and doc_id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
    max_words: int = MAX_WORDS, seed: str = SEED,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of `docs`; the
    `percent` of the eligible ones that resemble `target` most have a rank.

    Words are runs of ASCII letters (capitals made small), digits and all
    other characters; features are runs of up to `max_words` of them.  A
    document with fewer than `least_words` words is never drawn.  Equal
    scores go to the smaller doc_id.  Null and empty texts have no features
    and weight 0; without target texts the corpus is compared with an even
    spread; repeated rows are weighed and ranked each; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, max_words), bucket_counts(target, max_words))
    scored = _weighed(docs, gains, max_words).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = tables.stored(scored, "weights")  # sorting reads it twice
    # Sorted over all tasks; the new id holds a row's task and its place there.
    ordered = scored.withColumn("eligible", F.col("n_words") >= least_words).orderBy(
        F.desc("eligible"), F.desc("score"), "doc_id"
    )
    placed = tables.stored(ordered.withColumn("place", F.monotonically_increasing_id()), "scores")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible"))
    before, able, ahead = [], 0, 0
    for row in sorted(sizes.collect()):  # one row for each task of the sort
        before.append((row["part"], ahead))
        ahead += row["n"]
        able += row["eligible"]
    starts = docs.sparkSession.createDataFrame(before, "part long, ahead long")
    rank = F.col("ahead") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(starts), "part")
        .select(
            "doc_id", "n_features", "weight", "score", F.when(rank <= able * percent // 100, rank).alias("rank")
        )
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    return resample(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
