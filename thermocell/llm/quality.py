"""Quality by perplexity: text unlike the trusted texts of its language goes,
and so does text that repeats single words or holds toxic ones, which
perplexity finds usual."""

from __future__ import annotations

import operator
import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell.llm import tables
from thermocell.llm.char_model import grams, log_probabilities

# Share of a language's trusted documents below its threshold, and how many
# times that perplexity a document may have.
QUANTILE = 0.99
TOLERANCE = 1.5
# A document's loss is averaged with so many characters of its language's
# median loss: a few characters alone prove nothing.
PRIOR_CHARS = 50
COUNTED_TOGETHER = 4_000_000
# Grams whose probabilities a task holds at a time (16 bytes each).
MOST_GRAMS = 8_000_000
LOSS_KEYS = "doc_id long, lang string, text_hash long, chars long"
WORD = re.compile(r"\w+")
# Share of words equal to the one before them from which a text is rejected, out
# of its words and so many more: a short text may say a word twice.
REPEATED = 0.1
PRIOR_WORDS = 20
# A word is toxic if at least so many documents labelled toxic hold it, so many
# for each other labelled one that does, and if it is so many times as frequent
# among them as among the others.
TOXIC_DOCUMENTS = 10
TOXIC_TO_CLEAN = 50
TOXIC_RATIO = 50


def trusted_ids(labels: DataFrame) -> DataFrame:
    """doc_id of the documents labelled as good text and not as toxic."""
    good = labels.where("quality = 1")
    if "toxic" in labels.columns:
        good = good.where("coalesce(toxic, 0) = 0")
    return tables.stored(good.select(F.col("doc_id").cast("long")).distinct(), "trusted")


def toxic_words(docs: DataFrame, labels: DataFrame) -> frozenset[str]:
    """Words typical of the documents that `labels` marks as toxic; none if it
    has no column for that."""
    if "toxic" not in labels.columns:
        return frozenset()
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = tables.stored(known.agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "toxic_labels")
    toxic, clean = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    all_toxic, all_clean = known.agg(toxic, clean).first()
    if not all_toxic or not all_clean:
        return frozenset()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(tables.broadcast_if_small(known), "doc_id")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))
    counts = texts.select("toxic", F.explode(words).alias("word")).where("word <> ''").groupBy("word").agg(toxic, clean)
    ratio = F.col("toxic") / all_toxic / ((F.col("clean") + 1) / all_clean)
    enough = F.greatest(F.lit(TOXIC_DOCUMENTS), F.col("clean") * TOXIC_TO_CLEAN)
    typical = counts.where((F.col("toxic") >= enough) & (ratio >= TOXIC_RATIO))
    return frozenset(row.word for row in typical.select("word").collect())


def gram_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(gram, n) of all 4-grams in `docs`: how often the trusted texts have each.

    Each task counts some texts at a time, so that only distinct grams are shuffled.
    """

    def count(batches):
        waiting: dict[bool, list[np.ndarray]] = {True: [], False: []}
        units = 0

        def rows():
            for known, parts in waiting.items():
                if parts:
                    found, times = np.unique(np.concatenate(parts), return_counts=True)
                    parts.clear()
                    columns = [pa.array(found), pa.array(times if known else np.zeros_like(times))]
                    yield pa.RecordBatch.from_arrays(columns, ["gram", "n"])

        for batch in batches:
            for text, known in zip(batch.column("text"), batch.column("known"), strict=True):
                waiting[known.as_py()].append(grams(text.as_py()))
                units += len(waiting[known.as_py()][-1])
                if units > COUNTED_TOGETHER:
                    yield from rows()
                    units = 0
        yield from rows()

    known = tables.broadcast_if_small(trusted).withColumn("known", F.lit(True))
    texts = docs.where("text <> ''").select(F.col("doc_id").cast("long"), "text").join(known, "doc_id", "left")
    rows = texts.select("text", F.coalesce("known", F.lit(False)).alias("known")).mapInArrow(count, "gram long, n long")
    return tables.stored(rows.groupBy("gram").agg(F.sum("n").alias("n")), "gram_counts")


def repeated_share(words: list[str]) -> float:
    """How much of a text only says the word before once more."""
    return sum(map(operator.eq, words, words[1:])) / (len(words) + PRIOR_WORDS)


def losses(docs: DataFrame, log_p: DataFrame, unwanted: frozenset[str], most: int = MOST_GRAMS) -> DataFrame:
    """(doc_id, lang, chars, loss, repeated, toxic): mean negative log
    probability of a character, null for a null or empty text, the share of
    repeated words, and whether one of the `unwanted` words occurs.

    `log_p` (gram, log_p) holds every gram of `docs`.  It is joined in shards
    of about `most` grams, each sent to all tasks: texts are never shuffled,
    and a text's loss is the sum of what the shards say.
    """
    context = docs.sparkSession.sparkContext
    columns = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.xxhash64("text").alias("text_hash"), "text"
    )
    shards = log_p.count() // most + 1
    parts = []
    for shard in range(shards):
        rows = log_p.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == shard).sort("gram").toArrow()
        # Words are looked at once, along with the first shard.
        model = context.broadcast((rows["gram"].to_numpy(), rows["log_p"].to_numpy(), unwanted, shard == 0))
        parts.append(columns.mapInArrow(_scorer(model), f"{LOSS_KEYS}, loss double, repeated double, toxic boolean"))
    together = reduce(DataFrame.union, parts).groupBy("doc_id", "lang", "text_hash", "chars")
    # Rows that are equal in all of these are summed as one and told apart again.
    copies = (F.count("*") / shards).cast("int")
    sums = together.agg(
        copies.alias("copies"),
        (F.sum("loss") / copies).alias("loss"),
        F.max("repeated").alias("repeated"),
        F.max("toxic").alias("toxic"),
    )
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select("doc_id", "lang", "chars", "loss", "repeated", "toxic")


def _scorer(model):
    def score(batches):
        known, log_p, toxic, with_words = model.value
        for batch in batches:
            found = []
            for value in batch.column("text"):  # one text's words at a time
                text = value.as_py() or ""
                words = WORD.findall(text.lower()) if with_words else []
                loss = -_sum_of_known(grams(text), known, log_p) / len(text) if text else None
                found.append((len(text), loss, repeated_share(words), not toxic.isdisjoint(words)))
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("doc_id", "lang", "text_hash")), *map(pa.array, columns, kinds)],
                ["doc_id", "lang", "text_hash", "chars", "loss", "repeated", "toxic"],
            )

    return score


def _sum_of_known(wanted: np.ndarray, known: np.ndarray, values: np.ndarray) -> float:
    """Sum of the values of all `wanted` that the sorted `known` holds."""
    if not len(known):
        return 0.0
    wanted = np.sort(wanted)  # neighbours are then found close together, in half the time
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return float(values[at] @ (known[at] == wanted))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, accepted) of every document.

    A character model is trained on all texts that `labels` (doc_id, quality,
    and toxic if known) marks as good and not as toxic.  A document is accepted up to 1.5 times the perplexity
    that 99 % of the trusted documents of its language don't exceed, unless a
    tenth of its words or more repeat the word before, or it holds a word
    typical of the documents labelled toxic.
    Languages without trusted documents, null among them, take the threshold
    of all trusted ones.  Null and empty texts have no perplexity and are
    rejected; without any trusted text, no perplexity is too high.  Every row
    of a repeated doc_id is judged; other columns are ignored.
    """
    trusted = trusted_ids(labels)
    log_p = tables.stored(log_probabilities(gram_counts(docs, trusted)), "gram_probabilities")
    scored = tables.stored(losses(docs, log_p, toxic_words(docs, labels)), "losses")
    known = scored.where("loss is not null").join(trusted, "doc_id", "left_semi")
    levels = F.percentile_approx("loss", F.array(F.lit(0.5), F.lit(QUANTILE)), F.lit(10_000)).alias("levels")
    overall = known.agg(levels).first()["levels"] or [0.0, 1e3]
    own = known.where("lang is not null").groupBy("lang").agg(levels)
    joined = scored.join(own, "lang", "left").withColumn(
        "levels", F.coalesce("levels", F.array(*map(F.lit, overall)))
    )
    usual, most = F.get("levels", F.lit(0)), F.get("levels", F.lit(1))
    loss = (F.col("loss") * F.col("chars") + usual * PRIOR_CHARS) / (F.col("chars") + PRIOR_CHARS)
    judged = joined.select(
        "doc_id", "lang", F.exp(loss).alias("perplexity"), (F.exp(most) * TOLERANCE).alias("threshold"), "repeated", "toxic"
    )
    usable = (F.col("perplexity") <= F.col("threshold")) & (F.col("repeated") < REPEATED) & ~F.col("toxic")
    return judged.withColumn("accepted", F.coalesce(usable, F.lit(False))).drop("repeated", "toxic")


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without those that `judge` rejects, with all their columns.
    Rows that share a doc_id go if one of them is rejected."""
    rejected = tables.stored(judge(docs, labels).where("not accepted").select("doc_id").distinct(), "rejected")
    return docs.join(tables.broadcast_if_small(rejected), "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of all documents."""
    return judge(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels"))
