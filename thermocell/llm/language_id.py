"""Language identification: known words first, then ever shorter letter groups."""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocell.llm import tables

UNKNOWN = "und"
# Labelled documents per language that the model is fitted on (those whose
# hashed ids come first); all their words are learnt.
DOCUMENTS = 5000
# Groups that the documents of a language are chosen in, so that a language with
# most of the documents keeps more than one task busy.
GROUPS = 50
LONGEST = 4
MEMO_WORDS = 300_000
LETTERS = regex.compile(r"\p{L}+").findall


def letter_groups(word: str, length: int) -> list[str]:
    """All groups of `length` characters of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


class LanguageModel:
    """Log frequencies of words and letter groups per language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        """counts: occurrences of each word, by language."""
        self.languages = sorted(counts)
        tallies = [counts, *({lang: defaultdict(int) for lang in counts} for _ in range(LONGEST))]
        for lang, words in counts.items():
            for word, n in words.items():
                for length in range(1, LONGEST + 1):
                    tally = tallies[length][lang]
                    for group in letter_groups(word, length):
                        tally[group] += n
        # By length, words at 0: each group's row in the log frequencies per language.
        self.rows: list[dict[str, int]] = []
        logs = [np.zeros((0, len(self.languages)), dtype=np.float32)]
        for tally in tallies:
            rows, own = self._log_frequencies(tally)
            before = sum(map(len, logs))
            self.rows.append({group: before + row for group, row in rows.items()})
            logs.append(own)
        self.logs = np.concatenate(logs)

    def _log_frequencies(self, tally: dict[str, dict[str, int]]) -> tuple[dict[str, int], np.ndarray]:
        rows = {group: i for i, group in enumerate(dict.fromkeys(g for own in tally.values() for g in own))}
        seen = np.full((len(rows), len(self.languages)), 0.5)
        for column, lang in enumerate(self.languages):
            own = tally[lang]
            seen[[rows[g] for g in own], column] += np.fromiter(own.values(), dtype=np.float64, count=len(own))
        return rows, np.log(seen / seen.sum(axis=0)).astype(np.float32)

    def rows_of(self, word: str) -> list[int]:
        """The row of a known word, else those of its longest known letter groups."""
        row = self.rows[0].get(word)
        if row is not None:
            return [row]
        for length in range(LONGEST, 0, -1):
            known = self.rows[length]
            found = [known[group] for group in letter_groups(word, length) if group in known]
            if found:
                return found
        return []


class Predictor:
    """Scores whole texts, remembering the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows = np.zeros((MEMO_WORDS, len(model.languages)), dtype=np.float32)
        self.memo: dict[str, int] = {}
        self.used = 0

    def _learn(self, pieces: set[str]) -> None:
        """Sum up the words of each new piece, each by the mean of its rows.
        Pieces without letters share row 0, which stays zero."""
        rows, weights, starts = [], [], []
        first = self.used + 1
        for piece in pieces:
            own = [found for word in LETTERS(piece) if (found := self.model.rows_of(word))]
            if own:
                self.used += 1
                starts.append(len(rows))
                for found in own:
                    rows += found
                    weights += [1 / len(found)] * len(found)
            self.memo[piece] = self.used if own else 0
        if not starts:
            return
        while self.used >= len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        logs = self.model.logs[rows] * np.array(weights, dtype=np.float32)[:, None]
        self.rows[first : self.used + 1] = np.add.reduceat(logs, starts)

    def predict(self, text: str | None) -> tuple[str, float]:
        pieces = text.lower().split() if text else []
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
            self.used, self.rows = 0, self.rows[:MEMO_WORDS]
        self._learn(set(pieces).difference(self.memo))
        found = np.fromiter(map(self.memo.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        if not self.model.languages or not (found.any() or LETTERS(text or "")):
            return UNKNOWN, 0.0
        logs = self.rows[found].sum(axis=0, dtype=np.float64)
        best = int(logs.argmax())
        return self.model.languages[best], float(1 / np.exp(np.maximum(logs - logs[best], -700)).sum())


_PREDICTORS: dict[str, Predictor] = {}


def _predictor(key: str, sent) -> Predictor:
    """One predictor for all tasks of a worker process, with what it has learnt."""
    if key not in _PREDICTORS:
        _PREDICTORS.clear()
        _PREDICTORS[key] = Predictor(sent.value)
    return _PREDICTORS[key]


def fit(docs: DataFrame) -> LanguageModel:
    """Fit on labelled documents (doc_id, text, lang): the words of at most
    DOCUMENTS per language come to the driver."""
    labelled = docs.where("lang is not null and text is not null")
    hashed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    within = Window.partitionBy("lang", F.pmod("hash", F.lit(GROUPS))).orderBy("hash", "doc_id")
    chosen = hashed.withColumn("place", F.row_number().over(within)).where(F.col("place") <= DOCUMENTS // GROUPS)
    chosen = tables.stored(chosen.select("doc_id"), "language_sample")
    texts = labelled.join(tables.broadcast_if_small(chosen), "doc_id", "left_semi")
    words = texts.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts: dict[str, dict[str, int]] = {}
    for batch in words.groupBy("lang", "word").count().toArrow().to_batches():
        for lang, word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            counts.setdefault(lang, {})[word] = n
    return LanguageModel(counts)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; score is the
    probability of the predicted language against the others.

    A text that is null, empty or without letters gets `und` and 0, as does
    every text if the model has learnt no language.  Letters that no language
    has taught leave all languages equally likely; the first one is named.  Repeated rows are
    predicted each; other columns, a lang among them, are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    key = uuid.uuid4().hex

    def run(batches):
        predictor = _predictor(key, sent)
        for batch in batches:
            found = [predictor.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents; a third of them by id never teach."""
    docs = tables.read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    predicted = predict_languages(docs, fit(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
