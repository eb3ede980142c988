"""Token counts per document, without encoding every word of it."""

from __future__ import annotations

import functools
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell.llm import tables
from thermocell.llm.bpe import TokenCounter, read_spec, whole_tokens

COUNTS = "doc_id long, n_bytes long, n_tokens long"


@functools.lru_cache(maxsize=1)
def _counter(spec: str, whole: frozenset[str]) -> TokenCounter:
    """One counter for all tasks of a worker process, with what it has learnt."""
    return TokenCounter(spec, whole)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document's whole text.

    `tokenizer_file` is a byte-level BPE in `tokenizers` JSON form, read on
    the driver only.  Which of its strings are whole tokens is proved there
    once and sent along: two constants of a few MB whatever the corpus.
    Counts are the library's own, without added special tokens; a special
    string inside a text counts one.  A null or empty text has 0 bytes and 0
    tokens; repeated rows are counted each; other columns are ignored.
    """
    spec = read_spec(tokenizer_file)
    constants = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(spec)))

    def count(batches):
        counter = _counter(*constants.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()),
                    pa.array([counter.count(t) for t in texts], pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTS)


def document_token_counts(
    spark: SparkSession, data_dir: str, context: int = 512, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token counts of all documents, and whether each exceeds a context window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(tables.read(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
