"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, as it keeps them; the last one returns packed pieces.  Between stages
the documents are written to the shared state folder, so that a stage that
fails can start again from what the one before it has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocell.llm import decontamination, line_dedup, packing, quality, simhash, tables


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    return quality.accepted_documents(docs, tables.read(spark, data_dir, "labels"))


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return line_dedup.without_shared_lines(docs).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_leaks(docs, tables.read(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_text),
    ("lines", own_lines),
    ("near duplicates", one_of_each),
    ("decontamination", unseen_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
