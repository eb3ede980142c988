"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocell.llm import tables
from thermocell.llm.bpe import WordIds, read_spec
from thermocell.llm.patterns import packing_plan

SEQUENCE = 2048
# Lengths are planned in steps of so many tokens.
STEP = 16
# Pieces that are numbered together in one task.
NUMBERED_TOGETHER = 50_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, sequence: int = SEQUENCE) -> DataFrame:
    """Token ids of each document, followed by `end_id`, cut to at most `sequence`.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens (ids of the whole document) and ids (little-endian
    unsigned 32-bit integers).  A document is cut only where it fills a whole
    sequence.  A null or empty text is `end_id` alone; repeated rows are
    encoded each; other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches):
        encoder = WordIds(spec.value)  # gone when the task ends, with all it has learnt
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, sequence):
                    piece = ids[4 * start : 4 * (start + sequence)]
                    rows.append((doc_id, start, len(piece) // 4, total, piece))
            if rows:
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def _runs(histogram: dict[int, int], sequence: int, step: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each size class go: (size, first rank, ranks,
    pieces per sequence, first sequence)."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[s] for s in sizes.tolist()], dtype=np.int64)
    runs, given, sequences = [], np.zeros_like(counts), 0
    for pattern, uses in packing_plan(sizes, counts, sequence // step):
        for i in np.flatnonzero(pattern):
            ranks = int(pattern[i]) * uses
            runs.append((int(sizes[i]), int(given[i]), ranks, int(pattern[i]), sequences))
            given[i] += ranks
        sequences += uses
    return runs


def pack(pieces: DataFrame, sequence: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """Add sequence_id and offset (the piece's place in its sequence) to pieces.

    `pieces` needs doc_id, start and length (1 to `sequence`), with no pair
    of doc_id and start twice; other columns are kept.  It is read more than
    once, so pass a stored table.  Only the histogram of lengths, at most
    `sequence` / `step` numbers, comes to the driver, which solves a
    cutting-stock problem on it.  The answer says how many pieces of which
    size class fill each sequence; the pieces, ranked within their class,
    then take their places.  An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    size = F.ceil(F.col("length") / step).cast("int")
    histogram = {r["size"]: r["count"] for r in pieces.groupBy(size.alias("size")).count().collect()}
    runs = spark.createDataFrame(
        _runs(histogram, sequence, step), "_size int, _first long, _ranks long, _each long, _sequence long"
    )
    # Ranks within a size class, which may hold any share of all pieces:
    # numbered in groups of bounded size, then shifted by the groups before.
    groups = max(1, sum(histogram.values()) // NUMBERED_TOGETHER)
    keyed = pieces.withColumns({"_size": size, "_group": F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))})
    before = Window.partitionBy("_size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        keyed.groupBy("_size", "_group")
        .count()
        .select("_size", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    )
    within = Window.partitionBy("_size", "_group").orderBy("doc_id", "start")
    ranked = (
        keyed.withColumn("_row", F.row_number().over(within) - 1)
        .join(shifts, ["_size", "_group"])
        .withColumn("_rank", F.col("_row") + F.col("_shift"))
    )
    # The runs are at most a few thousand rows: they follow from the histogram alone.
    placed = ranked.join(
        F.broadcast(runs.withColumnRenamed("_size", "_run_size")),
        (F.col("_size") == F.col("_run_size"))
        & (F.col("_rank") >= F.col("_first"))
        & (F.col("_rank") < F.col("_first") + F.col("_ranks")),
    ).withColumn("sequence_id", F.expr("_sequence + (_rank - _first) div _each"))
    ahead = Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        *pieces.columns,
        "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents with the CRC-32 of their ids and their places."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(tables.stored(pieces, "token_pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(tables.read(spark, data_dir, "documents"))
