"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from thermocell.llm import tables
from thermocell.llm.components import connected_components

SEED = 42
BITS = 64
PRINTS_PER_TASK = 20_000


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text, signed: a bit is 1 if over half of the
    shingles' hashes have it.  Words are lower-cased (A-Z only) and end at
    ASCII white space; a text of fewer words is one shingle, and one without
    words has fingerprint 0."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        octets = hashes[i : i + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every document's whole text."""

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class Piece(NamedTuple):
    """Segments of a fingerprint that are looked up together."""

    segments: list[tuple[int, int]]  # (offset, width)
    width: int
    first: int  # number of the piece's first bit among those of all pieces


def pieces(distance: int, together: int) -> list[Piece]:
    """Pieces of `together` segments each, such that two fingerprints within
    `distance` bits differ by at most one bit in one of the pieces.

    A single segment is enough if there are more than half as many as bits may
    differ.  Of more segments than that, several hold at most one such bit
    together, which makes for longer pieces that fewer fingerprints share.
    """
    parts = distance // 2 + 1 if together == 1 else distance + together - 1
    cuts = [BITS * i // parts for i in range(parts + 1)]
    segments = [(start, end - start) for start, end in zip(cuts, cuts[1:], strict=False)]
    found, first = [], 0
    for chosen in combinations(segments, together):
        width = sum(w for _, w in chosen)
        found.append(Piece(list(chosen), width, first))
        first += width
    return found


def segments_together(prints: int, distance: int) -> int:
    """How many segments to look up together for so many fingerprints: with
    few, their variants are the cost, with many, those that meet by chance."""

    def cost(together: int) -> float:
        return sum(p.width * (1 + prints / 2 ** (p.width - 1)) for p in pieces(distance, together))

    return min((1, 2, 3), key=cost)


def _bits_of(piece: Piece, bits: Column) -> Column:
    """The piece's bits, put side by side."""
    found, at = F.lit(0).cast("long"), 0
    for offset, width in piece.segments:
        part = F.shiftrightunsigned(bits, offset).bitwiseAND(F.lit((1 << width) - 1))
        found, at = found.bitwiseOR(F.shiftleft(part, at)), at + width
    return found


def _variants(prints: DataFrame, parts: list[Piece]) -> DataFrame:
    """(fingerprint, variant): every piece with each of its bits left out in
    turn.  The high bits of a variant say which piece and which bit it is."""
    each = F.array(
        *(F.struct(_bits_of(p, F.col("fingerprint")).alias("bits"), F.lit(p.width).alias("width"), F.lit(p.first).alias("first")) for p in parts)
    )
    left_out = prints.select("fingerprint", F.inline(each)).select("*", F.explode(F.expr("sequence(0, width - 1)")).alias("bit"))
    return left_out.select(
        "fingerprint", F.expr("(bits & ~shiftleft(1L, bit)) | shiftleft(CAST(first + bit AS BIGINT), 48)").alias("variant")
    )


def _first_shared(differing: Column, parts: list[Piece]) -> Column:
    """Number (piece and bit) of the first variant that two fingerprints share."""
    first = F.lit(None).cast("long")
    for piece in reversed(parts):
        part = _bits_of(piece, differing)
        bit = F.when(part == 0, F.lit(0)).otherwise(F.bit_count(part - 1))
        first = F.when(F.bit_count(part) <= 1, bit + piece.first).otherwise(first)
    return first


def fingerprint_links(prints: DataFrame, distance: int, together: int | None = None) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within `distance`
    bits of each other (2 to 15), directly or by way of others.

    Fingerprints meet in a group if they share a variant.  Those close to the
    group's smallest fingerprint are tied to it alone; only the others are
    compared with the rest of the group.  A dense cluster thus costs links in
    proportion to its members, not to its pairs.  The more fingerprints there
    are, the longer the variants (`together`), so that chance meetings stay few
    for each of them.  Pass a stored table: it is counted first.
    """
    number = prints.count()
    parts = pieces(distance, together or segments_together(number, distance))
    # A fingerprint takes little room but has many variants, so tasks get few.
    most = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _variants(prints.repartition(min(most, number // PRINTS_PER_TASK + 1)), parts)
    group = Window.partitionBy("variant")
    met = variants.select(
        "*", F.count("*").over(group).alias("members"), F.min("fingerprint").over(group).alias("pivot")
    ).where("members > 1")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("pivot")))
    met = tables.stored(met.select("variant", "fingerprint", "pivot", (apart <= distance).alias("near")), "variants")
    tied = met.where("near and fingerprint <> pivot").select(F.col("pivot").alias("a"), F.col("fingerprint").alias("b"))
    left = met.where("not near").select("variant", F.col("fingerprint").alias("a"))
    right = met.select("variant", F.col("fingerprint").alias("b"), "near")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    found = left.join(
        right,
        (left["variant"] == right["variant"])
        & (F.col("near") | (F.col("a") < F.col("b")))
        & (F.bit_count(differing) <= distance)
        & (_first_shared(differing, parts) == F.shiftrightunsigned(left["variant"], 48)),
    ).select("a", "b")
    return tied.distinct().union(found)


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents whose fingerprints are
    within `distance` bits are linked, and component_id is the smallest
    doc_id that links reach, the document's own included.

    Equal fingerprints are one before any comparison.  Null and empty texts
    have fingerprint 0 and are linked like any others; every row of a
    repeated doc_id comes out; other columns are ignored.
    """
    prints = tables.stored(fingerprints(docs, shingle), "fingerprints")
    distinct = tables.stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "distinct_fingerprints")
    nodes = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    grouped = distinct.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    classes = grouped.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 4-word shingles, 4 bits."""
    found = near_duplicates(tables.read(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def without_near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """`docs` with only the smallest doc_id of each near-duplicate class."""
    classes = near_duplicates(docs, shingle, distance)
    dropped = tables.stored(classes.where("doc_id <> component_id").select("doc_id").distinct(), "near_duplicates")
    return docs.join(tables.broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)
