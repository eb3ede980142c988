"""Exact removal of long byte strings that an earlier document already has.

Sorting every suffix of a corpus against every other shard's grows with the
square of the shards.  Here each string is instead represented by the k-mer
of smallest hash inside it, so that equal strings in different documents meet
under one key, and only where documents differ around such a k-mer are
single strings compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocell.llm import tables

LENGTH = 50
# Bytes of a k-mer; a string of LENGTH bytes holds LENGTH - KMER + 1 of them.
KMER = 20
BASE = 0x9E3779B97F4A7C15
# A region's start and its number of strings travel in one number.
STRING_BITS = 6
PLACE_BITS = np.uint64((1 << 31) - 1)


class Hasher:
    """Hashes of any part of a byte string, from one pass over it."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    def __init__(self, data: bytes):
        if len(data) >= len(self.up):
            size = 2 * len(data) + 2
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(Hasher, name, np.cumprod(powers, dtype=np.uint64))
        values = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.up[: len(data)], dtype=np.uint64)])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """(anchor, region, start, strings): consecutive strings of LENGTH bytes
    that share their smallest k-mer, the hash of that k-mer and that of all
    bytes the strings cover."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    hasher = Hasher(data)
    places = np.arange(len(data) - KMER + 1)
    hashes = hasher.parts(places, places + KMER)
    least, width, wanted = (hashes & ~PLACE_BITS) | places.astype(np.uint64), 1, LENGTH - KMER + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    chosen = (least & PLACE_BITS).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    strings = np.diff(np.append(starts, len(chosen)))
    regions = hasher.parts(starts, starts + strings + LENGTH - 1)
    return hashes[chosen[starts]].view(np.int64), regions.view(np.int64), starts, strings


def _anchor_rows(batches):
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found = anchors(text.encode())
            if len(found[0]):
                anchor, region, start, strings = found
                columns = (np.full(len(start), doc_id), anchor, region, start << STRING_BITS | strings)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "anchor", "region", "place"])


def _region_rows(batches):
    """The bytes of each region to compare."""
    for batch in batches:
        for row in batch.to_pylist():
            data, regions = row["text"].encode(), row["regions"]
            columns = {
                "doc_id": pa.array(np.full(len(regions), row["doc_id"])),
                "anchor": pa.array([r["anchor"] for r in regions], pa.int64()),
                "start": pa.array([r["start"] for r in regions], pa.int64()),
                "region": pa.array([data[r["start"] : r["start"] + r["strings"] + LENGTH - 1] for r in regions], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _met_strings(regions: DataFrame) -> DataFrame:
    """(doc_id, start) of each single string that a smaller doc_id has too.

    Equal strings have the same anchor, so whole regions travel to it and are
    cut into their strings there, which take many times more room.
    """
    parts = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.explode(F.sequence(F.lit(0), F.octet_length("region") - LENGTH)).alias("at")
    strings = regions.repartition(parts, "anchor").select("*", at).select(
        "doc_id", "anchor", (F.col("start") + F.col("at")).alias("start"), F.xxhash64(F.substring("region", F.col("at") + 1, LENGTH)).alias("string")
    )
    lowest = F.min("doc_id").over(Window.partitionBy("anchor", "string"))
    return strings.withColumn("lowest", lowest).where("doc_id > lowest").select("doc_id", "start")


def _cut(batches):
    for batch in batches:
        rows = {"doc_id": batch.column("doc_id").to_pylist(), "n_bytes": [], "kept": [], "spans": []}
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist(), strict=True):
            data, spans = (text or "").encode(), []
            for start, end in sorted((f["start"], f["end"]) for f in found or []):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(data)]
            rows["n_bytes"].append(len(data))
            rows["kept"].append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            rows["spans"].append(spans)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = (pa.int64(), pa.int64(), pa.binary(), span)
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds, strict=True)], list(rows))


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, spans): each text's bytes without those in any
    string of 50 bytes that also starts in a document with a smaller doc_id.

    spans are the maximal runs taken out (start, end in bytes).  Strings never
    cross documents and are judged on the input.  Null and short texts stay
    whole (null as no bytes).  doc_id must be unique; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    texts = docs.where(F.octet_length("text") >= LENGTH)
    rows = texts.mapInArrow(_anchor_rows, "doc_id long, anchor long, region long, place long")
    together, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "region")
    met = (
        rows.withColumns({"first": F.min("doc_id").over(together), "last": F.max("doc_id").over(together)})
        .where("first < last")
        .withColumn("own", F.min("doc_id").over(equal))
        .withColumn("last_own", F.max("own").over(together))
    )
    repeated = F.col("doc_id") > F.col("own")
    compared = ~repeated & ((F.col("first") < F.col("doc_id")) | (F.col("doc_id") < F.col("last_own")))
    met = tables.stored(
        met.where(repeated | compared).select(
            "doc_id", "place", repeated.alias("repeated"), F.when(~repeated, F.col("anchor")).alias("anchor")
        ),
        "shared_regions",
    ).select(
        "doc_id",
        "anchor",
        F.shiftright("place", STRING_BITS).alias("start"),
        F.col("place").bitwiseAND((1 << STRING_BITS) - 1).alias("strings"),
        "repeated",
    )
    places = F.collect_list(F.struct("anchor", "start", "strings")).alias("regions")
    regions = texts.join(met.where("not repeated").groupBy("doc_id").agg(places), "doc_id").mapInArrow(
        _region_rows, "doc_id long, anchor long, start long, region binary"
    )
    single = _met_strings(regions)
    spans = met.where("repeated").select("doc_id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    spans = spans.union(single.select("doc_id", "start", F.col("start") + LENGTH))
    # Stored first, so that the comparison's shuffle files can go before all texts are cut.
    found = tables.stored(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found")), "spans")
    return docs.join(found, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"
    )


def documents_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated spans leaves of every document."""
    cut = without_repeated_spans(tables.read(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
