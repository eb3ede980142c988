"""Near-duplicate embeddings: pairs above a cosine, found by spherical caps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell.llm import tables
from thermocell.llm.components import connected_components

SEED = 42
# Vectors that a cap holds on average; independent codes, and the share of pairs
# at the threshold that have no cap in common in any of them; random pairs that
# the size of the codes is measured on; vectors that one task compares with as
# many others.
CAP_MEMBERS = 200
CODES = 8
MISSED = 0.0003
TRIALS = 2000
BLOCK = 1000
# Shorter vectors are turned within a space of so many dimensions: in fewer, caps
# with few members are too narrow to hold two vectors at the threshold.
LEAST_DIMENSIONS = 32


def cap_height(dimensions: int, share: float) -> float:
    """Length along a direction that `share` of all unit vectors exceed."""
    heights = np.linspace(1, 0, 200_001)
    above = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(above, 2 * share * above[-1])])


def _unit_rows(rng: np.random.Generator, number: int, width: int) -> np.ndarray:
    rows = rng.standard_normal((number, width))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def code_size(dimensions: int, threshold: float, cosine: float) -> int:
    """Directions that each half of a code needs, so that CODES of them miss
    the share MISSED of the pairs at `cosine`.

    Measured on random pairs, each with a random code of its own: how many of
    the code's first directions it takes until the pair shares a cap.
    """
    rng = np.random.default_rng([SEED, dimensions])
    one, other = _unit_rows(rng, TRIALS, dimensions), rng.standard_normal((TRIALS, dimensions))
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other *= np.sqrt(1 - cosine**2) / np.linalg.norm(other, axis=1, keepdims=True)
    pairs = np.stack([one, cosine * one + other], axis=2)
    half, size = dimensions // 2, 64
    while True:
        needed = np.full(TRIALS, np.inf)
        for trial, pair in enumerate(pairs):
            first = _unit_rows(rng, size, half) @ pair[:half]
            second = _unit_rows(rng, size, dimensions - half) @ pair[half:]
            i = np.flatnonzero((first >= threshold - second.max(axis=0)).all(axis=1))
            j = np.flatnonzero((second >= threshold - first.max(axis=0)).all(axis=1))
            shared = (first[i, None] + second[None, j] >= threshold).all(axis=2)
            if shared.any():
                needed[trial] = np.maximum(i[:, None], j[None, :])[shared].min() + 1
        enough = np.sort(needed)[int(np.ceil(TRIALS * (1 - MISSED ** (1 / CODES)))) - 1]
        if np.isfinite(enough):
            return int(enough)
        size *= 2


class CapCode:
    """Directions (a, b) made of all pairs from two small random codes, one for
    each half of the rotated space.  A vector belongs to the cap of every
    direction that it exceeds a threshold in."""

    def __init__(self, number: int, length: int, threshold: float, size: int):
        self.size, self.threshold = size, threshold
        self.first = number * size**2
        dimensions = max(length, LEAST_DIMENSIONS)
        rng = np.random.default_rng([SEED, number, length])
        self.rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0][:length]
        self.half = dimensions // 2
        self.codes = [_unit_rows(rng, size, width).T for width in (self.half, dimensions - self.half)]

    def caps(self, units: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of the caps of each row."""
        turned = units @ self.rotation
        first, second = turned[:, : self.half] @ self.codes[0], turned[:, self.half :] @ self.codes[1]
        found = []
        for a, b in zip(first, second, strict=True):
            able = np.flatnonzero(a >= self.threshold - b.max())
            i, j = np.nonzero(a[able, None] + b >= self.threshold)
            found.append((self.first + able[i] * self.size + j).astype("<i8"))
        return found


def cap_shape(length: int, vectors: int, cosine: float) -> tuple[float, int]:
    """Threshold and size of the codes for a table of so many vectors of one
    length.  Caps get narrower and more as it grows; the share of missed pairs
    stays the same."""
    dimensions = max(length, LEAST_DIMENSIONS)
    threshold = cap_height(dimensions, min(0.01, CAP_MEMBERS / max(vectors, 1))) * 2**0.5
    return threshold, code_size(dimensions, threshold, cosine)


def _units(packed: list[bytes], kind: str) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), dtype=kind).reshape(len(packed), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _members(distinct: DataFrame, cosine: float, kind: str) -> DataFrame:
    """One row per vector and cap: (length, cap, id, copies, vector, caps)."""
    lengths = distinct.groupBy(F.size("embedding")).count().collect()
    shapes = {length: cap_shape(length, vectors, cosine) for length, vectors in lengths}

    def decode(batches):
        codes: dict[int, list[CapCode]] = {}
        for batch in batches:
            columns = {c: batch.column(c).to_pylist() for c in ("id", "copies", "embedding")}
            by_length: dict[int, list[int]] = {}
            for i, v in enumerate(columns["embedding"]):
                by_length.setdefault(len(v), []).append(i)
            for length, rows in by_length.items():
                if length not in codes:
                    codes[length] = [CapCode(n, length, *shapes[length]) for n in range(CODES)]
                for start in range(0, len(rows), 500):
                    part = rows[start : start + 500]
                    packed = [np.array(columns["embedding"][i], dtype=kind).tobytes() for i in part]
                    units = _units(packed, kind)
                    caps = [np.concatenate(c) for c in zip(*(code.caps(units) for code in codes[length]), strict=True)]
                    each = np.repeat(np.arange(len(part)), [len(c) for c in caps])
                    if len(each):
                        yield pa.RecordBatch.from_pydict(
                            {
                                "length": pa.array([length] * len(each), pa.int32()),
                                "cap": pa.array(np.concatenate(caps), pa.int64()),
                                "id": pa.array([columns["id"][part[i]] for i in each], pa.int64()),
                                "copies": pa.array([columns["copies"][part[i]] for i in each], pa.int64()),
                                "vector": pa.array([packed[i] for i in each], pa.binary()),
                                "caps": pa.array([caps[i].tobytes() for i in each], pa.binary()),
                            }
                        )

    return distinct.mapInArrow(
        decode, "length int, cap long, id long, copies long, vector binary, caps binary"
    )


def _compare(cosine: float, kind: str):
    """Links within one cap, between its blocks `one` and `other`."""

    def compare(group: pa.Table) -> pa.Table:
        one, other, own = (group.column(c).to_numpy() for c in ("one", "other", "own"))
        cap = group.column("cap")[0].as_py()
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        units = _units(group.column("vector").to_pylist(), kind)
        left, right = np.flatnonzero(own == one[0]), np.flatnonzero(own == other[0])
        near = units[left] @ units[right].T >= cosine
        near &= ids[left][:, None] != ids[right][None, :]
        linked = np.union1d(left[near.any(axis=1)], right[near.any(axis=0)])
        if not len(linked):
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
        # Two vectors may share several caps: only the first of them counts their link.
        lists = [np.frombuffer(c, dtype="<i8") for c in group.column("caps").to_pylist()]
        earlier = [c[c < cap] if i in set(linked.tolist()) else c[:0] for i, c in enumerate(lists)]
        known, place = np.unique(np.concatenate(earlier), return_inverse=True)
        in_cap = np.zeros((len(lists), len(known) + 1), dtype=np.float32)
        in_cap[np.repeat(np.arange(len(lists)), [len(c) for c in earlier]), place] = 1
        first = near & (in_cap[left] @ in_cap[right].T == 0)
        links = np.zeros(len(ids), dtype=np.int64)
        links[left] += first @ copies[right]
        if one[0] != other[0]:
            links[right] += copies[left] @ first
        # The smallest vector that links reach here stands for all of them.
        low = ids.copy()
        while True:
            before = low.copy()
            low[left] = np.minimum(low[left], np.where(near, low[right][None, :], low[left][:, None]).min(axis=1))
            low[right] = np.minimum(low[right], np.where(near, low[left][:, None], low[right][None, :]).min(axis=0))
            if (low == before).all():
                break
        return pa.table({"id": ids[linked], "links": links[linked], "low": low[linked]})

    return compare


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of `vectors` (vec_id, embedding).

    Two rows are linked if their cosine, in double precision, is at least
    `cosine` and they share a cap, which over 99.9 % of such pairs do, however
    large the table.  Equal vectors are one before any comparison, and always
    linked.  A null or zero vector, or one with a null or non-finite component,
    is linked with nothing, as are vectors of different lengths.  component_id
    is the smallest vec_id that links reach.  Other columns are ignored.

    A full cap is compared in blocks, and each block returns counts and one
    representative per vector, never its pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    kind = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = tables.stored(
        rows.withColumn("usable", F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))), "vectors"
    )
    distinct = rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = tables.stored(distinct, "distinct_vectors")
    members = tables.stored(_members(distinct, cosine, kind), "cap_members")
    sizes = members.groupBy("length", "cap").agg(F.count("*").alias("members")).where("members > 1")
    blocks = sizes.select("length", "cap", F.ceil(F.col("members") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = (
        members.join(blocks, ["length", "cap"])
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"one": F.least("own", "with"), "other": F.greatest("own", "with")})
        .select("length", "cap", "one", "other", "own", "id", "copies", "vector", "caps")
    )
    found = dealt.groupBy("length", "cap", "one", "other").applyInArrow(
        _compare(cosine, kind), "id long, links long, low long"
    )
    found = tables.stored(found, "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    nodes = connected_components(found.select("id", "low")).withColumnRenamed("node", "id")
    classes = (
        distinct.join(links, "id", "left")
        .join(nodes, "id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = rows.where("usable").join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings at a cosine of 0.9."""
    return near_duplicates(tables.read(spark, data_dir, "embeddings"))
