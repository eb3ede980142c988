"""Running totals and arrival-order buckets that hold up under skewed keys.

A plain `Window.partitionBy(key).orderBy(seq)` puts every row of a key into
one task; with one cell holding a large share of all readings that task
becomes the whole job.  Here arrival order is cut into buckets of `seq`, each
key is scanned inside (key, bucket) partitions, and the totals of earlier
buckets -- one small row per (key, bucket) -- are scanned separately and
added back.  No window partition then holds more than one bucket of one key,
or more than one row per bucket.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Messages (all cells together) in one bucket.  A cell with a third of all rows
# then scans at most about a third of this many rows in one window partition.
ROWS_PER_BUCKET = 2_000_000
# Ranges whose bounds are looked up in a quantile sketch; beyond so many
# buckets, each range is cut evenly into several.
MAX_RANGES = 1000


class ArrivalBuckets(NamedTuple):
    """Buckets of arrival positions: the ranges between `bounds`, which hold
    about equally many messages, each cut into `parts` of equal width.
    Without bounds, everything lies in one bucket."""

    bounds: tuple[float, ...] = ()
    parts: int = 1

    @property
    def single(self) -> bool:
        return not self.bounds

    def reversed(self) -> ArrivalBuckets:
        """The same buckets for positions counted backwards, as -seq."""
        return ArrivalBuckets(tuple(-bound for bound in reversed(self.bounds)), self.parts)


def arrival_buckets(frames: list[DataFrame], rows_per_bucket: int | None = None) -> ArrivalBuckets:
    """Buckets of about `rows_per_bucket` messages over the `seq` of `frames`.

    Bounds follow the messages and not the numbers, so that whatever gaps `seq`
    has, no bucket holds more than one of up to `MAX_RANGES` equal shares.  A
    count comes first; only where one bucket isn't enough does a second pass
    sketch the quantiles.
    """
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    seqs = reduce(DataFrame.unionByName, [df.select(F.col("seq").cast("double").alias("seq")) for df in frames])
    buckets = math.ceil(seqs.count() / rows_per_bucket)
    if buckets <= 1:
        return ArrivalBuckets()
    ranges = min(buckets, MAX_RANGES)
    steps = [i / ranges for i in range(ranges + 1)]
    found = seqs.agg(F.percentile_approx("seq", steps, 10 * MAX_RANGES).alias("bounds")).first()["bounds"]
    bounds = sorted(set(found or []))
    # Two bounds make one range: nearly all rows share a position, as totals of
    # earlier messages do, and no more than one share lies elsewhere.
    return ArrivalBuckets(tuple(bounds), math.ceil(buckets / ranges)) if len(bounds) > 2 else ArrivalBuckets()


def with_bucket(df: DataFrame, buckets: ArrivalBuckets, name: str) -> DataFrame:
    """`df` with the number of the bucket of its `seq`; numbers ascend with `seq`."""
    if buckets.single:
        return df.withColumn(name, F.lit(0).cast("long"))
    bounds, parts = buckets.bounds, buckets.parts
    ends = [-math.inf, *bounds[1:-1], math.inf]
    ranged = Bucketizer(splits=ends, inputCol="seq", outputCol=name).transform(df)
    if parts == 1:
        return ranged.withColumn(name, F.col(name).cast("long"))
    at = F.col(name).cast("int")
    low, high = (F.get(F.array(*map(F.lit, side)), at) for side in (bounds[:-1], bounds[1:]))
    part = F.floor((F.col("seq") - low) / (high - low) * parts)
    return ranged.withColumn(name, at * F.lit(parts).cast("long") + F.greatest(F.lit(0), F.least(part, F.lit(parts - 1))))


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: str,
    block: str,
    sums: dict[str, Column] | None = None,
    inclusive: bool = True,
    maxes: dict[str, Column] | None = None,
) -> DataFrame:
    """Add, for each row, the sums of `sums` and the maxima of `maxes` over
    the rows of the same `keys` up to this one in `order` (this row included
    when `inclusive`).  A sum over no rows is 0, a maximum over none is null.

    `block` must not decrease as `order` grows within a key; rows are scanned
    inside (keys, block) and the totals of earlier blocks are added.
    """
    sums = sums or {}
    maxes = maxes or {}
    fns = {**{n: F.sum for n in sums}, **{n: F.max for n in maxes}}
    exprs = {**sums, **maxes}
    upper = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    tmp = {name: f"__v_{name}" for name in exprs}
    base = df.select("*", *[expr.alias(tmp[name]) for name, expr in exprs.items()])
    local = base.select(
        *[c for c in base.columns if c not in tmp.values()],
        *[fns[name](tmp[name]).over(w_in).alias(f"__in_{name}") for name in exprs],
    )
    totals = base.groupBy(*keys, block).agg(*[fns[name](tmp[name]).alias(f"__blk_{name}") for name in exprs])
    w_blk = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *keys, block, *[fns[name](f"__blk_{name}").over(w_blk).alias(f"__pre_{name}") for name in exprs]
    )
    joined = local.join(prefix, on=[*keys, block], how="inner")

    def combined(name: str) -> Column:
        pre, cur = F.col(f"__pre_{name}"), F.col(f"__in_{name}")
        if name in sums:
            return F.coalesce(pre, F.lit(0)) + F.coalesce(cur, F.lit(0))
        return F.greatest(pre, cur)

    return joined.select(
        *[c for c in local.columns if not c.startswith("__in_")],
        *[combined(name).alias(name) for name in exprs],
    )
