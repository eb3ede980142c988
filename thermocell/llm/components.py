"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocell.llm import tables


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`, whose first two columns
    hold whole numbers; component is the smallest node that can be reached.

    Each round ties every node to the smallest of its neighbours, first from
    the side of its larger neighbours, then from that of its smaller ones
    (large-star and small-star steps), which ends after a number of rounds
    that grows with the logarithm of the nodes.  Only minima are gathered per
    node, never lists of neighbours, so a hub costs no more memory than a
    leaf.  Repeated edges and loops change nothing; an edge with a null end
    is ignored; no edges give an empty table.
    """
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    links = tables.stored(links.where("a > b").distinct(), "components")
    before = None
    while True:
        # A hash of the links tells whether the round has changed them.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        large = (
            both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        ).distinct()
        low = _lowest(large)
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = tables.stored(small.union(low).distinct(), "components")
