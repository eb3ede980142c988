"""Exact ranks among the distinct values of a column, in two passes.

The first pass sketches ranges that hold about equally many values.  The
second counts the distinct values of each range; those of the range that holds
the wanted rank are then numbered, at most a bucket's worth of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocell.operators.scan import arrival_buckets, with_bucket


def _value_at(df: DataFrame, col: str, rank: Callable[[Column], Column]) -> int:
    """The distinct non-null value of `col` at the 0-based rank that `rank`
    gives for their number."""
    values = df.select(F.col(col).alias("seq")).where(F.col("seq").isNotNull())
    # Counting and numbering both start from this one shuffle.
    ranged = with_bucket(values.distinct(), arrival_buckets([values]), "range")
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))  # a row for each range
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    place = rank(F.sum("n").over(Window.partitionBy())) - before
    wanted = sizes.select("range", "n", place.alias("place")).where("place >= 0 and place < n")
    number = F.row_number().over(Window.partitionBy("range").orderBy("seq")) - 1
    found = ranged.join(F.broadcast(wanted), "range").withColumn("number", number).where("number = place").first()
    if found is None:
        raise ValueError(f"column {col} has no value of that rank")
    return found["seq"]


def kth_smallest_distinct(df: DataFrame, col: str, k: int) -> int:
    """The k-th smallest (0-based) distinct non-null value of `col`."""
    return _value_at(df, col, lambda n: F.lit(k))


def lower_median(df: DataFrame, col: str) -> int:
    """Lower median of the distinct values of `col`: the ((n-1)//2)-th smallest."""
    return _value_at(df, col, lambda n: F.floor((n - 1) / 2))
