"""Hotels and histories stored by cell, so that enriching the stored hotels
again, say after new weather, moves none of them.

Both tables are bucketed by cell.  A cell with very many hotels is split into
parts, each in a bucket of its own with a copy of the history, so that no task
has to read all hotels of a busy cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOTELS_PER_PART = 1_000_000
KEYS = ["geohash", "part"]


def _save(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write `df` as table `name` in `path`, one file for each bucket, of which
    there are as many as shuffle partitions."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = df.repartition(buckets, *KEYS).write.format("parquet").mode("overwrite").option("path", path)
    table.bucketBy(buckets, *KEYS).sortBy(*KEYS).saveAsTable(name)
    return df.sparkSession.table(name)


def store_hotels(hotels: DataFrame, name: str, path: str) -> DataFrame:
    """Store hotel messages that have a cell; returns the table."""
    busy = hotels.groupBy("geohash").agg(F.ceil(F.count(F.lit(1)) / HOTELS_PER_PART).alias("parts")).where("parts > 1")
    split = hotels.join(F.broadcast(busy), "geohash", "left")  # at most one busy cell for each million hotels
    return _save(split.withColumn("part", F.expr("pmod(xxhash64(seq), coalesce(parts, 1L))")).drop("parts"), name, path)


def store_histories(histories: DataFrame, hotels: DataFrame, name: str, path: str) -> DataFrame:
    """Store histories, one row per cell, for the stored `hotels`: a copy for
    each part of a busy cell.  An older table of that name is replaced."""
    parts = hotels.where("part > 0").select(*KEYS).distinct()
    copies = histories.join(F.broadcast(parts), "geohash").select(*histories.columns, "part")
    return _save(histories.withColumn("part", F.lit(0).cast("long")).unionByName(copies), name, path)
