"""Reading the corpus tables and reusing an intermediate result safely."""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell.session import file_system, new_job_dir
from thermocell.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once to the shared state folder and read it back.

    Later steps then share one computation, and a lost executor costs at most
    a re-read of the stored files.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """`df`, marked for broadcast if a count finds at most `rows` rows of a
    few numbers each; beyond that, joins shuffle it.  Pass a stored table."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def bucketed_table(spark: SparkSession, path: str, columns: str, by: str, sort: list[str], buckets: int | None = None) -> str:
    """The name of the Parquet table in `path`, bucketed by `by` and sorted.

    Joins and groupings on `by` then need no shuffle on this side.  A folder
    that holds such a table already is attached with the number of buckets it
    was made with, so a table outlives the session that made it; a new one
    gets `buckets`, by default one for each shuffle partition.
    """
    fs, root = file_system(spark, path)
    made = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    found = [int(name.removeprefix("buckets-")) for name in made if name.startswith("buckets-")]
    count = found[0] if found else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = f"{path.rstrip('/')}/buckets-{count}"
    fs.mkdirs(file_system(spark, location)[1])
    name = f"bucketed_{hashlib.md5(location.encode()).hexdigest()}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({by}) "
        f"SORTED BY ({', '.join(sort)}) INTO {count} BUCKETS OPTIONS (compression 'zstd') LOCATION '{location}'"
    )
    spark.catalog.refreshTable(name)
    return name


@contextmanager
def merging_buckets(spark: SparkSession):
    """Joins that are planned and run in this block take bucketed tables as
    they lie: rows that agree in the bucketing column need not be dealt out by
    the other join keys too, and a bucket of one file need not be sorted again."""
    wanted = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    }
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
