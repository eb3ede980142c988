"""Session settings and the shared folder that holds job state.

The jobs keep streaming checkpoints, accumulator tables and sink folders under
the folder that `spark.checkpoint.dir` names, so every executor and a
restarted driver see the same files.  On a cluster that setting points at
shared storage; it is read from the session and only set here when unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from runtime sizes
# (turning a small shuffled side into a broadcast, splitting skewed
# partitions) and coalesces the small partitions of the small aggregates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Parquet sinks of streaming queries may hold nested records.
    "spark.sql.streaming.schemaInference": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for large clusters, on top of RECOMMENDED_CONF.  Shuffles start
# wide and AQE coalesces them to ~256 MB partitions; scans split files into
# 256 MB tasks; streaming state lives in RocksDB (per-cell daily state and
# seen-message sets outgrow executor memory); a partition counts as skewed
# at 5x the median and 256 MB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A stream keeps the number of state partitions of its first start.
    "thermocell.state.partitions": "1000",
}


def build_session(master: str | None = None, app_name: str = "thermocell", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for job state: `spark.checkpoint.dir`.

    A local session without one uses a folder under its SQL warehouse.  On a
    cluster the setting is required: a default could lie on one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_thermocell_state"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared state folder."""
    return f"{state_root(spark)}/{job}/{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that `path` lies on, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (scratch it no longer reads)."""
    fs, hpath = file_system(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
