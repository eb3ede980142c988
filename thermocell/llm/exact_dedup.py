"""Exact duplicates, found in a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell.llm import tables
from thermocell.session import new_job_dir

# A group of copies counts as large from this share of all documents on, so
# that there are never more large groups than its inverse.
LARGE_GROUP = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of ASCII white space is one space.
    A null text is an empty one."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Table name of the index stored in `path`, which is made if missing:
    (digest, keep_id), one row per text, bucketed and sorted by digest."""
    return tables.bucketed_table(spark, path, "digest BINARY, keep_id BIGINT", "digest", ["digest"], buckets)


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of `docs`,
    whose new texts are added to `index` (a name from `open_index`).

    Texts are equal if they differ in white space only.  The first delivery
    that holds a text decides which document stays, the one with the smallest
    doc_id in it; all later copies name that one as keep_id.  group_size counts
    the rows of this delivery that share the text.  Running a delivery again,
    say after a failure, gives the same verdicts and adds nothing.

    New digests are found by a merge join with the index, which isn't shuffled.
    Null texts are empty ones, repeated rows are copies of each other (all rows
    of the doc_id that stays are kept), an empty table adds nothing, and
    columns beside doc_id and text are ignored.
    """
    spark = docs.sparkSession
    digests = tables.stored(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest")), "digests")
    groups = tables.stored(
        digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")),
        "digest_groups",
    )
    known = spark.table(index)
    groups.join(known.hint("merge"), "digest", "left_anti").select("digest", "first_id").write.insertInto(index)
    spark.catalog.refreshTable(index)

    verdicts = tables.stored(
        groups.join(spark.table(index).hint("merge"), "digest").select("digest", "keep_id", "group_size"), "digest_verdicts"
    )
    # One text may make up any share of the documents: the few large groups
    # are broadcast, so that no task of the other join gets more than a small share.
    large = F.col("group_size") > F.lit(digests.count()) * LARGE_GROUP
    joined = digests.join(F.broadcast(verdicts.where(large)), "digest", "left")
    in_large = joined.where("keep_id is not null")
    others = joined.where("keep_id is null").select("digest", "doc_id").join(verdicts.where(~large), "digest")
    return in_large.unionByName(others).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, starting from an empty index."""
    index = open_index(spark, new_job_dir(spark, "digest_index"))
    return deduplicate(tables.read(spark, data_dir, "documents"), index)
