"""Removal of boilerplate lines: those that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell.llm import tables

# A line is boilerplate from so many distinct sites and different texts on.
SITES = 5
# log2 of the sketches' registers, and how far their estimates may be off
# (over three standard errors) before a line needs an exact count.
SKETCH_BITS = 8
DOUBT = 0.25


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _keys(text: Column) -> Column:
    """The key of each line of a text; null for blank ones."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", _line_key(line)))


def _body(text: Column) -> Column:
    """What copies of one text have in common, and different texts with shared
    lines have not: the longest line and the one with the smallest key."""
    longest = F.array_max(
        F.transform(
            F.split(text, "\n"),
            lambda line: F.named_struct(F.lit("chars"), F.length(F.trim(line)), F.lit("key"), _line_key(line)),
        )
    )
    return F.xxhash64(longest["key"], F.array_min(_keys(text)))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, source, body, key): each distinct non-blank line of each document."""
    # Beside explode, these columns would be computed once for every line.
    whole = docs.select(
        F.xxhash64("doc_id", "text").alias("doc"), "source", _body(F.col("text")).alias("body"),
        F.array_distinct(_keys(F.col("text"))).alias("keys"),
    )
    return whole.select("doc", "source", "body", F.explode("keys").alias("key")).where("key is not null")


def shared_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """Keys of the lines found at `sites` or more distinct sources, in as many
    different texts: a text that many sites copy doesn't make its lines shared.

    HyperLogLog sketches, merged while aggregating, settle all lines but
    those estimated near the threshold, which get exact distinct counts.
    Lines without a source count for no site.
    """
    placed = lines.where("source is not null")
    estimates = [F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)) for c in ("source", "body")]
    spread = tables.stored(
        placed.groupBy("key").agg(F.least(*estimates).alias("sites")).where(F.col("sites") >= sites * (1 - DOUBT)),
        "line_spread",
    )
    doubtful = spread.where(F.col("sites") <= sites * (1 + DOUBT)).select("key")
    near = placed.join(doubtful, "key")
    exact = None
    for column in ("source", "body"):
        counts = near.select("key", column).distinct().groupBy("key").count().where(F.col("count") >= sites).select("key")
        exact = counts if exact is None else exact.join(counts, "key")
    return spread.where(F.col("sites") > sites * (1 + DOUBT)).select("key").union(exact)


def without_shared_lines(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """`docs` with the lines that `sites` or more sources share taken out of
    their texts; adds n_lines_removed.

    Copies of one text count as one text however many sites hold them, and
    keep their own lines.  Nothing is left of a document that holds shared
    lines only.  Lines are compared without surrounding spaces; blank lines,
    null and empty texts stay as they are, and an empty table stays empty.
    `docs` needs doc_id, text and source; other columns and repeated rows are
    kept, an n_lines_removed among them is replaced.
    """
    lines = tables.stored(_lines(docs), "lines")
    shared = lines.join(shared_lines(lines, sites), "key").groupBy("doc").agg(F.collect_set("key").alias("shared"))
    # The rows travel as one column, apart from the names used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    joined = rows.join(shared, "doc", "left")
    own = F.filter(
        F.split("row.text", "\n"), lambda line: (F.trim(line) == "") | ~F.array_contains("shared", _line_key(line))
    )
    return joined.select("row", "shared", own.alias("own")).select(
        *(
            F.when(F.col("shared").isNull(), F.col("row.text")).otherwise(F.array_join("own", "\n")).alias("text")
            if c == "text"
            else F.col("row").getField(c).alias(c)
            for c in docs.columns
            if c != "n_lines_removed"
        ),
        F.when(F.col("shared").isNull(), 0).otherwise(F.size(F.split("row.text", "\n")) - F.size("own")).alias("n_lines_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, cleaned of lines that five or more sources share."""
    return without_shared_lines(tables.read(spark, data_dir, "documents"))
