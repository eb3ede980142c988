"""Phrases whose words stand together far more often than their parts.

Every word is stored with the one after it, as numbers of frequent words.
Counting these pairs gives the frequent phrases of two words.  For longer
ones, the occurrences of frequent phrases are sorted by text and position and
joined with those that start a word later.  Punctuation marks take a position
of their own, so that no phrase reaches across one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocell.llm import tables
from thermocell.session import new_job_dir

MAX_WORDS = 3
LEAST_COUNT = 10
# A phrase goes if a longer one makes up so many percent of its occurrences.
ABSORBED = 50
# Phrases returned for each language.
BEST = 2000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MARK = "."
WORDS_IN_BUCKET = 5_000_000
# monotonically_increasing_id() puts the partition above so many bits.
PLACE_BITS = 33


def _tokens(texts: DataFrame) -> DataFrame:
    """(doc, lang, position, phrase, following) of every word; `texts` has doc,
    lang and text.  `following` is the next word, MARK or null."""
    # lower() is faster, but right only where each character has one byte.
    plain = F.octet_length("text") == F.char_length("text")
    small = F.when(plain, F.lower("text")).otherwise(F.translate("text", CAPITALS, SMALL))
    marked = F.regexp_replace(F.replace(small, F.lit("\t"), F.lit(" ")), r"[.,;:!?\x0A-\x0D]", f" {MARK} ")
    words = texts.select("doc", "lang", F.array_remove(F.split(marked, " "), "").alias("tokens"))
    words = words.select("*", F.posexplode("tokens").alias("position", "phrase")).where(F.col("phrase") != MARK)
    return words.select("doc", "lang", "position", "phrase", F.get("tokens", F.col("position") + 1).alias("following"))


def _frequent(counted: DataFrame, least: int, job: str) -> DataFrame:
    """The rows of `counted` with a count `a` of at least `least`, numbered from 0 as `id`."""
    rows = tables.stored(counted.where(F.col("a") >= least).withColumn("place", F.monotonically_increasing_id()), job)
    part = F.shiftright("place", PLACE_BITS).alias("part")
    sizes = rows.groupBy(part).agg(F.count(F.lit(1)).alias("n"))  # a row for each partition
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    return rows.withColumn("part", part).join(F.broadcast(before), "part").withColumn("id", number.cast("int")).drop("part", "place", "before")


def _word_pairs(words: DataFrame, frequent: DataFrame) -> DataFrame:
    """(doc, position, first, second): the numbers of each word and the next one, if both are `frequent`."""
    first = tables.broadcast_if_small(frequent.select("lang", "phrase", F.col("id").alias("first")))
    second = tables.broadcast_if_small(frequent.select("lang", F.col("phrase").alias("following"), F.col("id").alias("second")))
    pairs = words.where(F.col("following") != MARK).join(first, ["lang", "phrase"]).join(second, ["lang", "following"])
    return tables.stored(pairs.select("doc", "position", "first", "second"), "word_pairs")


def _occurrences(pairs: DataFrame, groups: DataFrame, path: str, buckets: int) -> DataFrame:
    """Store the occurrences in `pairs` that belong to one of the frequent
    `groups`, as (doc, position, id) sorted by place."""
    spark = pairs.sparkSession
    name = tables.bucketed_table(spark, path, "doc BIGINT, position INT, id INT", "doc", ["doc", "position"], buckets)
    found = pairs.join(tables.broadcast_if_small(groups.select("first", "second", "id")), ["first", "second"])
    found.select("doc", "position", "id").repartition(buckets, "doc").write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _adjacent(occurrences: DataFrame) -> DataFrame:
    """(doc, position, first, second): each occurrence with the one that starts a word later."""
    later = occurrences.select("doc", (F.col("position") - 1).alias("position"), F.col("id").alias("second"))
    return occurrences.withColumnRenamed("id", "first").join(later.hint("merge"), ["doc", "position"])


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, a) of all phrases of up to `max_words` words that
    occur at least `least` times in a language, and (lang, n) with its number of words."""
    spark = docs.sparkSession
    texts = docs.where("text <> ''").select(
        F.monotonically_increasing_id().alias("doc"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text"
    )
    counts = tables.stored(_tokens(texts).groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("a")), "word_counts")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    words = sum(row["n"] for row in totals.collect())  # one row for each language
    buckets = words // WORDS_IN_BUCKET + spark.sparkContext.defaultParallelism
    level = _frequent(counts, least, "frequent_words").withColumn("words", F.lit(1))
    path = new_job_dir(spark, "occurrences")
    levels = [level]
    pairs = _word_pairs(_tokens(texts), level) if max_words > 1 else None
    with tables.merging_buckets(spark):
        for length in range(2, max_words + 1):
            if length > 2:
                pairs = _adjacent(_occurrences(pairs, level, f"{path}/{length - 1}", buckets))
            groups = _frequent(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("a")), least, "frequent_groups")
            left = level.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"))
            last = F.substring_index("phrase", " ", -1)
            right = level.select(F.col("id").alias("second"), last.alias("end"))
            named = groups.join(left, "first").join(right, "second")
            level = tables.stored(
                named.select("first", "second", "id", "a", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), F.lit(length).alias("words")),
                "frequent_phrases",
            )
            levels.append(level)
    return reduce(DataFrame.unionByName, (x.select("lang", "phrase", "words", "a") for x in levels)), totals


def _parts(first: int, count: int):
    """Words of a phrase from place `first` (from 1) on, joined again."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def phrase_score() -> Column:
    """a * a / (l * r) in whole millionths; decimals hold the products exactly."""
    a, l, r = (F.col(c).cast("decimal(15, 0)") for c in "alr")
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7, 0)"), l * r)


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST_COUNT, absorbed: int = ABSORBED, best: int = BEST
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `best` phrases of each language.

    A phrase of 2 to `max_words` words that occurs `a` times is cut in two
    where a * a / (l * r) is smallest, l and r being the counts of the parts;
    its score is that value in millionths.  Phrases inside a longer one that
    makes up `absorbed` percent of them are left out.  n counts all words of
    the language.  Words are compared with A-Z made small; documents without a
    language form one of their own, `und`.  Null and empty texts have no
    words, repeated rows count each, an empty table gives no phrase, and
    columns beside text and lang are ignored.
    """
    phrases, totals = frequent_phrases(docs, max_words, least)
    phrases = tables.stored(phrases, "phrases")
    candidates = phrases.where("words > 1")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"start": _parts(F.lit(1), F.col("cut")), "end": _parts(F.col("cut") + 1, F.col("words"))})
    starts = phrases.select("lang", F.col("phrase").alias("start"), F.col("a").alias("l"))
    ends = phrases.select("lang", F.col("phrase").alias("end"), F.col("a").alias("r"))
    scored = cuts.join(starts, ["lang", "start"]).join(ends, ["lang", "end"]).withColumn("score", phrase_score())
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    scored = scored.groupBy("lang", "phrase", "a").agg(lowest)

    # Every shorter part of a candidate, with the count of its most frequent whole.
    inside = candidates.where("words > 2").select(
        "lang", "phrase", F.col("a").alias("whole"), "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    )
    inside = inside.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inside = inside.select("lang", _parts(F.col("first"), F.col("size")).alias("phrase"), "whole")
    inside = inside.groupBy("lang", "phrase").agg(F.max("whole").alias("whole"))
    own = scored.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("whole") * 100 < F.col("a") * absorbed, F.lit(True))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(tables.read(spark, data_dir, "documents"))
