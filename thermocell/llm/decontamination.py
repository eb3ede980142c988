"""Benchmark passages inside training documents, found despite changed words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell.llm import tables

# A passage counts as leaked if, of so many words in a row, so many agree in place.
WINDOW = 15
AGREEING = 12
# Word positions that each mask hashes; it ignores the positions between.
# Whichever three of 15 words are changed, one of the first two masks still
# fits somewhere.  Shorter items (of as many words as stated) may have two
# changed ones, which leave three in a row, or under 6 words none.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 4, 5))
SHORT_MASKS = {tuple(range(n)): (n, n) for n in (1, 2, 4, 5)} | {(0, 1, 2): (3, WINDOW - 1)}
WHOLE = 6
# Benchmark hashes that are sent to every executor at once (16 bytes each).
# A larger benchmark is compared slice by slice.
HASHES_AT_ONCE = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-cased words (runs of letters and digits)."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _masks_for(items: DataFrame) -> list[tuple[int, ...]]:
    """The masks that the lengths of the benchmark's items call for."""
    lengths = items.agg(F.collect_set(F.least(F.size("item_words"), F.lit(WINDOW)))).first()[0]
    return [*MASKS, *(m for m, (least, most) in SHORT_MASKS.items() if any(least <= n <= most for n in lengths))]


def _seeds(rows: DataFrame, words: str, place: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """One row per place in `words` and mask, with the mask's hash as `seed`."""
    places = rows.select(
        "*", F.explode(F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1))).alias(place)
    )
    masked = [
        F.xxhash64(F.lit(number), *(F.get(F.col(words), F.col(place) + offset) for offset in mask))
        for number, mask in enumerate(masks)
    ]
    return places.select("*", F.explode(F.array(*masked)).alias("seed"))


def _most_agreeing() -> Column:
    """The greatest number of words that agree in a window of the aligned texts."""
    agree = F.transform(
        F.sequence(F.lit(0), F.size("item_words") - 1),
        lambda i: (F.get("item_words", i) == F.coalesce(F.get("words", F.col("shift") + i), F.lit(0))).cast("int"),
    )
    last = F.greatest(F.size("item_words") - WINDOW, F.lit(0))
    return F.array_max(
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.aggregate(F.slice(agree, i + 1, F.lit(WINDOW)), F.lit(0), lambda total, one: total + one),
        )
    )


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, words_agreeing, first_word): benchmark items of which
    a document holds a passage.

    Of some 15 words in a row of the item, at least 12 stand at the same
    places in the document (of an item of fewer words: four fifths of them).
    words_agreeing is their greatest number, first_word where the item's
    first word falls in the document; it can be negative.  Items under 6 words
    must be there as they are; those without words and null texts match nothing, repeated rows count once, and other columns
    are ignored.  All places of all documents are compared.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words")).where(
        F.size("item_words") > 0
    )
    items = tables.stored(items.distinct(), "benchmark_words")
    masks = _masks_for(items)
    hashes = items.agg(F.sum(F.size("item_words")) * len(masks)).first()[0] or 0
    slices = -(-hashes // HASHES_AT_ONCE) or 1
    words = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    found = None
    for number in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "item_words"), F.lit(slices)) == number)
        numbered = part.withColumn("item_key", F.xxhash64("item_id", "item_words"))
        index = _seeds(numbered, "item_words", "item_place", masks).select("seed", "item_key", "item_place").distinct()
        aligned = (
            _seeds(words, "words", "place", masks)
            .join(F.broadcast(index), "seed")
            .join(F.broadcast(numbered), "item_key")
            .withColumn("shift", F.col("place") - F.col("item_place"))
        )
        # Of neighbouring hits on one alignment, the first is enough.
        before = [
            F.get("words", F.col("place") + o - 1) == F.get("item_words", F.col("item_place") + o - 1) for o in MASKS[0]
        ]
        first = (F.col("place") == 0) | (F.col("item_place") == 0)
        for same in before:
            first = first | ~F.coalesce(same, F.lit(False))
        hits = aligned.where(first).select(
            "doc_id", "item_id", "shift", F.size("item_words").alias("n"), _most_agreeing().alias("agreeing")
        )
        enough = F.when(F.col("n") < WHOLE, F.col("n")).otherwise(
            F.ceil(F.least(F.col("n"), F.lit(WINDOW)) * (AGREEING / WINDOW))
        )
        hits = hits.where(F.col("agreeing") >= enough)
        found = hits if found is None else found.union(hits)
    best = F.max(F.struct("agreeing", (-F.col("shift")).alias("back")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", F.col("best.agreeing").alias("words_agreeing"), (-F.col("best.back")).alias("first_word")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return leaked_passages(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    leaks = tables.stored(leaked_passages(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(tables.broadcast_if_small(leaks), "doc_id", "left_anti").select(*docs.columns)
