"""Allow and block verdicts on URLs from rules and an exact compressed host list."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell.llm import tables

ALLOW, BLOCK = "allow", "block"
# (verdict, host and path prefix) of the crawl's own exceptions.
RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))
# Words that put a host on the block list if its first label has them.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
# Bits and hash functions per key of a filter, and the listed keys that one
# cascade takes (10 MB of filters); longer lists are split over several.
BITS_PER_KEY = 10
HASHES = 4
MOST_KEYS = 8_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or if it has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def domains(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


@dataclass(frozen=True)
class BloomFilter:
    """A bit array as 64-bit words, and a number that sets its hashes apart."""

    level: int
    words: tuple[int, ...]

    def places(self, key: Column) -> list[Column]:
        return _places(key, self.level, 64 * len(self.words))

    def may_hold(self, key: Column) -> Column:
        # One constant: the optimizer folds the string into an array once.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for place in self.places(key):
            word = F.get(words, F.shiftright(place, 6).cast("int"))
            found = found & (F.getbit(word, place.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return found


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _build(keys: DataFrame, level: int, count: int) -> BloomFilter:
    size = -(-count * BITS_PER_KEY // 64)
    bits = keys.select(F.explode(F.array(*_places(F.col("key"), level, 64 * size))).alias("place"))
    word = F.shiftright("place", 6).alias("word")
    rows = bits.groupBy(word).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
    )
    words = [0] * size
    for row in rows.toLocalIterator():
        words[row["word"]] = row["bits"]
    return BloomFilter(level, tuple(words))


def build_cascade(universe: DataFrame) -> list[BloomFilter]:
    """Bloom filters that tell the listed keys of `universe` (key, listed) from all others.

    The first filter holds the listed keys, the second the other keys that
    the first lets through, the third the listed ones that the second lets
    through, and so on until none is left.  For the keys of the universe the
    answer is exact, at a few bits for each listed key.
    """
    inside, outside = universe.where("listed"), universe.where("not listed")
    cascade: list[BloomFilter] = []
    while count := inside.count():
        cascade.append(_build(inside, len(cascade), count))
        passed = outside.where(cascade[-1].may_hold(F.col("key")))
        inside, outside = tables.stored(passed, "filter_level"), inside
    return cascade


def build_cascades(universe: DataFrame, most: int = MOST_KEYS) -> list[list[BloomFilter]]:
    """Cascades for parts of `universe`, dealt out by hash, of about `most` listed keys each."""
    count = universe.where("listed").count() // most + 1
    return [build_cascade(universe.where(_cascade_of(F.col("key"), count) == i)) for i in range(count)]


def _cascade_of(key: Column, count: int) -> Column:
    return F.pmod(F.crc32(key.cast("binary")), F.lit(count))


def is_listed(key: Column, cascades: list[list[BloomFilter]]) -> Column:
    """Whether a key of the universe is listed, by the cascade that is asked for it."""
    answer = _decided(key, cascades[0])
    for i, cascade in enumerate(cascades[1:], 1):
        answer = F.when(_cascade_of(key, len(cascades)) == i, _decided(key, cascade)).otherwise(answer)
    return answer


def _decided(key: Column, cascade: list[BloomFilter]) -> Column:
    """The first filter that lacks the key decides."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        answer = F.when(cascade[level].may_hold(key), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def _rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own_verdict, text in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(own_verdict)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, listed: Column, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page's url.

    The longest rule that fits decides.  Without one, a url is blocked if its
    host or a domain above it is on the block list, and allowed otherwise.
    `listed` says of a domain (column `key`) whether it is on the list; it is
    asked once for each domain of the corpus, and the answers are packed into
    a cascade of Bloom filters, so that no page takes part in a join.  Null
    urls and those without `://` have an empty host and path and are allowed;
    repeated rows are judged each; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    hosts = pages.select(host.alias("host")).distinct()
    universe = hosts.select(F.explode(domains(F.col("host"))).alias("key")).distinct()
    universe = tables.stored(universe.withColumn("listed", F.coalesce(listed, F.lit(False))), "domains")
    cascades = build_cascades(universe)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = _rule(F.col("host"), F.col("path"), rules)
    blocked = F.exists(domains(F.col("host")), lambda key: is_listed(key, cascades))
    own = F.when(blocked, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages, with hosts listed by the words in their names."""
    listed = F.col("key").rlike(rf"^([^.]*-)?({'|'.join(LISTED_WORDS)})(-[^.]*)?(\.|$)")
    return judge_urls(tables.read(spark, data_dir, "pages"), listed)
