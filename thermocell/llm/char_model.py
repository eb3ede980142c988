"""An interpolated, modified Kneser-Ney model of character 4-grams in any script.

Four UTF-16 units fill a 64-bit number exactly, so counts and probabilities
are Spark tables keyed by that number, and grow with the text they describe.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocell.llm import tables

ORDER = 4
UNIT_BITS = 16


def _folded_units() -> np.ndarray:
    """What each UTF-16 unit counts as: small letters, one digit, one white space."""
    table = np.arange(1 << UNIT_BITS, dtype=np.uint64)
    for code in range(1 << UNIT_BITS):
        c = chr(code)
        if c.isspace():
            table[code] = ord(" ")
        elif c.isdigit():
            table[code] = ord("0")
        elif len(c.lower()) == 1:
            table[code] = ord(c.lower())
    return table


FOLDED = _folded_units()


def grams(text: str) -> np.ndarray:
    """A text's 4-grams as numbers, one for each UTF-16 unit; three spaces go ahead."""
    units = np.frombuffer((" " * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), dtype="<u2")
    units = FOLDED[units]
    count = len(units) - ORDER + 1
    codes = units[:count]
    for i in range(1, ORDER):
        codes = codes << np.uint64(UNIT_BITS) | units[i : i + count]
    return codes.view(np.int64)


def _last_units(size: int) -> Column:
    return F.col("gram").bitwiseAND((1 << UNIT_BITS * size) - 1)


def _discount(orders: dict[int, tuple[int, ...]]) -> Column:
    """What to take off counts of 0, 1, 2 and more than 2, fitted for each
    order to how many of its counts are 1 to 4."""
    n, found = F.col("n"), F.lit(0.0)
    for size, counts in orders.items():
        once, twice, thrice, four = (max(c, 1) for c in counts)
        share = once / (once + 2 * twice)
        raw = (1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice)
        one, two, more = (min(max(d, 0.1), most) for most, d in enumerate(raw, 1))
        own = F.when(n == 0, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)
        found = F.when(F.col("size") == size, own).otherwise(found)
    return found


def log_probabilities(counts: DataFrame) -> DataFrame:
    """(gram, log_p): log P(last unit | the three before) of every gram in `counts`.

    `counts` (gram, n) says how often the trusted text has each gram, and lists
    those to be judged that it lacks with n = 0.  Shorter grams count in how
    many contexts they occur.  Each order's shares are joined with the
    probabilities of the order below; no group has more rows than there are
    UTF-16 units.
    """
    orders = [counts]
    for size in range(ORDER - 1, 0, -1):
        shorter = orders[-1].groupBy(_last_units(size).alias("gram"))
        orders.append(shorter.agg(F.count_if(F.col("n") > 0).alias("n")))
    sized = [rows.select(F.lit(ORDER - i).alias("size"), "gram", "n") for i, rows in enumerate(orders)]
    grams_of_all = tables.stored(reduce(DataFrame.union, sized), "gram_orders")
    numbers = [F.count_if(F.col("n") == n) for n in (1, 2, 3, 4)]
    found = {row[0]: row[1:] for row in grams_of_all.groupBy("size").agg(*numbers, F.count("*")).collect()}
    off = _discount({size: row[:4] for size, row in found.items()})
    context = Window.partitionBy("size", F.shiftrightunsigned("gram", UNIT_BITS))
    total = F.sum("n").over(context)
    shares = grams_of_all.select(
        "size",
        "gram",
        F.when(total > 0, (F.col("n") - off) / total).otherwise(0.0).alias("own"),
        F.when(total > 0, F.sum(off).over(context) / total).otherwise(1.0).alias("spare"),
    )
    symbols = found[1][4] if found else 1
    p = F.col("own") + F.col("spare") / symbols
    lower = shares.where("size = 1").select(F.col("gram").alias("shorter"), p.alias("lower"))
    for size in range(2, ORDER + 1):
        joined = shares.where(F.col("size") == size).withColumn("shorter", _last_units(size - 1)).join(lower, "shorter")
        p = F.col("own") + F.col("spare") * F.col("lower")
        lower = joined.select(F.col("gram").alias("shorter"), p.alias("lower"))
    return lower.select(F.col("shorter").alias("gram"), F.log("lower").alias("log_p"))
