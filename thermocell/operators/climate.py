"""Cell temperatures by calendar date, and what to expect of them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR = 365.25
# How many days' worth of evidence a cell's own level and yearly course need to
# weigh as much as those of all cells.
LEVEL_DAYS = 3.0
COURSE_DAYS = 30.0


def date_means(daily: DataFrame) -> DataFrame:
    """(geohash, date, temperature) from daily means.  Days that are no calendar
    date are left out, and two spellings of a date are one date."""
    date = F.when(F.col("day").rlike(r"^\d{4}-\d{1,2}-\d{1,2}\z"), F.expr("try_cast(day AS date)"))
    return (
        daily.select("geohash", date.alias("date"), "readings", "temperature_sum")
        .where(F.col("date").isNotNull())
        .groupBy("geohash", "date")
        .agg((F.sum("temperature_sum") / F.sum("readings")).alias("temperature"))
    )


def _season(date: Column) -> list[Column]:
    """A constant and the yearly wave on `date`."""
    angle = F.dayofyear(date) * (2 * math.pi / YEAR)
    return [F.lit(1.0), F.cos(angle), F.sin(angle)]


def _fit(value: Column, date: Column, level: float, course: float) -> list[Column]:
    """Aggregates for the ridge regression of `value` on the season: a level and
    the two weights of the wave, each drawn to 0 by so many days."""
    x = _season(date)
    a, b, c = (
        [F.sum(x[i] * x[j]) + (level if i == 0 else course) * (i == j) for i in range(3)] for j in range(3)
    )
    y = [F.sum(x[i] * value) for i in range(3)]

    def volume(u, v, w):  # the determinant of three columns
        return (
            u[0] * (v[1] * w[2] - v[2] * w[1]) + u[1] * (v[2] * w[0] - v[0] * w[2]) + u[2] * (v[0] * w[1] - v[1] * w[0])
        )

    whole = volume(a, b, c)
    return [volume(y, b, c) / whole, volume(a, y, c) / whole, volume(a, b, y) / whole]


def _on(date: Column, weights: list[Column]) -> Column:
    return sum(w * x for w, x in zip(weights, _season(date), strict=True))


def temperature_forecast(dates: DataFrame, last: str, days: int) -> DataFrame:
    """(geohash, date, predicted_c, actual_c) for the `days` dates after `last`
    of each cell with a temperature up to then.

    All cells together give a level and a yearly course.  A cell's own differ
    from them as far as its dates bear it out, so one with a few dates gets a
    sensible course too.  Later dates serve as actual_c only.
    """
    end = F.lit(last).cast("date")
    known = dates.where(F.col("date") <= end)
    weights = known.agg(F.array(*_fit(F.col("temperature"), F.col("date"), 1e-6, 1.0)).alias("w")).first()["w"]
    common = [F.lit(w) for w in weights]
    rest = F.col("temperature") - _on(F.col("date"), common)
    cells = known.groupBy("geohash").agg(F.array(*_fit(rest, F.col("date"), LEVEL_DAYS, COURSE_DAYS)).alias("own"))
    ahead = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days))).alias("date")
    weights = [w + F.col("own")[i] for i, w in enumerate(common)]
    actual = dates.where(F.col("date") > end).withColumnRenamed("temperature", "actual_c")
    return cells.select("geohash", "own", ahead).join(actual, ["geohash", "date"], "left").select(
        "geohash", "date", _on(F.col("date"), weights).alias("predicted_c"), "actual_c"
    )
