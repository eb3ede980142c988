"""Data-quality reports over the feeds: the conditions that change or hide
enrichment results -- late days, day spellings that misorder histories,
cells that never meet, near-miss cell spellings, repeated landings and the
hot cells that dominate the joins.

Every report aggregates before it joins, so a hot cell contributes one row
per cell (or per cell and day) to any join, never its raw readings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermocell.operators.scan import ArrivalBuckets, arrival_buckets, running_totals, with_bucket
from thermocell.sources.tables import one_per_seq

# A day written as yyyy-mm-dd with ASCII digits; \z anchors at the very end.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def cell_key(cell):
    """A cell spelling with surrounding spaces trimmed and ASCII letters lower-cased."""
    return F.translate(F.trim(cell), _UPPER, _LOWER)


def late_readings(readings: DataFrame, buckets: ArrivalBuckets | None = None) -> DataFrame:
    """Readings for a day earlier (as text) than the latest day their cell
    had already reported by then: (seq, geohash, day, latest_day)."""
    cells = one_per_seq(readings.where(F.col("geohash").isNotNull()).select("seq", "geohash", "wthr_date"))
    if buckets is None:
        buckets = arrival_buckets([cells])
    scanned = running_totals(
        with_bucket(cells, buckets, "__b"),
        keys=["geohash"],
        order="seq",
        block="__b",
        inclusive=False,
        maxes={"latest_day": F.col("wthr_date")},
    )
    return scanned.where(F.col("wthr_date").isNotNull() & (F.col("wthr_date") < F.col("latest_day"))).select(
        "seq", "geohash", F.col("wthr_date").alias("day"), "latest_day"
    )


def nonstandard_days(readings: DataFrame) -> DataFrame:
    """Readings whose day is not written as yyyy-mm-dd: (seq, geohash, day)."""
    day = F.col("wthr_date")
    standard = (F.length(day) == 10) & day.rlike(ISO_DAY)
    return one_per_seq(
        readings.where(F.col("geohash").isNotNull() & day.isNotNull() & ~standard).select(
            "seq", "geohash", day.alias("day")
        )
    )


def weather_cells(readings: DataFrame) -> DataFrame:
    """One row per weather cell with its message count and distinct days."""
    with_cell = one_per_seq(readings.where(F.col("geohash").isNotNull()).select("seq", "geohash", "wthr_date"))
    return with_cell.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("wthr_date").alias("days")
    )


def hotel_cells(hotels: DataFrame) -> DataFrame:
    """One row per geohash any hotel message names."""
    return hotels.where(F.col("geohash").isNotNull()).select("geohash").distinct()


def cells_without_hotels(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Weather cells no hotel names exactly: (geohash, readings, days)."""
    return weather_cells(readings).join(hotel_cells(hotels), on="geohash", how="left_anti")


def hotels_without_history(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """(id, geohash, messages) for hotel messages whose cell never gets weather."""
    messages = one_per_seq(hotels.where(F.col("geohash").isNotNull()).select("seq", "id", "geohash"))
    per_hotel = messages.groupBy("id", "geohash").agg(F.count(F.lit(1)).alias("messages"))
    cells = readings.where(F.col("geohash").isNotNull()).select("geohash").distinct()
    return per_hotel.join(cells, on="geohash", how="left_anti").select("id", "geohash", "messages")


def cell_case_mismatch(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Hotel messages that miss weather only through case or surrounding
    spaces: (seq, id, geohash, weather_geohash), the latter the smallest
    weather spelling with the same key."""
    cells = readings.where(F.col("geohash").isNotNull()).select("geohash").distinct()
    by_key = cells.groupBy(cell_key(F.col("geohash")).alias("__key")).agg(F.min("geohash").alias("weather_geohash"))
    messages = one_per_seq(hotels.where(F.col("geohash").isNotNull()).select("seq", "id", "geohash"))
    missing = messages.join(cells, on="geohash", how="left_anti")
    return missing.join(by_key, missing["geohash"].isNotNull() & (cell_key(missing["geohash"]) == by_key["__key"])).select(
        "seq", "id", "geohash", "weather_geohash"
    )


def hot_cells(readings: DataFrame, hotels: DataFrame, top: int = 10) -> DataFrame:
    """The `top` cells with the most readings, ties by geohash, with the
    number of hotel messages naming each: (rank, geohash, readings,
    hotel_messages).  The ranking is a top-k, so only `top` rows leave the
    per-partition top-k step."""
    with_cell = one_per_seq(readings.where(F.col("geohash").isNotNull()).select("seq", "geohash"))
    counts = with_cell.groupBy("geohash").agg(F.count(F.lit(1)).alias("readings"))
    ranked = counts.orderBy(F.col("readings").desc(), F.col("geohash").asc()).limit(top)
    # At most `top` rows: safe to broadcast.
    top_cells = F.broadcast(ranked)
    hotel_counts = (
        one_per_seq(hotels.select("seq", "geohash").join(top_cells.select("geohash"), on="geohash", how="left_semi"))
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("hotel_messages"))
    )
    w = Window.orderBy(F.col("readings").desc(), F.col("geohash").asc())
    return (
        top_cells.join(F.broadcast(hotel_counts), on="geohash", how="left")
        .select(
            F.row_number().over(w).alias("rank"),
            "geohash",
            "readings",
            F.coalesce(F.col("hotel_messages"), F.lit(0)).cast("long").alias("hotel_messages"),
        )
    )


def cell_day_coverage(readings: DataFrame) -> DataFrame:
    """Per weather cell: readings, distinct days, the first and last day
    written as yyyy-mm-dd, and how many calendar days in that span have no
    reading -- gaps where a station stopped sending.

    (geohash, readings, days, first_day, last_day, missing_days); the span
    and gaps count only standard days (null when a cell has none).
    """
    msgs = one_per_seq(readings.where(F.col("geohash").isNotNull()).select("seq", "geohash", "wthr_date"))
    day = F.col("wthr_date")
    standard = day.isNotNull() & (F.length(day) == 10) & day.rlike(ISO_DAY)
    as_date = F.when(standard, F.try_to_date(day, "yyyy-MM-dd"))
    # Summed up per day first: counting distinct days of all readings would
    # repeat and sort each reading several times.  A standard day is one date.
    daily = msgs.groupBy("geohash", "wthr_date").agg(F.count(F.lit(1)).alias("readings"))
    per_cell = daily.withColumn("__date", as_date).groupBy("geohash").agg(
        F.sum("readings").alias("readings"),
        F.count("wthr_date").alias("days"),
        F.min(F.when(F.col("__date").isNotNull(), day)).alias("first_day"),
        F.max(F.when(F.col("__date").isNotNull(), day)).alias("last_day"),
        F.count("__date").alias("__dated"),
    )
    span = F.datediff(F.to_date("last_day"), F.to_date("first_day")) + F.lit(1)
    return per_cell.select(
        "geohash",
        "readings",
        "days",
        "first_day",
        "last_day",
        F.when(F.col("first_day").isNotNull(), span - F.col("__dated")).cast("long").alias("missing_days"),
    )


def repeated_messages(tables: dict[str, DataFrame]) -> DataFrame:
    """(source, seq, copies) for each seq landed more than once in a table.

    `tables` maps a source name to its landed rows, copies included.
    """
    out = None
    for name, df in tables.items():
        rep = (
            df.groupBy("seq")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("source"), "seq", "copies")
        )
        out = rep if out is None else out.unionByName(rep)
    return out


def missing_temperature_effect(readings: DataFrame, hotels: DataFrame, buckets: ArrivalBuckets | None = None) -> DataFrame:
    """Daily means that readings without °C, counted as 0 °C, have distorted.

    Each comes with the mean of the other readings, null if there are none, and
    the number of hotels that arrived in the cell after its first such reading
    and so were published with a wrong value.
    """
    unknown = F.col("avg_tmpr_c").isNull()
    rows = readings.where("geohash is not null and wthr_date is not null")
    days = (
        one_per_seq(rows.select("seq", "geohash", F.col("wthr_date").alias("day"), "avg_tmpr_c"))
        .groupBy("geohash", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(unknown, F.lit(1))).alias("missing"),
            F.avg(F.coalesce("avg_tmpr_c", F.lit(0.0))).alias("temperature"),
            F.avg("avg_tmpr_c").alias("corrected"),
            F.min(F.when(unknown, F.col("seq"))).alias("first"),
        )
        .where("missing > 0")
    )
    details = F.struct("day", "readings", "missing", "temperature", "corrected")
    last = hotels.where("geohash is not null and id is not null").groupBy("geohash", "id").agg(F.max("seq").alias("last"))
    # Counted from the latest arrival back: a day then finds the hotels after it.
    backwards = days.select("geohash", (-F.col("first")).alias("seq"), details.alias("details")).unionByName(
        last.select("geohash", (-F.col("last")).alias("seq")), allowMissingColumns=True
    )
    bucketed = with_bucket(backwards, buckets or arrival_buckets([readings, hotels]).reversed(), "block")
    hotel = F.col("details").isNull().cast("long")
    counted = running_totals(bucketed, keys=["geohash"], order="seq", block="block", sums={"hotels": hotel})
    return counted.where("details is not null").select("geohash", "details.*", "hotels")


def station_bias(readings: DataFrame) -> DataFrame:
    """How much warmer or colder each station reads than the others of its cell.

    A station is a position in a cell.  Its difference on a day is taken from
    sums per station and per cell, so no two stations are ever paired; the days
    that it shares with others weigh the same.
    """
    finite = [F.abs(c) < float("inf") for c in ("avg_tmpr_c", "lat", "lng")]
    known = readings.where(reduce(Column.__and__, finite)).where("geohash is not null and wthr_date is not null")
    values = one_per_seq(known.select("seq", "geohash", "wthr_date", "lat", "lng", "avg_tmpr_c"))
    own = values.groupBy("geohash", "wthr_date", "lat", "lng").agg(F.count(F.lit(1)).alias("n"), F.sum("avg_tmpr_c").alias("s"))
    cell = own.groupBy("geohash", "wthr_date").agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    shared = own.join(cell, ["geohash", "wthr_date"]).where("all_n > n")
    difference = F.col("s") / F.col("n") - (F.col("all_s") - F.col("s")) / (F.col("all_n") - F.col("n"))
    return shared.groupBy("geohash", "lat", "lng").agg(
        F.count(F.lit(1)).alias("days"), F.avg(difference).alias("bias_c"), F.stddev_pop(difference).alias("spread_c")
    )



# The same results as SQL over the landed tables (DuckDB), for tests.
LATE_READINGS_SQL = """
WITH w AS (SELECT DISTINCT seq, wthr_date, geohash FROM weather_obs WHERE geohash IS NOT NULL),
     r AS (SELECT seq, geohash, wthr_date,
                  max(wthr_date) OVER (PARTITION BY geohash ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_day
           FROM w)
SELECT seq, geohash, wthr_date AS day, latest_day FROM r
WHERE wthr_date IS NOT NULL AND wthr_date < latest_day
"""

NONSTANDARD_DAYS_SQL = """
SELECT DISTINCT seq, geohash, wthr_date AS day FROM weather_obs
WHERE geohash IS NOT NULL AND wthr_date IS NOT NULL
  AND NOT regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
"""

CELLS_WITHOUT_HOTELS_SQL = """
SELECT geohash, count(DISTINCT seq) AS readings, count(DISTINCT wthr_date) AS days
FROM weather_obs
WHERE geohash IS NOT NULL AND geohash NOT IN (SELECT geohash FROM hotel_arrivals WHERE geohash IS NOT NULL)
GROUP BY geohash
"""

HOTELS_WITHOUT_HISTORY_SQL = """
SELECT id, geohash, count(DISTINCT seq) AS messages
FROM hotel_arrivals
WHERE geohash IS NOT NULL AND geohash NOT IN (SELECT geohash FROM weather_obs WHERE geohash IS NOT NULL)
GROUP BY id, geohash
"""

HOT_CELLS_SQL = """
WITH c AS (SELECT geohash, count(DISTINCT seq) AS readings FROM weather_obs WHERE geohash IS NOT NULL GROUP BY geohash),
     h AS (SELECT geohash, count(DISTINCT seq) AS hotel_messages FROM hotel_arrivals GROUP BY geohash),
     t AS (SELECT * FROM c ORDER BY readings DESC, geohash LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.readings DESC, t.geohash) AS INTEGER) AS rank,
       t.geohash, t.readings, coalesce(h.hotel_messages, 0) AS hotel_messages
FROM t LEFT JOIN h ON h.geohash = t.geohash
"""

CELL_DAY_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT seq, geohash, wthr_date FROM weather_obs WHERE geohash IS NOT NULL),
     d AS (SELECT *, CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(wthr_date, '%Y-%m-%d')::DATE END AS dt FROM m)
SELECT geohash, count(*) AS readings, count(DISTINCT wthr_date) AS days,
       min(CASE WHEN dt IS NOT NULL THEN wthr_date END) AS first_day,
       max(CASE WHEN dt IS NOT NULL THEN wthr_date END) AS last_day,
       CASE WHEN min(dt) IS NOT NULL
            THEN CAST(date_diff('day', min(dt), max(dt)) + 1 - count(DISTINCT dt) AS BIGINT) END AS missing_days
FROM d GROUP BY geohash
"""

REPEATED_MESSAGES_SQL = """
SELECT 'weather_obs' AS source, seq, count(*) AS copies FROM weather_obs GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'hotel_arrivals', seq, count(*) FROM hotel_arrivals GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'weather_msgs', seq, count(*) FROM weather_msgs GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'hotel_msgs', seq, count(*) FROM hotel_msgs GROUP BY seq HAVING count(*) > 1
"""

CELL_CASE_MISMATCH_SQL = """
WITH wc AS (SELECT DISTINCT geohash FROM weather_obs WHERE geohash IS NOT NULL),
     h AS (SELECT DISTINCT seq, id, geohash FROM hotel_arrivals WHERE geohash IS NOT NULL)
SELECT h.seq, h.id, h.geohash, min(wc.geohash) AS weather_geohash
FROM h JOIN wc
  ON translate(trim(h.geohash), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(wc.geohash), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE h.geohash NOT IN (SELECT geohash FROM wc)
GROUP BY h.seq, h.id, h.geohash
"""

MISSING_TEMPERATURE_EFFECT_SQL = """
WITH w AS (SELECT DISTINCT seq, avg_tmpr_c AS c, wthr_date AS day, geohash FROM weather_obs
           WHERE geohash IS NOT NULL AND wthr_date IS NOT NULL),
d AS (SELECT geohash, day, count(*) AS readings, count(*) FILTER (c IS NULL) AS missing, avg(coalesce(c, 0.0)) AS temperature,
             avg(c) AS corrected, min(seq) FILTER (c IS NULL) AS first
      FROM w GROUP BY geohash, day)
SELECT geohash, day, readings, missing, temperature, corrected,
       (SELECT count(DISTINCT id) FROM hotel_arrivals h WHERE h.geohash = d.geohash AND h.seq > d.first) AS hotels
FROM d WHERE missing > 0
"""

STATION_BIAS_SQL = """
WITH w AS (SELECT DISTINCT seq, geohash, wthr_date AS day, lat, lng, avg_tmpr_c AS c FROM weather_obs
           WHERE geohash IS NOT NULL AND wthr_date IS NOT NULL AND isfinite(avg_tmpr_c) AND isfinite(lat) AND isfinite(lng)),
s AS (SELECT DISTINCT geohash, day, lat, lng FROM w),
d AS (SELECT s.geohash, s.lat, s.lng, s.day,
             avg(c) FILTER (w.lat = s.lat AND w.lng = s.lng) - avg(c) FILTER (w.lat <> s.lat OR w.lng <> s.lng) AS difference
      FROM s JOIN w ON w.geohash = s.geohash AND w.day = s.day GROUP BY ALL)
SELECT geohash, lat, lng, count(*) AS days, avg(difference) AS bias_c, stddev_pop(difference) AS spread_c
FROM d WHERE difference IS NOT NULL GROUP BY geohash, lat, lng
"""
