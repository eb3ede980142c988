"""Reports and tables about hotels over time: versions, climate, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocell import schemas
from thermocell.operators.climate import date_means
from thermocell.operators.enrich import PAYLOAD, latest_message_per_id
from thermocell.operators.weather import reading_values, sort_history, temperature_record
from thermocell.sources.tables import one_per_seq

DETAILS = [*PAYLOAD[1:], "geohash"]


def hotel_versions(hotels: DataFrame) -> DataFrame:
    """Each version of a hotel's details, valid from its first message until
    the next version's (null for the current one).

    A version ends where a message differs from the one before it in any
    detail; the records that a hotel arrives with are no detail.  Messages
    without an id are left out.
    """
    rows = one_per_seq(hotels.where(F.col("id").isNotNull()).select("seq", "id", *DETAILS))
    by_arrival = Window.partitionBy("id").orderBy("seq")
    details = F.struct(*DETAILS)
    starts = (~F.lag(details).over(by_arrival).eqNullSafe(details)).cast("int")
    numbered = rows.withColumn("starts", starts).withColumn("version", F.sum("starts").over(by_arrival).cast("int"))
    # All messages of a version have the same details.
    versions = numbered.groupBy("id", "version").agg(
        F.min("seq").alias("valid_from"), F.count(F.lit(1)).alias("messages"), F.min_by(details, "seq").alias("details")
    )
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "valid_from", following.alias("valid_to"), "messages", "details.*")


def hotel_month_climate(daily: DataFrame, hotels: DataFrame) -> DataFrame:
    """What to expect at each hotel per calendar month, all years together,
    from the daily means of the cell that its latest message names.

    Days that are no calendar date are left out, and two spellings of a date
    are one date.
    """
    months = date_means(daily).groupBy("geohash", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("temperature").alias("mean_c"),
        F.min("temperature").alias("min_c"),
        F.max("temperature").alias("max_c"),
    )
    cells = latest_message_per_id(hotels.where(F.col("id").isNotNull()).select("seq", "id", "geohash"))
    return cells.select("id", "geohash").join(months, "geohash").select("id", *months.columns)


def result_corrections(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """The days of each hotel's last published history that later readings
    have added or revised, with their present means.

    Readings are summed up per cell and day first, with the first and last
    arrival, so that hotels meet one row per cell and never its readings.
    """
    daily = reading_values(readings).groupBy("geohash", "day").agg(
        F.avg("temperature").alias("temperature"), F.min("seq").alias("first"), F.max("seq").alias("last")
    )
    record = temperature_record(F.col("day"), F.col("temperature"), F.col("geohash"))
    days = daily.groupBy("geohash").agg(F.collect_list(F.struct("first", "last", record.alias("record"))).alias("days"))
    published = latest_message_per_id(hotels.where(F.col("id").isNotNull()).select("seq", "id", "geohash"))
    corrected = published.join(days, "geohash").withColumn("days", F.filter("days", lambda d: d["last"] > F.col("seq")))
    added = F.size(F.filter("days", lambda d: d["first"] > F.col("seq"))).cast("long")
    return corrected.where(F.size("days") > 0).select(
        "seq",
        "id",
        "geohash",
        added.alias("days_added"),
        (F.size("days") - added).alias("days_revised"),
        sort_history(F.col("days.record")).cast(schemas.HISTORY).alias("temperature_records"),
    )


# The same results as SQL over the landed tables (DuckDB), for tests.
HOTEL_VERSIONS_SQL = """
WITH m AS (SELECT DISTINCT seq, id, name, country, city, address, latitude, longitude, geohash
           FROM hotel_arrivals WHERE id IS NOT NULL),
p AS (SELECT *, row(name, country, city, address, latitude, longitude, geohash)::VARCHAR AS d,
             lag(row(name, country, city, address, latitude, longitude, geohash)::VARCHAR)
               OVER (PARTITION BY id ORDER BY seq) AS before FROM m),
v AS (SELECT *, sum(CASE WHEN d IS DISTINCT FROM before THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY seq) AS version FROM p)
SELECT id, version::INT AS version, min(seq) AS valid_from,
       lead(min(seq)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS messages,
       name, country, city, address, latitude, longitude, geohash
FROM v GROUP BY id, version, name, country, city, address, latitude, longitude, geohash
"""

HOTEL_MONTH_CLIMATE_SQL = """
WITH w AS (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs WHERE geohash IS NOT NULL),
d AS (SELECT geohash, try_cast(wthr_date AS DATE) AS date, avg(coalesce(avg_tmpr_c, 0.0)) AS t
      FROM w WHERE regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') GROUP BY ALL),
h AS (SELECT id, arg_max(geohash, seq) AS geohash FROM hotel_arrivals
      WHERE id IS NOT NULL AND geohash IS NOT NULL GROUP BY id)
SELECT id, geohash, month(date)::INT AS month, count(*) AS days, avg(t) AS mean_c, min(t) AS min_c, max(t) AS max_c
FROM h JOIN d USING (geohash) WHERE date IS NOT NULL GROUP BY ALL
"""

RESULT_CORRECTIONS_SQL = """
WITH w AS (SELECT DISTINCT seq, avg_tmpr_c, wthr_date AS day, geohash FROM weather_obs WHERE geohash IS NOT NULL),
d AS (SELECT geohash, day, avg(coalesce(avg_tmpr_c, 0.0)) AS temperature, min(seq) AS first, max(seq) AS last
      FROM w GROUP BY ALL),
h AS (SELECT id, max(seq) AS seq, arg_max(geohash, seq) AS geohash FROM hotel_arrivals
      WHERE id IS NOT NULL AND geohash IS NOT NULL GROUP BY id)
SELECT h.seq, h.id, h.geohash, count(*) FILTER (d.first > h.seq) AS days_added,
       count(*) FILTER (d.first < h.seq) AS days_revised,
       list({'day': day, 'temperature': temperature, 'geohash': h.geohash} ORDER BY day) AS temperature_records
FROM h JOIN d ON d.geohash = h.geohash AND d.last > h.seq GROUP BY h.seq, h.id, h.geohash
"""
