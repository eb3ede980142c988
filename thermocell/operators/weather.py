"""Weather-side operators: cell filter, daily means, histories and changes.

A daily mean is the unweighted, unrounded `sum(avg_tmpr_c) / count` of the
readings of one (geohash, day); a missing temperature counts as 0 °C and
every message counts, even one that repeats the values of another.  A cell's
history holds one record per day, ascending by day as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocell import schemas
from thermocell.operators.scan import ArrivalBuckets, arrival_buckets, running_totals, with_bucket
from thermocell.sources.tables import one_per_seq

NULL_DAY_ERROR = "weather reading with a geohash but no wthr_date"


def weather_with_cell(readings: DataFrame) -> DataFrame:
    """Readings that enter the daily aggregation: those with a geohash.

    A reading with a geohash but no day cannot be placed in a history and
    stops the job, as it would stop the aggregation that orders days.
    """
    # The guard tests both columns itself: Catalyst may evaluate the
    # conjuncts of a filter in any order.
    no_day = F.col("geohash").isNotNull() & F.col("wthr_date").isNull()
    guard = F.when(no_day, F.raise_error(F.lit(NULL_DAY_ERROR))).otherwise(F.lit(True))
    return readings.where(guard).where(F.col("geohash").isNotNull())


def reading_values(readings: DataFrame) -> DataFrame:
    """(seq, geohash, day, temperature) of readings with a cell, one row per
    message; null °C is 0."""
    return one_per_seq(
        weather_with_cell(readings).select(
            "seq",
            "geohash",
            F.col("wthr_date").alias("day"),
            F.coalesce(F.col("avg_tmpr_c"), F.lit(0.0)).alias("temperature"),
        )
    )


def daily_count_sum(values: DataFrame) -> DataFrame:
    """(geohash, day, readings, temperature_sum) from `reading_values` rows.

    Partial aggregation combines rows map-side, so a hot cell shuffles one
    row per (day, task) rather than its readings.
    """
    return values.groupBy("geohash", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("temperature").alias("temperature_sum"),
    )


def with_mean(daily: DataFrame) -> DataFrame:
    return daily.withColumn("temperature", F.col("temperature_sum") / F.col("readings"))


def daily_mean(readings: DataFrame) -> DataFrame:
    """Mean °C per (geohash, day) with the count and sum behind it."""
    return with_mean(daily_count_sum(reading_values(readings))).select(*[f.name for f in schemas.DAILY.fields])


def temperature_record(day: Column, temperature: Column, geohash: Column) -> Column:
    """One history record; `day` comes first so records sort by day."""
    return F.struct(day.alias("day"), temperature.alias("temperature"), geohash.alias("geohash"))


def sort_history(records: Column) -> Column:
    """Records ascending by day (binary string order)."""
    return F.sort_array(records)


def cell_history(daily: DataFrame) -> DataFrame:
    """One row per cell with its day-ordered history, from daily mean rows.

    A history holds one record per day of the calendar the data covers, so
    it stays bounded however many readings a cell receives.
    """
    return daily.groupBy("geohash").agg(
        sort_history(
            F.collect_list(temperature_record(F.col("day"), F.col("temperature"), F.col("geohash")))
        ).alias("temperature_records")
    )


def daily_mean_changes(readings: DataFrame, buckets: ArrivalBuckets | None = None) -> DataFrame:
    """Successive values of each daily mean: one row per reading, the mean of
    its (geohash, day) over readings up to and including it in arrival order."""
    values = reading_values(readings)
    if buckets is None:
        buckets = arrival_buckets([values])
    bucketed = with_bucket(values, buckets, "__b")
    scanned = running_totals(
        bucketed,
        keys=["geohash", "day"],
        order="seq",
        block="__b",
        sums={"__n": F.lit(1).cast("long"), "__s": F.col("temperature")},
    )
    return scanned.select("seq", "geohash", "day", (F.col("__s") / F.col("__n")).alias("temperature"))


def latest_per_day(changes: DataFrame) -> DataFrame:
    """The newest value per (geohash, day) out of a change list: the last
    value in arrival order replaces the older ones."""
    return changes.groupBy("geohash", "day").agg(F.max_by("temperature", "seq").alias("temperature"))


def stage_row_counts(readings: DataFrame) -> DataFrame:
    """Rows entering each weather aggregation.

    Every reading with a cell enters the per-day count and sum and then
    sends one update into its cell's history, so in a batch run both stages
    see the same number of rows.
    """
    entering = reading_values(readings).agg(F.count(F.lit(1)).alias("n"))
    return entering.select(
        F.explode(
            F.array(
                F.struct(F.lit("daily_count_sum").alias("stage"), F.col("n").alias("rows")),
                F.struct(F.lit("cell_history").alias("stage"), F.col("n").alias("rows")),
            )
        ).alias("s")
    ).select("s.stage", "s.rows")


def readings_before(readings: DataFrame, cutoff: int) -> DataFrame:
    """Readings that arrived before arrival position `cutoff`."""
    return readings.where(F.col("seq") < F.lit(cutoff))


# The same results as SQL over the landed tables (DuckDB), for tests.
DAILY_MEAN_SQL = """
SELECT geohash, wthr_date AS day, count(*) AS readings,
       sum(coalesce(avg_tmpr_c, 0.0)) AS temperature_sum,
       sum(coalesce(avg_tmpr_c, 0.0)) / count(*) AS temperature
FROM (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs) w
WHERE geohash IS NOT NULL
GROUP BY geohash, wthr_date
"""

DAILY_COUNT_SUM_SQL = """
SELECT geohash, wthr_date AS day, count(*) AS readings, sum(coalesce(avg_tmpr_c, 0.0)) AS temperature_sum
FROM (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs) w
WHERE geohash IS NOT NULL
GROUP BY geohash, wthr_date
"""

LATEST_PER_DAY_SQL = """
SELECT geohash, wthr_date AS day, sum(coalesce(avg_tmpr_c, 0.0)) / count(*) AS temperature
FROM (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs) w
WHERE geohash IS NOT NULL
GROUP BY geohash, wthr_date
"""

DAILY_MEAN_CHANGES_SQL = """
SELECT seq, geohash, wthr_date AS day,
       avg(coalesce(avg_tmpr_c, 0.0)) OVER (PARTITION BY geohash, wthr_date ORDER BY seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs) w
WHERE geohash IS NOT NULL
"""

STAGE_ROW_COUNTS_SQL = """
SELECT 'daily_count_sum' AS stage, count(DISTINCT seq) AS rows FROM weather_obs WHERE geohash IS NOT NULL
UNION ALL
SELECT 'cell_history' AS stage, count(DISTINCT seq) AS rows FROM weather_obs WHERE geohash IS NOT NULL
"""

CELL_HISTORY_SQL = """
WITH d AS (
  SELECT geohash, wthr_date AS day, sum(coalesce(avg_tmpr_c, 0.0)) / count(*) AS temperature
  FROM (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs) w
  WHERE geohash IS NOT NULL
  GROUP BY geohash, wthr_date)
SELECT geohash, list({'day': day, 'temperature': temperature, 'geohash': geohash} ORDER BY day) AS temperature_records
FROM d GROUP BY geohash
"""

CELL_HISTORY_AT_SEQ_SQL = """
WITH s AS (SELECT quantile_disc(seq, 0.5) AS cutoff FROM (SELECT DISTINCT seq FROM hotel_arrivals) x),
d AS (
  SELECT geohash, wthr_date AS day, sum(coalesce(avg_tmpr_c, 0.0)) / count(*) AS temperature
  FROM (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs) w
  WHERE geohash IS NOT NULL AND seq < (SELECT cutoff FROM s)
  GROUP BY geohash, wthr_date)
SELECT geohash, list({'day': day, 'temperature': temperature, 'geohash': geohash} ORDER BY day) AS temperature_records
FROM d GROUP BY geohash
"""
