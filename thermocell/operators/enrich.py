"""Hotel enrichment: attach a cell's temperature history to each hotel message.

Two forms:

* snapshot -- every reading of the cell counts, whenever it arrived (the
  case of a feed whose weather all came first);
* as of arrival -- a hotel sees only readings with a smaller `seq`, which is
  what a streaming job emits as each hotel arrives.

Hotels are matched on the exact geohash string; a hotel without a geohash
gives no row.  The history a hotel arrived with is always replaced, and a
cell without readings gives `[]`.  Re-sent hotels give one row per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermocell import schemas
from thermocell.operators import asof
from thermocell.operators.scan import ArrivalBuckets, arrival_buckets
from thermocell.operators.weather import cell_history, daily_count_sum, reading_values, with_mean
from thermocell.sources.tables import one_per_seq

PAYLOAD = ["id", "name", "country", "city", "address", "latitude", "longitude"]
FLAT_COLUMNS = ["seq", "id", "geohash", "day", "temperature"]


def hotels_by_cell(hotels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Hotel messages that can be enriched (those with a geohash), one row
    per message, with `columns` (default all)."""
    with_cell = hotels.where(F.col("geohash").isNotNull())
    return one_per_seq(with_cell.select(*columns) if columns else with_cell)


def attach_history(history):
    """The enriched history column: the matched history, or `[]` if none."""
    return F.coalesce(history, F.array().cast(schemas.HISTORY)).alias("temperature_records")


def _hotel_output(df: DataFrame, history_col) -> DataFrame:
    return df.select("seq", *PAYLOAD, "geohash", attach_history(history_col))


def enrich_snapshot(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Each hotel message with its cell's full history.

    The history table has one row per cell, bounded by the day range; the
    join to hotels is a plain equi-join on the cell.  Spark broadcasts the
    history side when its measured size is small and otherwise sort-merges,
    splitting the hot cell's hotel partition (adaptive skew join).
    """
    history = cell_history(with_mean(daily_count_sum(reading_values(readings))))
    hotel_cols = hotels_by_cell(hotels, ["seq", *PAYLOAD, "geohash"])
    joined = hotel_cols.join(history, on="geohash", how="left")
    return _hotel_output(joined, F.col("temperature_records"))


def enrich_stored(hotels: DataFrame, histories: DataFrame) -> DataFrame:
    """`enrich_snapshot` for hotels and histories that lie stored by cell (see
    `sources.by_cell`): buckets are joined in place."""
    joined = hotels.join(histories, on=["geohash", "part"], how="left")
    return _hotel_output(joined, histories["temperature_records"])


def enrich_asof(
    readings: DataFrame, hotels: DataFrame, buckets: ArrivalBuckets | None = None, scratch: str | None = None
) -> DataFrame:
    """Each hotel message with its cell's history as it stood on arrival.

    `scratch` is an optional folder for intermediates read more than once.
    """
    values = reading_values(readings)
    hotel_cols = hotels_by_cell(hotels, ["seq", "geohash", *PAYLOAD])
    if buckets is None:
        buckets = arrival_buckets([values, hotel_cols])
    nested = asof.hotel_histories(asof.as_of_served(values, hotel_cols, buckets, scratch))
    return _hotel_output(nested.select("seq", "geohash", "__hotel.*", "temperature_records"), F.col("temperature_records"))


def enrich_asof_flat(
    readings: DataFrame, hotels: DataFrame, buckets: ArrivalBuckets | None = None, scratch: str | None = None
) -> DataFrame:
    """One row per hotel message and as-of history record; a hotel with an
    empty history keeps one row with null day and temperature."""
    values = reading_values(readings)
    hotel_cols = hotels_by_cell(hotels, ["seq", "geohash", "id"])
    if buckets is None:
        buckets = arrival_buckets([values, hotel_cols])
    nested = asof.hotel_histories(asof.as_of_served(values, hotel_cols, buckets, scratch))
    return flatten(nested.select("seq", F.col("__hotel.id").alias("id"), "geohash", "temperature_records"))


def enrich_snapshot_flat(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per hotel message and record of its cell's full history."""
    daily = with_mean(daily_count_sum(reading_values(readings))).select("geohash", "day", "temperature")
    hotel_cols = hotels_by_cell(hotels, ["seq", "id", "geohash"])
    return hotel_cols.join(daily, on="geohash", how="left").select(*FLAT_COLUMNS)


def latest_message_per_id(hotels: DataFrame) -> DataFrame:
    """For each hotel id, its latest message that has a geohash."""
    cols = [c for c in hotels.columns]
    with_cell = hotels.where(F.col("geohash").isNotNull())
    latest = with_cell.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("__m"))
    return latest.select("__m.*")


def hotel_latest_enrichment(
    readings: DataFrame, hotels: DataFrame, buckets: ArrivalBuckets | None = None, scratch: str | None = None
) -> DataFrame:
    """One as-of enriched row per hotel id: that of its latest message.

    Only the chosen messages are enriched: a hotel's as-of history depends
    on the readings before it alone, not on the other hotels.
    """
    return enrich_asof(readings, latest_message_per_id(hotels), buckets, scratch)


def hotel_current_snapshot(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per hotel id: its latest details with its cell's full history."""
    return enrich_snapshot(readings, latest_message_per_id(hotels))


def resent_hotels(hotels: DataFrame) -> DataFrame:
    """The messages of hotels that have sent several with a geohash."""
    sent = hotels_by_cell(hotels, ["seq", "id", "geohash"]).groupBy(F.col("id").alias("__id"))
    several = sent.agg(F.count(F.lit(1)).alias("messages")).where("messages > 1")
    return hotels.join(several, F.col("id").eqNullSafe(F.col("__id")), "left_semi")


def enrichment_drift(enriched: DataFrame) -> DataFrame:
    """How a hotel's enrichment changed from its previous message.

    For each enriched hotel message that follows an earlier enriched message
    of the same id: (seq, id, prev_seq, geohash, prev_geohash, days,
    days_added, days_removed, days_changed) -- days in its history, days
    new since the previous message, days no longer present (a changed cell),
    and days present in both whose mean changed.  Set differences are
    hash-based, so each comparison is linear in the history length.
    """
    w = Window.partitionBy("id").orderBy("seq")
    paired = enriched.select(
        "seq",
        "id",
        "geohash",
        "temperature_records",
        F.lag("seq").over(w).alias("prev_seq"),
        F.lag("geohash").over(w).alias("prev_geohash"),
        F.lag("temperature_records").over(w).alias("__prev"),
    ).where(F.col("prev_seq").isNotNull())
    cur_days, prev_days = F.col("temperature_records.day"), F.col("__prev.day")

    def day_means(col: str):
        return F.transform(col, lambda r: F.struct(r["day"].alias("d"), r["temperature"].alias("t")))

    added = F.size(F.array_except(cur_days, prev_days))
    differing = F.size(F.array_except(day_means("temperature_records"), day_means("__prev")))
    return paired.select(
        "seq",
        "id",
        "prev_seq",
        "geohash",
        "prev_geohash",
        F.size("temperature_records").alias("days"),
        added.alias("days_added"),
        F.size(F.array_except(prev_days, cur_days)).alias("days_removed"),
        (differing - added).alias("days_changed"),
    )


def flatten(enriched: DataFrame) -> DataFrame:
    """One row per record of an enriched hotel table; `[]` gives one null row."""
    rec = F.explode_outer("temperature_records").alias("r")
    return enriched.select("seq", "id", "geohash", rec).select(
        "seq", "id", "geohash", F.col("r.day").alias("day"), F.col("r.temperature").alias("temperature")
    )


# The same results as SQL over the landed tables (DuckDB), for tests: one
# row per hotel message and history day (null day for an empty history).
ENRICH_ASOF_FLAT_SQL = """
WITH w AS (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs WHERE geohash IS NOT NULL),
     h AS (SELECT DISTINCT seq, id, geohash FROM hotel_arrivals WHERE geohash IS NOT NULL)
SELECT h.seq, h.id, h.geohash, w.wthr_date AS day,
       sum(coalesce(w.avg_tmpr_c, 0.0)) / count(w.seq) AS temperature
FROM h LEFT JOIN w ON w.geohash = h.geohash AND w.seq < h.seq
GROUP BY h.seq, h.id, h.geohash, w.wthr_date
"""

ENRICH_SNAPSHOT_FLAT_SQL = """
WITH w AS (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs WHERE geohash IS NOT NULL),
     h AS (SELECT DISTINCT seq, id, geohash FROM hotel_arrivals WHERE geohash IS NOT NULL)
SELECT h.seq, h.id, h.geohash, w.wthr_date AS day,
       sum(coalesce(w.avg_tmpr_c, 0.0)) / count(w.seq) AS temperature
FROM h LEFT JOIN w ON w.geohash = h.geohash
GROUP BY h.seq, h.id, h.geohash, w.wthr_date
"""


def _nested_sql(condition: str, latest_per_id: bool) -> str:
    latest = "QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY h.seq DESC) = 1" if latest_per_id else ""
    return f"""
WITH w AS (SELECT DISTINCT seq, avg_tmpr_c, wthr_date, geohash FROM weather_obs WHERE geohash IS NOT NULL),
     h AS (SELECT DISTINCT seq, id, name, country, city, address, latitude, longitude, geohash
           FROM hotel_arrivals WHERE geohash IS NOT NULL),
     d AS (SELECT h.seq, h.geohash, w.wthr_date AS day,
                  sum(coalesce(w.avg_tmpr_c, 0.0)) / count(*) AS temperature
           FROM h JOIN w ON w.geohash = h.geohash {condition}
           GROUP BY h.seq, h.geohash, w.wthr_date),
     l AS (SELECT seq, list({{'day': day, 'temperature': temperature, 'geohash': geohash}} ORDER BY day) AS recs
           FROM d GROUP BY seq)
SELECT h.seq, h.id, h.name, h.country, h.city, h.address, h.latitude, h.longitude, h.geohash,
       coalesce(l.recs, []::STRUCT(day VARCHAR, temperature DOUBLE, geohash VARCHAR)[]) AS temperature_records
FROM h LEFT JOIN l ON l.seq = h.seq
{latest}
"""


ENRICH_ASOF_SQL = _nested_sql("AND w.seq < h.seq", latest_per_id=False)
ENRICH_SNAPSHOT_SQL = _nested_sql("", latest_per_id=False)
HOTEL_LATEST_ENRICHMENT_SQL = _nested_sql("AND w.seq < h.seq", latest_per_id=True)
HOTEL_CURRENT_SNAPSHOT_SQL = _nested_sql("", latest_per_id=True)
