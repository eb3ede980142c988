"""Batch jobs over a data folder of landed tables.

Each job takes a session and the folder holding the tables (`weather_obs`,
`hotel_arrivals`, `weather_msgs`, `hotel_msgs`) and returns a DataFrame.
Jobs that publish something (a typed table, a quarantine, a message feed,
a keyed table) write it under a fresh folder in the shared state folder
(`spark.checkpoint.dir`) and return what they wrote, read back, so the
returned rows are exactly the published ones and nothing is computed twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocell import schemas
from thermocell.functions import codec
from thermocell.operators import accumulate, climate, enrich, hotels as hotel_reports, quality, stations, weather
from thermocell.operators.scan import ArrivalBuckets, arrival_buckets
from thermocell.plans.order import lower_median
from thermocell.session import new_job_dir, remove_own
from thermocell.sources import by_cell, feeds, tables
from thermocell.sources.keyed import KeyedTable


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.weather_obs(spark, data_dir), tables.hotel_arrivals(spark, data_dir)


def _buckets(spark: SparkSession, data_dir: str) -> ArrivalBuckets:
    """Arrival buckets fitted to the raw tables' seq columns."""
    return arrival_buckets(
        [
            tables.read_table(spark, data_dir, tables.WEATHER_OBS).select("seq"),
            tables.read_table(spark, data_dir, tables.HOTEL_ARRIVALS).select("seq"),
        ]
    )


# --- enrichment of the typed tables -------------------------------------


def enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel message with its cell's history as it stood on arrival."""
    readings, hotels = _inputs(spark, data_dir)
    return enrich.enrich_asof(readings, hotels, _buckets(spark, data_dir), new_job_dir(spark, "enrich_asof"))


def enrich_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel message with its cell's full history."""
    readings, hotels = _inputs(spark, data_dir)
    return enrich.enrich_snapshot(readings, hotels)


def enrich_stored_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """As `enrich_snapshot`, from hotels and histories stored by cell: with new
    histories, the stored hotels are enriched again without moving them."""
    readings, hotels = _inputs(spark, data_dir)
    out = new_job_dir(spark, "by_cell")
    run = out.rsplit("/", 1)[1]
    columns = ["seq", *enrich.PAYLOAD, "geohash"]
    stored = by_cell.store_hotels(enrich.hotels_by_cell(hotels, columns), f"hotels_{run}", f"{out}/hotels")
    history = weather.cell_history(weather.daily_mean(readings))
    return enrich.enrich_stored(stored, by_cell.store_histories(history, stored, f"histories_{run}", f"{out}/histories"))


def enrich_asof_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of histories, one row per hotel message and day."""
    readings, hotels = _inputs(spark, data_dir)
    return enrich.enrich_asof_flat(readings, hotels, _buckets(spark, data_dir), new_job_dir(spark, "enrich_asof_flat"))


def enrich_snapshot_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full histories, one row per hotel message and day."""
    readings, hotels = _inputs(spark, data_dir)
    return enrich.enrich_snapshot_flat(readings, hotels)


def hotel_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored table of enriched hotels in `path`, one row per hotel id."""
    return KeyedTable(spark, path, schemas.HOTEL, ["id"], parts=1)


def upsert_hotels(table: KeyedTable, rows: DataFrame, batch: int, single: bool = False) -> DataFrame:
    """Bring `table` up to date with one run's `rows`: of each id, the row of
    the latest message stays.  `single` says that rows have different ids.
    Returns the whole table."""
    table.upsert(rows, batch, accumulate.merge_latest("id", single=single))
    return table.current()


def hotel_latest_enrichment(spark: SparkSession, data_dir: str, table: KeyedTable | None = None, batch: int = 0) -> DataFrame:
    """One as-of enriched row per hotel id (its latest message with a cell),
    upserted into `table`, by default a new one, as run number `batch`."""
    readings, hotels = _inputs(spark, data_dir)
    scratch = new_job_dir(spark, "hotel_latest_enrichment")
    buckets = _buckets(spark, data_dir)
    rows = enrich.hotel_latest_enrichment(readings, hotels, buckets, scratch)
    stored = upsert_hotels(table or hotel_table(spark, new_job_dir(spark, "latest_hotels")), rows, batch, single=True)
    remove_own(spark, scratch)
    return stored


def hotel_enrichment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each re-sent hotel's as-of history changed since its previous message."""
    readings, hotels = _inputs(spark, data_dir)
    enriched = enrich.enrich_asof(readings, enrich.resent_hotels(hotels), _buckets(spark, data_dir), new_job_dir(spark, "drift"))
    return enrich.enrichment_drift(enriched)


def hotel_current_snapshot(spark: SparkSession, data_dir: str, table: KeyedTable | None = None, batch: int = 0) -> DataFrame:
    """One row per hotel id with its latest details and full cell history,
    upserted into `table`, by default a new one, as run number `batch`."""
    readings, hotels = _inputs(spark, data_dir)
    rows = enrich.hotel_current_snapshot(readings, hotels)
    return upsert_hotels(table or hotel_table(spark, new_job_dir(spark, "current_hotels")), rows, batch, single=True)


def enrich_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels without weather in their cell, with that of the nearest station."""
    return stations.enrich_nearest_station(*_inputs(spark, data_dir))


def result_messages(enriched: DataFrame) -> DataFrame:
    """(seq, msg_key, value) result messages: keyed by cell, with the
    history always present (`[]` when empty)."""
    return enriched.select("seq", F.col("geohash").alias("msg_key"), codec.encode_hotel_row().alias("value"))


def result_sink(spark: SparkSession, data_dir: str, topic: str | None = None, run: int = 0) -> DataFrame:
    """Append each as-of enriched hotel as a result message keyed by its cell
    to the folder `topic`, by default a new one, and return all messages there.

    Each run has a number; one that is repeated replaces its own messages.
    """
    topic = topic or new_job_dir(spark, "result_sink")
    scratch = new_job_dir(spark, "result_asof")
    readings, hotels = _inputs(spark, data_dir)
    enriched = enrich.enrich_asof(readings, hotels, _buckets(spark, data_dir), scratch)
    feeds.write_messages(result_messages(enriched), f"{topic}/run={run}", "overwrite")
    remove_own(spark, scratch)
    return feeds.read_messages(spark, topic)


# --- raw feeds ------------------------------------------------------------


class BadMessageError(RuntimeError):
    """A job that takes no bad messages has met one and stopped before it."""

    def __init__(self, feed: str, seq: int, reason: str):
        super().__init__(f"stopped at the {feed} message with seq {seq}: {reason}")
        self.feed, self.seq, self.reason = feed, seq, reason


def _decoded_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = tables.one_per_seq(tables.message_table(spark, data_dir, tables.WEATHER_MSGS))
    return feeds.decode_weather_feed(msgs)


def _decoded_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = tables.one_per_seq(tables.message_table(spark, data_dir, tables.HOTEL_MSGS))
    return feeds.decode_hotel_feed(msgs)


def ingest_weather(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Decode the weather feed into `out` (typed rows and quarantine)."""
    feeds.write_outcomes(_decoded_weather(spark, data_dir), feeds.WEATHER_FEED, out)
    return feeds.read_typed(spark, out, feeds.WEATHER_TYPED)


def ingest_hotels(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Decode the hotel feed into `out` (typed rows and quarantine)."""
    feeds.write_outcomes(_decoded_hotels(spark, data_dir), feeds.HOTEL_FEED, out)
    return feeds.read_typed(spark, out, feeds.HOTEL_TYPED)


def weather_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings decoded from the raw weather feed; bad messages quarantined."""
    return ingest_weather(spark, data_dir, new_job_dir(spark, "weather_feed_ingest"))


def hotel_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hotels decoded from the raw hotel feed; bad messages quarantined."""
    return ingest_hotels(spark, data_dir, new_job_dir(spark, "hotel_feed_ingest"))


def feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feed, seq, status, reason) for every message of both feeds."""
    return feeds.status(_decoded_weather(spark, data_dir), feeds.WEATHER_FEED).unionByName(
        feeds.status(_decoded_hotels(spark, data_dir), feeds.HOTEL_FEED)
    )


def feed_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feed, reason, messages, first_seq) over bad messages."""
    bad = feed_validate(spark, data_dir).where(F.col("status") == "bad")
    return bad.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq")
    )


def feed_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means straight from the raw weather feed, written as a table."""
    job = new_job_dir(spark, "feed_daily_mean")
    readings = ingest_weather(spark, data_dir, f"{job}/decoded")
    weather.daily_mean(readings).write.parquet(f"{job}/daily_mean")
    return spark.read.parquet(f"{job}/daily_mean")


def _enrich_feeds(spark: SparkSession, data_dir: str, job: str, as_of: bool) -> DataFrame:
    out = new_job_dir(spark, job)
    readings = ingest_weather(spark, data_dir, f"{out}/weather")
    hotels = ingest_hotels(spark, data_dir, f"{out}/hotels")
    if as_of:
        buckets = arrival_buckets([readings.select("seq"), hotels.select("seq")])
        enriched = enrich.enrich_asof(readings, hotels, buckets, f"{out}/asof")
    else:
        enriched = enrich.enrich_snapshot(readings, hotels)
    # The result folder holds each message (key, JSON value) next to the
    # typed row it encodes, so readers of either form need no decoding.
    enriched.select("*", F.col("geohash").alias("msg_key"), codec.encode_hotel_row().alias("value")).write.parquet(
        f"{out}/results", compression="zstd"
    )
    remove_own(spark, f"{out}/asof")
    return spark.read.parquet(f"{out}/results").select(*schemas.HOTEL_COLUMNS)


def batch_enrich_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both raw feeds in arrival order; enrich each hotel as of arrival."""
    return _enrich_feeds(spark, data_dir, "batch_enrich_feeds", as_of=True)


def enrich_until_bad(spark: SparkSession, data_dir: str, out: str) -> None:
    """Enrich both raw feeds in arrival order into `out`, up to the first bad
    message; raises BadMessageError there.  What was published before stays,
    and a restart stops at the same message and adds nothing."""
    weather_rows, hotel_rows = _decoded_weather(spark, data_dir), _decoded_hotels(spark, data_dir)
    bad = feeds.bad_rows(weather_rows, feeds.WEATHER_FEED).unionByName(feeds.bad_rows(hotel_rows, feeds.HOTEL_FEED))
    first = bad.agg(F.min(F.struct("seq", "feed", "reason")).alias("first")).first()["first"]
    reached = F.col("seq") < first["seq"] if first else F.lit(True)
    readings = feeds.good_rows(weather_rows.where(reached), feeds.WEATHER_TYPED)
    hotels = feeds.good_rows(hotel_rows.where(reached), feeds.HOTEL_TYPED)
    scratch = new_job_dir(spark, "strict_asof")
    feeds_enriched = enrich.enrich_asof(readings, hotels, scratch=scratch)
    feeds_enriched.select("*", F.col("geohash").alias("msg_key"), codec.encode_hotel_row().alias("value")).write.mode(
        "overwrite"
    ).parquet(f"{out}/run=0")
    remove_own(spark, scratch)
    if first:
        raise BadMessageError(first["feed"], first["seq"], first["reason"])


def enrich_feeds_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a job that stops at the first bad message has published by then."""
    out = f"{new_job_dir(spark, 'enrich_feeds_strict')}/results"
    try:
        enrich_until_bad(spark, data_dir, out)
    except BadMessageError as stop:
        logging.getLogger(__name__).error("%s", stop)
    return spark.read.parquet(out).select(*schemas.HOTEL_COLUMNS)


def batch_snapshot_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each hotel of the raw feed with the full history of the weather feed."""
    return _enrich_feeds(spark, data_dir, "batch_snapshot_feeds", as_of=False)


def weather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings as a snake_case JSON feed keyed by cell."""
    readings = tables.one_per_seq(tables.weather_obs(spark, data_dir))
    value = codec.encode_weather(*[F.col(c) for c in feeds.WEATHER_TYPED[1:]])
    out = new_job_dir(spark, "weather_export")
    feeds.write_messages(readings.select("seq", F.col("geohash").alias("msg_key"), value.alias("value")), out)
    return feeds.read_messages(spark, out)


def hotel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hotels as an UpperCamelCase JSON feed keyed by cell."""
    hotels = tables.one_per_seq(tables.hotel_arrivals(spark, data_dir))
    out = new_job_dir(spark, "hotel_export")
    msgs = hotels.select("seq", F.col("geohash").alias("msg_key"), codec.encode_hotel_row().alias("value"))
    feeds.write_messages(msgs, out)
    return feeds.read_messages(spark, out)


# --- weather aggregates ----------------------------------------------------


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean °C per cell and day with its count and sum."""
    return weather.daily_mean(tables.weather_obs(spark, data_dir))


def daily_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """(geohash, day, readings, temperature_sum): the accumulator behind the
    daily means, before division."""
    return weather.daily_count_sum(weather.reading_values(tables.weather_obs(spark, data_dir)))


def latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest value of each daily mean out of its change list; equals
    the daily mean of all readings."""
    return weather.latest_per_day(weather.daily_mean_changes(tables.weather_obs(spark, data_dir)))


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's day-ordered history, written as a table keyed by cell."""
    history = weather.cell_history(weather.daily_mean(tables.weather_obs(spark, data_dir)))
    out = new_job_dir(spark, "cell_history")
    history.write.parquet(out)
    return spark.read.parquet(out)


def cell_history_at_seq(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Each cell's history as it stood at arrival position `cutoff` (by
    default the lower median of the hotel messages' seq values)."""
    readings, hotels = _inputs(spark, data_dir)
    if cutoff is None:
        cutoff = lower_median(hotels.select("seq"), "seq")
    return weather.cell_history(weather.daily_mean(weather.readings_before(readings, cutoff)))


def daily_mean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive values of each daily mean, one per reading."""
    return weather.daily_mean_changes(tables.weather_obs(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering the two weather aggregations."""
    return weather.stage_row_counts(tables.weather_obs(spark, data_dir))


def daily_accumulator_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored daily accumulator from two increments of readings
    (before and from the median seq), then apply the second again, which
    replaces it with itself."""
    readings = tables.weather_obs(spark, data_dir)
    split = lower_median(readings.select("seq"), "seq")
    totals = T.StructType([f for f in schemas.DAILY.fields if f.name != "temperature"])
    table = KeyedTable(spark, new_job_dir(spark, "daily_accumulator"), totals, accumulate.DAILY_KEYS)
    first = accumulate.daily_increment(readings.where(F.col("seq") < split))
    second = accumulate.daily_increment(readings.where(F.col("seq") >= split))
    for batch, increment in ((0, first), (1, second), (1, second)):
        table.upsert(increment, batch, accumulate.merge_daily)
    return accumulate.daily_means(table.current())


# --- hotels over time ----------------------------------------------------------


def hotel_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each hotel's details, written as a table."""
    out = new_job_dir(spark, "hotel_versions")
    hotel_reports.hotel_versions(tables.hotel_arrivals(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def hotel_month_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest daily mean per hotel and calendar month."""
    readings, hotels = _inputs(spark, data_dir)
    return hotel_reports.hotel_month_climate(weather.daily_mean(readings), hotels)


def cell_temperature_forecast(
    spark: SparkSession, data_dir: str, last: str = "2017-10-03", days: int = 28
) -> DataFrame:
    """Temperatures to expect in each cell on the `days` days after `last`."""
    readings = tables.weather_obs(spark, data_dir).where("wthr_date is not null")
    return climate.temperature_forecast(climate.date_means(weather.daily_mean(readings)), last, days)


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of published histories that later readings changed, also written
    as result messages keyed by cell."""
    out = new_job_dir(spark, "result_corrections")
    corrections = hotel_reports.result_corrections(*_inputs(spark, data_dir))
    message = F.to_json(F.struct("id", "geohash", "temperature_records"))
    corrections.select("*", F.col("geohash").alias("msg_key"), message.alias("value")).write.parquet(out)
    return spark.read.parquet(out).select(*corrections.columns)


# --- data-quality reports --------------------------------------------------


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_readings(tables.weather_obs(spark, data_dir))


def nonstandard_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nonstandard_days(tables.weather_obs(spark, data_dir))


def hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, hotels = _inputs(spark, data_dir)
    return quality.hot_cells(readings, hotels)


def cells_without_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, hotels = _inputs(spark, data_dir)
    return quality.cells_without_hotels(readings, hotels)


def hotels_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, hotels = _inputs(spark, data_dir)
    return quality.hotels_without_history(readings, hotels)


def cell_case_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, hotels = _inputs(spark, data_dir)
    return quality.cell_case_mismatch(readings, hotels)


def missing_temperature_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means distorted by readings without °C, and the hotels affected."""
    return quality.missing_temperature_effect(*_inputs(spark, data_dir), _buckets(spark, data_dir).reversed())


def station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station reads from the others of its cell."""
    return quality.station_bias(tables.weather_obs(spark, data_dir))


def cell_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cell_day_coverage(tables.weather_obs(spark, data_dir))


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [tables.WEATHER_OBS, tables.HOTEL_ARRIVALS, tables.WEATHER_MSGS, tables.HOTEL_MSGS]
    return quality.repeated_messages({n: tables.read_table(spark, data_dir, n).select("seq") for n in names})
