"""Exact order statistics, tables kept current by batches, and cut-off histories."""

from __future__ import annotations

import random

import pytest
from helpers import hotels
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocell import schemas
from thermocell.operators import scan, weather
from thermocell.plans import batch, order
from thermocell.sources import tables

DAILY = T.StructType([f for f in schemas.DAILY.fields if f.name != "temperature"])


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 5001])
def test_lower_median_matches_sorting(spark, n, monkeypatch):
    # Small ranges, so that small input has many of them too.
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 50)
    rnd = random.Random(n)
    values = [rnd.randrange(0, 10**12) for _ in range(n)]
    values += values[: n // 3]  # repeated values count once
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    distinct = sorted(set(values))
    assert order.lower_median(df, "seq") == distinct[(len(distinct) - 1) // 2]


def test_kth_smallest_at_the_ends(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 20)
    df = spark.range(0, 3000).select((F.col("id") * 7).alias("seq"))
    assert order.kth_smallest_distinct(df, "seq", 0) == 0
    assert order.kth_smallest_distinct(df, "seq", 2999) == 2999 * 7
    assert order.kth_smallest_distinct(df, "seq", 1234) == 1234 * 7


def test_no_value_has_a_rank_beyond_the_last(spark):
    with pytest.raises(ValueError, match="no value"):
        order.kth_smallest_distinct(spark.range(3).withColumnRenamed("id", "seq"), "seq", 3)
    with pytest.raises(ValueError, match="no value"):
        order.lower_median(spark.createDataFrame([(None,)], "seq long"), "seq")


@pytest.mark.parametrize("ranges", [1000, 4])
def test_buckets_hold_equally_many_messages_despite_a_gap(spark, monkeypatch, ranges):
    monkeypatch.setattr(scan, "MAX_RANGES", ranges)
    # Half of the messages lie beyond a gap as wide as a million of them.
    df = spark.range(4000).select(F.when(F.col("id") < 2000, F.col("id")).otherwise(F.col("id") + 10**9).alias("seq"))
    buckets = scan.arrival_buckets([df.where("seq < 1000"), df.where("seq >= 1000")], rows_per_bucket=250)
    found = scan.with_bucket(df, buckets, "b").groupBy("b").agg(F.count("*").alias("n"), F.min("seq"), F.max("seq"))
    rows = sorted(map(tuple, found.collect()))
    # A range that the gap cuts may stay whole, but no bucket holds more than a range.
    assert len(rows) >= 12 and max(n for _, n, _, _ in rows) <= 1.1 * 4000 / min(ranges, 16)
    assert all(before[3] < after[2] for before, after in zip(rows, rows[1:]))
    assert scan.arrival_buckets([df]).single


def test_arrival_buckets_when_most_rows_share_a_position(spark):
    df = spark.createDataFrame([(5,)] * 8 + [(7,), (9,)], "seq long")
    buckets = scan.arrival_buckets([df], rows_per_bucket=5)
    assert [tuple(r) for r in scan.with_bucket(df, buckets, "b").groupBy("b").count().collect()] == [(0, 10)]


def _daily(table):
    return {(r["geohash"], r["day"]): (r["readings"], r["temperature_sum"]) for r in table.current().collect()}


def test_two_runs_into_one_hotel_table(spark, small_dir, tmp_path):
    table = batch.hotel_table(spark, str(tmp_path / "hotels"))
    first = batch.hotel_latest_enrichment(spark, small_dir, table, 0).count()
    late = hotels(spark, [(10**15, 7, "u173")])  # newer than all others
    rows = batch.upsert_hotels(table, late, 1)
    assert rows.count() == first + 1 and rows.where("id = 7").first()["seq"] == 10**15
    assert batch.hotel_latest_enrichment(spark, small_dir, table, 2).count() == first + 1


def test_hotel_table_moves_no_row_to_be_read(spark, tmp_path):
    table = batch.hotel_table(spark, str(tmp_path / "hotels"))
    # Hotel 1 comes twice in the first run, and hotels without an id are one.
    rows = hotels(spark, [(1, 1, "a"), (2, 1, "b"), (3, 2, "a"), (4, None, "a"), (5, None, "b")])
    stored = batch.upsert_hotels(table, rows, 0)
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["seq"] for r in stored.collect()) == [2, 3, 5]
    again = batch.upsert_hotels(table, hotels(spark, [(6, 2, "c"), (0, 1, "c")]), 1)
    assert sorted(r["seq"] for r in again.collect()) == [2, 5, 6]


def test_two_runs_into_one_result_topic(spark, small_dir, tmp_path):
    topic = str(tmp_path / "results")
    first = batch.result_sink(spark, small_dir, topic, 0).count()
    assert batch.result_sink(spark, small_dir, topic, 0).count() == first
    assert batch.result_sink(spark, small_dir, topic, 1).count() == 2 * first


def test_strict_job_stops_at_the_same_message_again(spark, small_dir, tmp_path):
    out, stops = str(tmp_path / "strict"), []
    for _ in range(2):
        with pytest.raises(batch.BadMessageError) as stop:
            batch.enrich_until_bad(spark, small_dir, out)
        stops.append((stop.value.feed, stop.value.seq, stop.value.reason, spark.read.parquet(out).count()))
    assert stops[0] == stops[1]


def test_history_cut_after_every_reading_is_the_full_history(spark, small_dir):
    readings = tables.weather_obs(spark, small_dir)
    top = readings.agg(F.max("seq")).collect()[0][0] + 1
    cut = {r["geohash"]: r["temperature_records"] for r in batch.cell_history_at_seq(spark, small_dir, top).collect()}
    full = {r["geohash"]: r["temperature_records"] for r in weather.cell_history(weather.daily_mean(readings)).collect()}
    assert cut == full
