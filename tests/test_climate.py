"""Forecasts against simpler ones on held-out days, and their edge cases."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from thermocell.operators import climate, weather
from thermocell.plans import batch
from thermocell.sources import tables


def test_forecast_beats_mean_and_latest(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = climate.date_means(weather.daily_mean(tables.weather_obs(spark, folder))).where("date <= '2017-10-03'")
    simple = known.groupBy("geohash").agg(F.avg("temperature").alias("mean"), F.max_by("temperature", "date").alias("latest"))
    rows = batch.cell_temperature_forecast(spark, folder)
    per_cell = rows.groupBy("geohash").count().agg(F.min("count"), F.max("count"), F.count("*")).first()
    assert tuple(per_cell) == (28, 28, simple.count())
    errors = [F.avg(F.abs(F.col(c) - F.col("actual_c"))) for c in ("predicted_c", "mean", "latest")]
    own, mean, latest = rows.where("actual_c is not null").join(simple, "geohash").agg(*errors).first()
    assert own < 0.95 * mean and own < 0.95 * latest


def test_later_days_change_no_forecast(spark):
    rows = [("a", f"2017-0{m}-15", m * 3.0) for m in range(1, 10)] + [("b", "2017-03-01", 5.0), ("late", "2017-10-04", 1.0)]
    dates = spark.createDataFrame(rows, "geohash string, date string, temperature double").withColumn("date", F.to_date("date"))
    full = climate.temperature_forecast(dates, "2017-09-30", 7).orderBy("geohash", "date").collect()
    cut = climate.temperature_forecast(dates.where("date <= '2017-09-30'"), "2017-09-30", 7).orderBy("geohash", "date").collect()
    assert [r[:3] for r in full] == [r[:3] for r in cut] and len(full) == 14
    assert {r.geohash for r in full} == {"a", "b"} and all(abs(r.predicted_c) < 100 for r in full)
    assert climate.temperature_forecast(dates.limit(0), "2017-09-30", 7).count() == 0
