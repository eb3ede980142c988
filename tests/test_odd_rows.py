"""The odd-rows copy of the tables: nulls, repeated rows and repeated keys.

Its weather table holds readings with a cell but no day, so every job that
aggregates readings must stop; the reports and the raw-feed jobs must run
and, where an SQL statement of the result exists, agree with it.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.errors import PySparkException

from test_oracle import norm, rounded_key, same
from thermocell.operators import quality
from thermocell.plans import batch


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in ["weather_obs", "hotel_arrivals", "weather_msgs", "hotel_msgs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(odd_dir, t)}.parquet'")
    return con


REPORTS = {
    "late_readings": (batch.late_readings, quality.LATE_READINGS_SQL),
    "nonstandard_days": (batch.nonstandard_days, quality.NONSTANDARD_DAYS_SQL),
    "hot_cells": (batch.hot_cells, quality.HOT_CELLS_SQL),
    "cells_without_hotels": (batch.cells_without_hotels, quality.CELLS_WITHOUT_HOTELS_SQL),
    "hotels_without_history": (batch.hotels_without_history, quality.HOTELS_WITHOUT_HISTORY_SQL),
    "cell_case_mismatch": (batch.cell_case_mismatch, quality.CELL_CASE_MISMATCH_SQL),
    "repeated_messages": (batch.repeated_messages, quality.REPEATED_MESSAGES_SQL),
    "cell_day_coverage": (batch.cell_day_coverage, quality.CELL_DAY_COVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_match_sql(spark, odd_dir, odd_duck, name):
    job, sql = REPORTS[name]
    df = job(spark, odd_dir)
    got = sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=rounded_key)
    expect = sorted((tuple(norm(x) for x in r) for r in odd_duck.execute(sql).fetchall()), key=rounded_key)
    assert len(got) == len(expect) and all(same(a, b) for a, b in zip(got, expect))


@pytest.mark.parametrize("name", ["daily_mean", "enrich_snapshot", "cell_history"])
def test_reading_aggregates_stop_on_cell_without_day(spark, odd_dir, name):
    with pytest.raises(PySparkException, match="no wthr_date"):
        getattr(batch, name)(spark, odd_dir).collect()


def test_feed_jobs_run_and_quarantine(spark, odd_dir):
    status = batch.feed_validate(spark, odd_dir)
    assert status.count() == status.select("feed", "seq").distinct().count()
    enriched = batch.batch_enrich_feeds(spark, odd_dir)
    ok = status.where("feed = 'hotel' AND status = 'ok'").count()
    assert enriched.count() == ok == enriched.select("seq").distinct().count()
