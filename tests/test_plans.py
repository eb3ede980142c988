"""Plan checks: batch jobs stay in the JVM and never pair rows blindly."""

from __future__ import annotations

import re

import pytest

from helpers import histories, hotels
from thermocell.operators import enrich
from thermocell.plans import batch
from thermocell.sources import by_cell

BATCH = [
    "enrich_snapshot",
    "enrich_snapshot_flat",
    "daily_mean",
    "daily_mean_changes",
    "late_readings",
    "hot_cells",
    "cells_without_hotels",
    "hotels_without_history",
    "cell_case_mismatch",
    "feed_validate",
    "cell_history_at_seq",
    "enrich_asof",
    "enrich_asof_flat",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_pairing(spark, small_dir, name):
    text = plan_text(getattr(batch, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["enrich_asof", "enrich_asof_flat"])
def test_records_of_single_hotels_are_not_sorted(spark, small_dir, name):
    """Hotels pick their records from those of their block; no step groups
    or sorts rows by the hotel's number `j`."""
    plan = getattr(batch, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    grouping = [line for line in plan.splitlines() if re.search(r"\b(Aggregate|Window|Sort) \[", line)]
    assert grouping and not any(re.search(r"\bj#\d+L?\b", line) for line in grouping)


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    text = batch.daily_mean(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "lng" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "IsNotNull(geohash)" in text


def test_stored_hotels_do_not_move(spark, tmp_path, monkeypatch):
    """Enriching stored hotels, once more after new weather, shuffles nothing,
    and a busy cell's hotels lie in several buckets."""
    monkeypatch.setattr(by_cell, "HOTELS_PER_PART", 10)
    rows = [(n, n, "busy" if n % 3 else f"c{n}") for n in range(90)]
    stored = by_cell.store_hotels(enrich.hotels_by_cell(hotels(spark, rows)).drop("temperature_records"), "plan_hotels", f"{tmp_path}/h")
    assert stored.where("geohash = 'busy'").select("part").distinct().count() == 6
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for day in ("d1", "d2"):
            new = spark.createDataFrame(
                [(cell, [(day, 1.5, cell)]) for cell in ("busy", "c3")],
                "geohash string, temperature_records array<struct<day:string,temperature:double,geohash:string>>",
            )
            table = by_cell.store_histories(new, stored, "plan_histories", f"{tmp_path}/w")
            enriched = enrich.enrich_stored(stored, table)
            assert "Exchange" not in plan_text(enriched)
            assert histories(enriched) == {n: [(day, 1.5)] if cell in ("busy", "c3") else [] for n, _, cell in rows}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
