"""Queries against SQL statements of the same results, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from thermocell.operators import enrich

TABLES = ["weather_obs", "hotel_arrivals", "weather_msgs", "hotel_msgs"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def rounded_key(row):
    return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in row))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(small_dir, t)}.parquet'")
    return con


@pytest.mark.parametrize("flat", [False, True])
def test_many_bucket_path_matches_sql(spark, small_dir, duck, tmp_path, flat):
    """The path large inputs take: many arrival buckets, intermediates written
    once to a scratch folder."""
    from thermocell.operators.scan import arrival_buckets
    from thermocell.sources import tables

    readings = tables.weather_obs(spark, small_dir)
    hotels = tables.hotel_arrivals(spark, small_dir)
    plan = arrival_buckets([readings, hotels], rows_per_bucket=250)
    assert len(plan.bounds) > 8
    if flat:
        df = enrich.enrich_asof_flat(readings, hotels, plan, str(tmp_path / "scratch"))
        sql = enrich.ENRICH_ASOF_FLAT_SQL
    else:
        df = enrich.enrich_asof(readings, hotels, plan, str(tmp_path / "scratch"))
        sql = enrich.ENRICH_ASOF_SQL
    assert os.path.isdir(tmp_path / "scratch" / "ranked")
    got = sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=rounded_key)
    expect = sorted((tuple(norm(x) for x in r) for r in duck.execute(sql).fetchall()), key=rounded_key)
    assert len(got) == len(expect)
    assert all(same(a, b) for a, b in zip(got, expect))
