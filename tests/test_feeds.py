"""Raw-feed jobs against a plain-Python decoder, round trips and the SQL
of the typed enrichment."""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal, InvalidOperation

import duckdb
import pytest
from pyspark.sql import functions as F

from test_oracle import norm, rounded_key, same
from thermocell.operators import enrich
from thermocell.plans import batch
from thermocell.sources import feeds, tables


def _reject_constant(token):
    raise ValueError(token)


def _number_ok(v) -> bool:
    if v is None:
        return True
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return False
    try:
        x = float(v)
    except (TypeError, ValueError):
        return False
    return math.isfinite(x)


def _id_ok(v) -> bool:
    if v is None:
        return True
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return False
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return False
    return d.is_finite() and d == d.to_integral_value() and -(2**63) <= d <= 2**63 - 1


def plain_reason(value, feed):
    """Status reason of one message, decided with the json module."""
    if value is None:
        return "null"
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    if feed == "weather":
        if not all(_number_ok(obj.get(n)) for n in ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c"]):
            return "bad_number"
        if obj.get("geohash") is not None and obj.get("wthr_date") is None:
            return "no_day"
        return None
    if not (_id_ok(obj.get("Id")) and _number_ok(obj.get("Latitude")) and _number_ok(obj.get("Longitude"))):
        return "bad_number"
    recs = obj.get("TemperatureRecords")
    if recs is not None:
        if not isinstance(recs, list):
            return "bad_number"
        if not all(isinstance(r, dict) and _number_ok(r.get("Temperature")) for r in recs):
            return "bad_number"
    return None


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_feed_validate_matches_plain_decoder(spark, mid_dir):
    got = {(r["feed"], r["seq"]): (r["status"], r["reason"]) for r in batch.feed_validate(spark, mid_dir).collect()}
    expect = {}
    for feed, table in [("weather", "weather_msgs"), ("hotel", "hotel_msgs")]:
        rows = duckdb.sql(f"SELECT DISTINCT seq, value FROM '{mid_dir}/{table}.parquet'").fetchall()
        for seq, value in rows:
            reason = plain_reason(value, feed)
            if reason is not None:
                status = "bad"
            else:
                cell = json.loads(value).get("geohash" if feed == "weather" else "Geohash")
                status = "no_cell" if cell is None else "ok"
            expect[(feed, seq)] = (status, reason)
    assert set(got) == set(expect)
    wrong = [(k, got[k], expect[k]) for k in expect if got[k] != expect[k]]
    assert not wrong, wrong[:5]


def test_error_summary_counts_bad_messages(spark, small_dir):
    summary = {(r["feed"], r["reason"]): (r["messages"], r["first_seq"]) for r in batch.feed_error_summary(spark, small_dir).collect()}
    bad = batch.feed_validate(spark, small_dir).where("status = 'bad'").collect()
    for (feed, reason), (n, first) in summary.items():
        mine = [r["seq"] for r in bad if r["feed"] == feed and r["reason"] == reason]
        assert n == len(mine) and first == min(mine)
    assert sum(n for n, _ in summary.values()) == len(bad)


def test_a_filter_does_not_decode_again(spark, small_dir):
    def parsers(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    for name, decode in (("weather_msgs", feeds.decode_weather_feed), ("hotel_msgs", feeds.decode_hotel_feed)):
        decoded = decode(tables.message_table(spark, small_dir, name))
        assert 0 < parsers(decoded.where("reason is not null")) <= parsers(decoded)


def test_exports_read_back_as_the_typed_rows(spark, small_dir):
    w = {r["seq"]: r for r in batch.weather_export(spark, small_dir).collect()}
    src = duckdb.sql(f"SELECT DISTINCT * FROM '{small_dir}/weather_obs.parquet'").fetchall()
    assert len(w) == len(src)
    for seq, lng, lat, f, c, day, cell in src:
        obj = json.loads(w[seq]["value"])
        assert w[seq]["msg_key"] == cell
        assert [obj.get(k, 0.0) for k in ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c"]] == [x if x is not None else 0.0 for x in [lng, lat, f, c]]
        assert obj.get("wthr_date") == day and obj.get("geohash") == cell
    h = {r["seq"]: r for r in batch.hotel_export(spark, small_dir).collect()}
    src = duckdb.sql(f"SELECT DISTINCT seq, id, geohash, temperature_records FROM '{small_dir}/hotel_arrivals.parquet'").fetchall()
    assert len(h) == len(src)
    for seq, hid, cell, recs in src:
        obj = json.loads(h[seq]["value"])
        assert obj.get("Id", 0) == (hid or 0) and obj.get("Geohash") == cell and h[seq]["msg_key"] == cell
        if recs is None:
            assert "TemperatureRecords" not in obj
        else:
            assert [(r.get("Day"), r.get("Temperature", 0.0)) for r in obj["TemperatureRecords"]] == [
                (r["day"], r["temperature"] if r["temperature"] is not None else 0.0) for r in recs
            ]


def test_messages_are_written_compressed(spark, tmp_path):
    messages = spark.createDataFrame([(1, "u0qd", "{}"), (2, None, None)], "seq long, msg_key string, value string")
    feeds.write_messages(messages, str(tmp_path / "topic"))
    assert list((tmp_path / "topic").glob("*.json.gz")) and not list((tmp_path / "topic").glob("*.json"))
    assert sorted(map(tuple, feeds.read_messages(spark, str(tmp_path / "topic")).collect())) == [(1, "u0qd", "{}"), (2, None, None)]


def test_result_messages_encode_the_asof_rows(spark, small_dir):
    msgs = {r["seq"]: r for r in batch.result_sink(spark, small_dir).collect()}
    rows = {r["seq"]: r for r in batch.enrich_asof(spark, small_dir).collect()}
    assert set(msgs) == set(rows)
    for seq, row in rows.items():
        obj = json.loads(msgs[seq]["value"])
        assert msgs[seq]["msg_key"] == row["geohash"] == obj["Geohash"]
        assert [(r["Day"], r["Temperature"]) for r in obj["TemperatureRecords"]] == [
            (r["day"], r["temperature"]) for r in row["temperature_records"]
        ]


@pytest.mark.parametrize("form", ["asof", "snapshot"])
def test_feed_enrichment_matches_sql_over_decoded_feeds(spark, small_dir, form, tmp_path):
    readings = batch.weather_feed_ingest(spark, small_dir)
    hotels = batch.hotel_feed_ingest(spark, small_dir)
    readings.write.parquet(str(tmp_path / "weather_obs"))
    hotels.write.parquet(str(tmp_path / "hotel_arrivals"))
    con = duckdb.connect()
    for t in ["weather_obs", "hotel_arrivals"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tmp_path / t}/*.parquet'")
    sql = enrich.ENRICH_ASOF_SQL if form == "asof" else enrich.ENRICH_SNAPSHOT_SQL
    job = batch.batch_enrich_feeds if form == "asof" else batch.batch_snapshot_feeds
    df = job(spark, small_dir)
    got = sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=rounded_key)
    expect = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=rounded_key)
    assert len(got) == len(expect) and all(same(a, b) for a, b in zip(got, expect))


def test_strict_job_keeps_what_came_before_the_first_bad_message(spark, small_dir, tmp_path):
    bad = batch.feed_validate(spark, small_dir).where("status = 'bad'")
    first = bad.orderBy("seq").first()
    with pytest.raises(batch.BadMessageError) as stop:
        batch.enrich_until_bad(spark, small_dir, str(tmp_path / "out"))
    assert (stop.value.feed, stop.value.seq, stop.value.reason) == (first["feed"], first["seq"], first["reason"])
    got = {r["seq"] for r in spark.read.parquet(str(tmp_path / "out")).select("seq").collect()}
    expect = batch.batch_enrich_feeds(spark, small_dir).where(F.col("seq") < first["seq"])
    assert got == {r["seq"] for r in expect.select("seq").collect()}


def test_daily_means_of_the_feed_are_those_of_its_good_readings(spark, small_dir):
    readings = [r for r in batch.weather_feed_ingest(spark, small_dir).collect() if r["geohash"] is not None]
    sums = {}
    for r in readings:
        n, total = sums.get((r["geohash"], r["wthr_date"]), (0, 0.0))
        sums[r["geohash"], r["wthr_date"]] = n + 1, total + (r["avg_tmpr_c"] or 0.0)
    got = {(r["geohash"], r["day"]): (r["readings"], r["temperature"]) for r in batch.feed_daily_mean(spark, small_dir).collect()}
    assert got.keys() == sums.keys()
    assert all(got[k][0] == n and abs(got[k][1] - total / n) < 1e-9 for k, (n, total) in sums.items())
