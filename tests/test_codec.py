"""Feed decoding and encoding: number forms, defaults, bad payloads, round trips."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from thermocell import schemas
from thermocell.functions import codec
from thermocell.sources import feeds

# Messages below are made up for the test, including the deliberately
# malformed payloads.
HOTEL_QUOTED = (
    '{"Id":"7001","Name":"Hotel One","Country":"NL","City":"Westdorp",'
    '"Address":"12 Canal Row","Latitude":"52.25","Longitude":"4.75",'
    '"Geohash":"u179","TemperatureRecords":[{"Day":"2017-02-03","Temperature":"3.5"},'
    '{"Day":"2017-01-30","Temperature":"-1.25"}]}'
)
WEATHER_BARE = '{"lng":4.5,"lat":52.5,"avg_tmpr_f":50.0,"avg_tmpr_c":10.0,"wthr_date":"2017-04-01","geohash":"u173"}'


def decode(spark, values, kind):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")
    fn = feeds.decode_weather_feed if kind == "weather" else feeds.decode_hotel_feed
    return {r["seq"]: r for r in fn(df).collect()}


def test_hotel_with_quoted_numbers_and_nested_records(spark):
    row = decode(spark, [HOTEL_QUOTED], "hotel")[0]
    assert row["reason"] is None
    assert row["id"] == 7001
    assert row["latitude"] == 52.25 and row["longitude"] == 4.75
    assert row["geohash"] == "u179"
    recs = [(r["day"], r["temperature"], r["geohash"]) for r in row["temperature_records"]]
    assert recs == [("2017-02-03", 3.5, None), ("2017-01-30", -1.25, None)]


def test_weather_with_bare_numbers(spark):
    row = decode(spark, [WEATHER_BARE], "weather")[0]
    got = [row[c] for c in ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "geohash", "reason"]]
    assert got == [4.5, 52.5, 50.0, 10.0, "2017-04-01", "u173", None]


def test_absent_numbers_are_zero_and_unknown_names_ignored(spark):
    rows = decode(spark, ['{"wthr_date":"d","geohash":"a","extra":1}', '{"lngX":1}', "{}"], "weather")
    assert [rows[0][c] for c in ["lng", "avg_tmpr_c", "reason"]] == [0.0, 0.0, None]
    assert rows[1]["reason"] is None and rows[1]["geohash"] is None
    assert rows[2]["reason"] is None


@pytest.mark.parametrize(
    "value,reason",
    [
        (None, "null"),
        ("", "not_object"),
        ("   ", "not_object"),
        ("null", "not_object"),
        ("[{}]", "not_object"),
        ('{"lng":4.39,"avg_tmpr_c":-0.7', "not_object"),
        ('{"lng":1} trailing', "not_object"),
        ('{"lng":1} {"x":1}', "not_object"),
        ('{"lng":1}x}', "not_object"),
        ('{"lng":1},{"lng":2}', "not_object"),
        ('\n\t{"avg_tmpr_c":1}\r\n', None),
        ('{"avg_tmpr_c":"12d"}', "bad_number"),
        ('{"avg_tmpr_c":"12f"}', "bad_number"),
        ('{"avg_tmpr_c":"0x1p3"}', "bad_number"),
        ('{"avg_tmpr_c":"1e1"}', None),
        ('{"avg_tmpr_c":"NaN","wthr_date":"d","geohash":"a"}', "bad_number"),
        ('{"avg_tmpr_c":"n/a","wthr_date":"d","geohash":"a"}', "bad_number"),
        ('{"lat":true}', "bad_number"),
        ('{"geohash":"a"}', "no_day"),
    ],
)
def test_weather_reasons(spark, value, reason):
    assert decode(spark, [value], "weather")[0]["reason"] == reason


@pytest.mark.parametrize(
    "value,reason",
    [
        ('{"Id":1', "not_object"),
        ('{"Latitude":"abc"}', "bad_number"),
        ('{"Id":"not-an-id"}', "bad_number"),
        ('{"Id":"1.5"}', "bad_number"),
        ('{"Id":"1.0000001"}', "bad_number"),
        ('{"Id":"1e3"}', None),
        ('{"Id":"12345678901234567890"}', "bad_number"),
        ('{"TemperatureRecords":[1]}', "bad_number"),
        ('{"TemperatureRecords":[{"Day":"d","Temperature":"x"}]}', "bad_number"),
        ('{"TemperatureRecords":"no"}', "bad_number"),
        ('{"Id":"1.0"}', None),
        ('{"Id":9223372036854775807}', None),
        ('{"TemperatureRecords":[]}', None),
    ],
)
def test_hotel_reasons(spark, value, reason):
    assert decode(spark, [value], "hotel")[0]["reason"] == reason


def test_empty_records_stay_empty_and_absent_stays_null(spark):
    rows = decode(spark, ['{"Id":1,"TemperatureRecords":[]}', '{"Id":2}'], "hotel")
    assert rows[0]["temperature_records"] == [] and rows[1]["temperature_records"] is None


def test_hotel_export_round_trip(spark):
    recs = [("2017-02-03", 3.5, None), ("d2", -1.5, "u179")]
    data = [
        (1, 7001, "Café \"Q\"", "FR", None, "x", 52.25, 4.75, "u179", recs),
        (2, 5, None, None, None, None, None, None, None, []),
        (3, 6, "n", "c", "t", "a", 1.0, 2.0, "", None),
    ]
    df = spark.createDataFrame(data, schemas.HOTEL)
    msgs = df.select("seq", codec.encode_hotel_row().alias("value"))
    first = json.loads(msgs.where("seq = 2").first()["value"])
    assert first == {"Id": 5, "TemperatureRecords": []}
    back = {r["seq"]: r for r in feeds.decode_hotel_feed(msgs).collect()}
    for row in data:
        got = back[row[0]]
        assert got["reason"] is None
        assert got["id"] == row[1] and got["name"] == row[2] and got["geohash"] == row[8]
        assert got["latitude"] == (row[6] or 0.0)
        expect = None if row[9] is None else [tuple(x) for x in row[9]]
        have = None if got["temperature_records"] is None else [tuple(x) for x in got["temperature_records"]]
        assert have == expect


def test_weather_export_round_trip_and_non_finite_fails(spark):
    data = [(1, 1.0, 2.0, 3.0, None, "2017-04-01", "u173"), (2, None, None, None, -0.1, None, None)]
    df = spark.createDataFrame(data, schemas.WEATHER)
    cols = [F.col(c) for c in feeds.WEATHER_TYPED[1:]]
    msgs = df.select("seq", codec.encode_weather(*cols).alias("value"))
    back = {r["seq"]: r for r in feeds.decode_weather_feed(msgs).collect()}
    assert back[1]["avg_tmpr_c"] == 0.0 and back[1]["geohash"] == "u173"
    assert back[2]["avg_tmpr_c"] == -0.1 and back[2]["reason"] is None
    bad = spark.createDataFrame([(3, float("nan"), 0.0, 0.0, 0.0, "d", "a")], schemas.WEATHER)
    with pytest.raises(PySparkException, match="non-finite"):
        bad.select(codec.encode_weather(*cols)).collect()


def test_kafka_frame_of_messages(spark):
    msgs = spark.createDataFrame([(1, "u176", '{"Id":1}')], "seq long, msg_key string, value string")
    assert [tuple(r) for r in feeds.to_kafka(msgs).collect()] == [("u176", '{"Id":1}')]
