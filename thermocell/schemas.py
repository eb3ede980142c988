"""Record layouts of the weather and hotel feeds.

Every table in the library has a fixed schema: nothing is inferred from the
data.  Column names are snake_case; the JSON wire names of hotels are
UpperCamelCase and those of weather readings snake_case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One daily mean of one cell: the element of a temperature history.
RECORD = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("geohash", T.StringType()),
    ]
)
HISTORY = T.ArrayType(RECORD)

# A typed weather reading, as sent; `seq` is its arrival position.
WEATHER = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("avg_tmpr_f", T.DoubleType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("wthr_date", T.StringType()),
        T.StructField("geohash", T.StringType()),
    ]
)
WEATHER_FIELDS = [f.name for f in WEATHER.fields if f.name != "seq"]
WEATHER_NUMBERS = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c"]

# A typed hotel message; enrichment replaces temperature_records.
HOTEL = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("geohash", T.StringType()),
        T.StructField("temperature_records", HISTORY),
    ]
)
HOTEL_COLUMNS = [f.name for f in HOTEL.fields]
HOTEL_FIELDS = [c for c in HOTEL_COLUMNS if c != "seq"]

# Wire names of hotel fields and of the nested record fields.
HOTEL_WIRE = {
    "id": "Id",
    "name": "Name",
    "country": "Country",
    "city": "City",
    "address": "Address",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "geohash": "Geohash",
    "temperature_records": "TemperatureRecords",
}
RECORD_WIRE = {"day": "Day", "temperature": "Temperature", "geohash": "Geohash"}

# A raw message of either feed: the frame a topic or a landed feed table holds.
MESSAGE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# An outgoing message: key and JSON text, with the seq it answers.
OUT_MESSAGE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Daily accumulator rows, keyed by (geohash, day).
DAILY = T.StructType(
    [
        T.StructField("geohash", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("readings", T.LongType()),
        T.StructField("temperature_sum", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

CELL_HISTORY = T.StructType(
    [
        T.StructField("geohash", T.StringType()),
        T.StructField("temperature_records", HISTORY),
    ]
)

# Quarantined messages: which feed, which message, why, and the raw text.
QUARANTINE = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
