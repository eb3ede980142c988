"""JSON codec of the two feeds as column expressions.

Decoding parses each message once with `from_json` against a fixed schema
whose leaves are all strings, then casts: a number may arrive as a JSON
number or as a string holding one, and parsing the leaves as text keeps the
two alike and lets a bad value be told apart from an absent one.  An absent
or null number reads as 0; a value that is not a finite number marks the
message bad.  Names are case-sensitive and unknown names are ignored.

Each decoder returns a struct with the typed fields and a `reason` that is
null for a good message and otherwise the first that applies of:

* ``null``        -- the message has no value at all;
* ``not_object``  -- the value is not one JSON object (empty, blank, the
  literal null, an array, truncated or otherwise invalid JSON);
* ``bad_number``  -- a numeric field holds anything but a finite number, an
  Id is not a whole 64-bit number, or a nested record is not an object;
* ``no_day``      -- a weather reading names a cell but no day.

Encoding is `to_json` over a struct with the wire names; null fields are
left out at every level, and a non-finite number stops the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocell import schemas

# Parser settings: standard JSON only (no single-quoted names or strings).
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
}

NON_FINITE_ERROR = "a non-finite number cannot be written as JSON"


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


WEATHER_TEXT = _text_schema(["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "geohash"])
HOTEL_TEXT = _text_schema(list(schemas.HOTEL_WIRE.values()))
RECORD_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in schemas.RECORD_WIRE.values()])


def _parse_object(value: Column, schema: T.StructType) -> tuple[Column, Column]:
    """(parsed struct, is-one-object flag) for a message value.

    The value is parsed as the only element of a list, so that anything
    before or after the object is an error instead of being left unread.
    """
    items = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    parsed = F.get(items, F.lit(0))
    ok = (F.size(items) == 1) & parsed.isNotNull() & value.rlike(r"^[ \t\r\n]*\{")
    return parsed, F.coalesce(ok, F.lit(False))


DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(text: Column) -> Column:
    """The double that a decimal number's text holds, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def number_value(text: Column) -> Column:
    """A double from a number's text; absent or null is 0."""
    return F.coalesce(_number(text), F.lit(0.0))


def number_is_bad(text: Column) -> Column:
    """True when a number field is present but not a finite number."""
    d = _number(text)
    return text.isNotNull() & (d.isNull() | (F.abs(d) == F.lit(float("inf"))))


def _whole(text: Column) -> Column:
    """The 64-bit whole number that a text holds, else null.  Zeros after the
    point are cut first: a cast alone would round other digits away."""
    plain = F.regexp_replace(F.trim(text), r"\.0*$", "")
    exact = F.when(plain.rlike(r"^[+-]?[0-9]+$"), plain.try_cast("long"))
    scaled = F.when(plain.rlike(DECIMAL_NUMBER) & plain.rlike("[eE]"), plain.try_cast("decimal(38,18)"))
    return F.coalesce(exact, F.when(scaled == F.floor(scaled), scaled.try_cast("long")))


def id_value(text: Column) -> Column:
    """A 64-bit id from a number's text; absent or null is 0."""
    return F.coalesce(_whole(text), F.lit(0).cast("long"))


def id_is_bad(text: Column) -> Column:
    """True when an Id is present but not a whole number within 64 bits."""
    return text.isNotNull() & _whole(text).isNull()


def _first_reason(cases: list[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(cases):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def decode_weather(value: Column) -> Column:
    """Struct of the typed reading fields plus `reason` (null when good)."""
    parsed, is_object = _parse_object(value, WEATHER_TEXT)
    bad_number = reduce(lambda a, b: a | b, [number_is_bad(parsed[n]) for n in schemas.WEATHER_NUMBERS])
    no_day = parsed["geohash"].isNotNull() & parsed["wthr_date"].isNull()
    reason = _first_reason(
        [(value.isNull(), "null"), (~is_object, "not_object"), (bad_number, "bad_number"), (no_day, "no_day")]
    )
    return F.struct(
        *[number_value(parsed[n]).alias(n) for n in schemas.WEATHER_NUMBERS],
        parsed["wthr_date"].alias("wthr_date"),
        parsed["geohash"].alias("geohash"),
        reason.alias("reason"),
    )


def _records(records_text: Column) -> tuple[Column, Column]:
    """(typed records, bad flag) for the text of a TemperatureRecords value.

    The list is parsed once; an element that is not an object nulls the
    whole list, a JSON null element stays null, and a lone object (which the
    parser would wrap as a list) is caught by the leading bracket.
    """
    items = F.from_json(records_text, T.ArrayType(RECORD_TEXT))
    not_list = records_text.isNotNull() & (items.isNull() | ~F.trim(records_text).startswith("["))
    bad_item = F.exists(items, lambda e: e.isNull() | number_is_bad(e["Temperature"]))
    typed = F.transform(
        items,
        lambda e: F.struct(
            e["Day"].alias("day"), number_value(e["Temperature"]).alias("temperature"), e["Geohash"].alias("geohash")
        ),
    )
    return typed, not_list | F.coalesce(bad_item, F.lit(False))


def decode_hotel(value: Column) -> Column:
    """Struct of the typed hotel fields plus `reason` (null when good).

    Nested records keep their input order; they are not sorted.
    """
    parsed, is_object = _parse_object(value, HOTEL_TEXT)
    records, bad_records = _records(parsed["TemperatureRecords"])
    bad_number = (
        id_is_bad(parsed["Id"]) | number_is_bad(parsed["Latitude"]) | number_is_bad(parsed["Longitude"]) | bad_records
    )
    reason = _first_reason([(value.isNull(), "null"), (~is_object, "not_object"), (bad_number, "bad_number")])
    return F.struct(
        id_value(parsed["Id"]).alias("id"),
        parsed["Name"].alias("name"),
        parsed["Country"].alias("country"),
        parsed["City"].alias("city"),
        parsed["Address"].alias("address"),
        number_value(parsed["Latitude"]).alias("latitude"),
        number_value(parsed["Longitude"]).alias("longitude"),
        parsed["Geohash"].alias("geohash"),
        records.alias("temperature_records"),
        reason.alias("reason"),
    )


def _finite(x: Column) -> Column:
    return x.isNull() | ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def _checked(number: Column) -> Column:
    """The number, or a job failure if it is NaN or infinite."""
    return F.when(_finite(number), number).otherwise(F.raise_error(F.lit(NON_FINITE_ERROR)).cast("double"))


def encode_weather(lng: Column, lat: Column, avg_f: Column, avg_c: Column, day: Column, cell: Column) -> Column:
    """A snake_case weather message; null fields are left out."""
    return F.to_json(
        F.struct(
            _checked(lng).alias("lng"),
            _checked(lat).alias("lat"),
            _checked(avg_f).alias("avg_tmpr_f"),
            _checked(avg_c).alias("avg_tmpr_c"),
            day.alias("wthr_date"),
            cell.alias("geohash"),
        )
    )


def wire_records(records: Column) -> Column:
    """Nested records under their wire names, in array order."""
    return F.transform(
        records,
        lambda r: F.struct(
            r["day"].alias("Day"), _checked(r["temperature"]).alias("Temperature"), r["geohash"].alias("Geohash")
        ),
    )


def encode_hotel(
    id_: Column,
    name: Column,
    country: Column,
    city: Column,
    address: Column,
    latitude: Column,
    longitude: Column,
    cell: Column,
    records: Column,
) -> Column:
    """An UpperCamelCase hotel message; null fields are left out, `[]` stays."""
    return F.to_json(
        F.struct(
            id_.alias("Id"),
            name.alias("Name"),
            country.alias("Country"),
            city.alias("City"),
            address.alias("Address"),
            _checked(latitude).alias("Latitude"),
            _checked(longitude).alias("Longitude"),
            cell.alias("Geohash"),
            wire_records(records).alias("TemperatureRecords"),
        )
    )


def encode_hotel_row(prefix: str = "") -> Column:
    """`encode_hotel` over the standard hotel columns of a frame."""
    names = ["id", "name", "country", "city", "address", "latitude", "longitude", "geohash", "temperature_records"]
    return encode_hotel(*[F.col(prefix + n) for n in names])
