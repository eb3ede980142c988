"""Readers for the landed tables of both feeds.

Tables are Parquet folders or files named after the table inside a data
folder.  A message can land twice; copies share `seq` and are equal in every
column.  Readers return the rows as landed, and each operator keeps one row
per `seq` (`one_per_seq`) after its own projection and filters: because
copies are equal, the order does not change the result, and it lets column
pruning and filters reach the Parquet scan.  Dropping copies is a shuffle
keyed by the message (its `seq` and values), which spreads evenly whatever
the cell skew; the map-side partial aggregate already drops copies that
land in the same file split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell import schemas
from thermocell.session import file_system

WEATHER_OBS = "weather_obs"
HOTEL_ARRIVALS = "hotel_arrivals"
WEATHER_MSGS = "weather_msgs"
HOTEL_MSGS = "hotel_msgs"


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` in `data_dir`: `<name>.parquet` if present, else `<name>`."""
    base = data_dir.rstrip("/") + "/" + name
    for path in (base + ".parquet", base):
        fs, hpath = file_system(SparkSession.active(), path)
        if fs.exists(hpath):
            return path
    return base + ".parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per message; rows sharing `seq` are copies of one message.

    Copies are equal in every column, so the distinct rows of any projection
    that includes `seq` are exactly one row per message.  `distinct()` plans
    a hash aggregate with no buffers, where dropping duplicates by `seq`
    alone would keep first values of the other columns and fall back to a
    sort-based aggregate.
    """
    return df.distinct()


def weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings as landed (copies included)."""
    df = read_table(spark, data_dir, WEATHER_OBS)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.WEATHER.fields])


def hotel_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hotel messages as landed (copies included)."""
    df = read_table(spark, data_dir, HOTEL_ARRIVALS)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.HOTEL.fields])


def message_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed raw feed (`weather_msgs` or `hotel_msgs`), copies included."""
    df = read_table(spark, data_dir, name)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MESSAGE.fields])
