"""Raw message feeds: decode with a status, quarantine, and message sinks.

A feed is a frame of messages `(seq, msg_partition, msg_offset, ts, msg_key,
value)`, read in batch from a landed table or as a stream from a folder of
landed files or a Kafka topic.  Decoding keeps every message and tags it
with a reason when bad; good and bad messages are written in one pass to an
`outcome=good` / `outcome=bad` partitioned folder, so the typed table and
the quarantine come from a single read of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocell import schemas
from thermocell.functions import codec

WEATHER_FEED = "weather"
HOTEL_FEED = "hotel"

WEATHER_TYPED = ["seq", "lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date", "geohash"]
HOTEL_TYPED = schemas.HOTEL_COLUMNS


def decoded_once(rows: DataFrame, *columns: str) -> DataFrame:
    """`rows` with `columns`, which hold decoded messages, fixed for later steps.

    Spark would otherwise put the decoding itself in place of each later use,
    and a filter on the reason would parse a message dozens of times.  It does
    not look through the unpacking of an array.
    """
    names = [c for c in rows.columns if c not in columns]
    packed = F.explode(F.array(F.struct(*columns))).alias("decoded")
    return rows.select(*names, packed).select(*names, *(f"decoded.{c}" for c in columns))


def decode_weather_feed(msgs: DataFrame) -> DataFrame:
    """Typed reading columns plus `reason` (null when good) and the raw `value`."""
    d = decoded_once(msgs.select("seq", "value", codec.decode_weather(F.col("value")).alias("d")), "d")
    return d.select("seq", *[f"d.{c}" for c in WEATHER_TYPED[1:]], "d.reason", "value")


def decode_hotel_feed(msgs: DataFrame) -> DataFrame:
    """Typed hotel columns plus `reason` (null when good) and the raw `value`."""
    d = decoded_once(msgs.select("seq", "value", codec.decode_hotel(F.col("value")).alias("d")), "d")
    return d.select("seq", *[f"d.{c}" for c in HOTEL_TYPED[1:]], "d.reason", "value")


def good_rows(decoded: DataFrame, typed_cols: list[str]) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*typed_cols)


def bad_rows(decoded: DataFrame, feed: str) -> DataFrame:
    """Quarantine rows: (feed, seq, reason, value)."""
    return decoded.where(F.col("reason").isNotNull()).select(F.lit(feed).alias("feed"), "seq", "reason", "value")


def status(decoded: DataFrame, feed: str) -> DataFrame:
    """(feed, seq, status, reason): 'bad', 'no_cell' (good but no geohash) or 'ok'."""
    st = (
        F.when(F.col("reason").isNotNull(), F.lit("bad"))
        .when(F.col("geohash").isNull(), F.lit("no_cell"))
        .otherwise(F.lit("ok"))
    )
    return decoded.select(F.lit(feed).alias("feed"), "seq", st.alias("status"), "reason")


def with_outcome(decoded: DataFrame, feed: str) -> DataFrame:
    """One frame holding both outputs: typed columns for good messages, and
    feed, reason and raw value for bad ones, split by an `outcome` column."""
    bad = F.col("reason").isNotNull()
    return decoded.select(
        *[c for c in decoded.columns if c not in ("reason", "value")],
        F.lit(feed).alias("feed"),
        "reason",
        F.when(bad, F.col("value")).alias("value"),
        F.when(bad, F.lit("bad")).otherwise(F.lit("good")).alias("outcome"),
    )


def write_outcomes(decoded: DataFrame, feed: str, path: str) -> None:
    """Write typed rows and quarantine in one pass, partitioned by outcome."""
    with_outcome(decoded, feed).write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_typed(spark: SparkSession, path: str, typed_cols: list[str]) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "good").select(*typed_cols)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "bad").select("feed", "seq", "reason", "value")


def write_messages(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write (seq, msg_key, value) messages as a folder of compressed JSON lines:
    the records of a history repeat its cell and field names."""
    messages.select("seq", "msg_key", "value").write.mode(mode).json(path, compression="gzip")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.OUT_MESSAGE).json(path)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """A Kafka topic as a message frame, read from the earliest offset.

    Requires the Spark Kafka connector on the classpath.  Kafka has no
    cross-topic arrival order: `seq` only names a message of the topic, by its
    offset and partition (up to 8,192), so that a redelivered one is known.
    The frame suits the live, independently consumed topics, not the ordered
    replay.
    """
    source = spark.readStream if streaming else spark.read
    raw = (
        source.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        (F.col("offset") * 8192 + F.col("partition")).alias("seq"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """(key, value) columns a Kafka sink writes, from (msg_key, value)."""
    return messages.select(F.col("msg_key").alias("key"), F.col("value"))
