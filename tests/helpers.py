"""Small builders for hand-made readings and hotels, and row comparison."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from thermocell import schemas


def readings(spark: SparkSession, rows) -> DataFrame:
    """rows: (seq, geohash, day, avg_tmpr_c); coordinates and °F are filler."""
    data = [(seq, 1.5, 2.5, 70.0, c, day, cell) for seq, cell, day, c in rows]
    return spark.createDataFrame(data, schemas.WEATHER)


def hotels(spark: SparkSession, rows) -> DataFrame:
    """rows: (seq, id, geohash) or (seq, id, geohash, records)."""
    data = []
    for r in rows:
        seq, hid, cell = r[:3]
        recs = r[3] if len(r) > 3 else None
        data.append((seq, hid, f"hotel {hid}", "NL", "Town", "1 Main St", 52.0, 4.0, cell, recs))
    return spark.createDataFrame(data, schemas.HOTEL)


def histories(df: DataFrame) -> dict[int, list[tuple[str, float]]]:
    """seq -> [(day, temperature), ...] in the array's order."""
    return {
        r["seq"]: [(x["day"], x["temperature"]) for x in r["temperature_records"]]
        for r in df.select("seq", "temperature_records").collect()
    }


def close(a: float, b: float, rel: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
