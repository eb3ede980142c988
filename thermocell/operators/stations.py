"""Weather from the nearest station, for hotels whose cell has none.

Points are taken as places on the unit sphere in space, where neither the
180th meridian nor the poles are special.  Space is cut into cubes, these
into smaller ones, and so on.  From the largest down, each hotel position
keeps the cubes with stations that may hold its nearest one: those that begin
no farther away than the nearest one ends.  These are a few at every size, so
that a position meets a few stations only, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocell.operators.weather import weather_with_cell

EARTH_KM = 6371.0
# Halvings of space at each step of the search; cubes of the last are 3 km wide.
HALVINGS = (3, 6, 9, 12)
AXES = ("x", "y", "z")
# Above rounding errors of squared distances, far below any distance that counts.
SLACK = 1e-12


def usable(lat: Column, lng: Column) -> Column:
    return F.coalesce(lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0), F.lit(False))


def _in_space(points: DataFrame) -> DataFrame:
    """`points` (lat, lng) with their places on the unit sphere."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return points.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _cube(halvings: int) -> Column:
    """Number of the cube that holds a place, after so many halvings."""
    count = 1 << halvings
    steps = [F.least(F.floor((F.col(a) + 1) / 2 * count), F.lit(count - 1)).cast("long") for a in AXES]
    return (steps[0] * count + steps[1]) * count + steps[2]


def _reach(halvings: int) -> tuple[Column, Column]:
    """Squares of the least and the greatest distance from a place to `cube`."""
    count = 1 << halvings
    near, far = F.lit(0.0), F.lit(0.0)
    for axis, shift in zip(AXES, (2 * halvings, halvings, 0), strict=True):
        low = F.shiftright("cube", shift).bitwiseAND(count - 1) * (2 / count) - 1
        high = low + 2 / count
        gap = F.greatest(low - F.col(axis), F.col(axis) - high, F.lit(0.0))
        span = F.greatest(F.abs(F.col(axis) - low), F.abs(F.col(axis) - high))
        near, far = near + gap * gap, far + span * span
    return near, far


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance; rounded to a micrometre, so that ties are equal."""
    across = F.abs(lng1 - lng2)
    across = F.least(across, 360 - across)
    half = F.pow(F.sin(F.radians(F.abs(lat1 - lat2)) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(across) / 2), 2
    )
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 9)


def nearest_stations(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """(lat, lng, station_lat, station_lng, distance_km): for each distinct
    position, the nearest of the distinct stations; of equally near ones the
    one with the smaller lat, then lng.  Both tables hold usable lat and lng."""
    stations = _in_space(stations.select("lat", "lng").distinct())
    found = _in_space(positions.select("lat", "lng").distinct()).withColumn("cube", F.lit(0).cast("long"))
    before = 0
    for halvings in HALVINGS:
        cubes = stations.select(_cube(before).alias("cube"), _cube(halvings).alias("inner")).distinct()
        near, far = _reach(halvings)
        if before == 0:
            cubes = F.broadcast(cubes)  # all positions meet the same 512 cubes at most
        met = found.join(cubes, "cube").withColumn("cube", F.col("inner")).withColumns({"near": near, "far": far})
        kept = met.groupBy("lat", "lng", *AXES).agg(F.min("far").alias("least"), F.collect_list(F.struct("cube", "near")).alias("cubes"))
        reached = F.filter("cubes", lambda c: c["near"] <= F.col("least") + SLACK)
        found = kept.select("lat", "lng", *AXES, F.explode(F.transform(reached, lambda c: c["cube"])).alias("cube"))
        before = halvings
    at = stations.select(_cube(before).alias("cube"), F.col("lat").alias("station_lat"), F.col("lng").alias("station_lng"))
    distance = distance_km(F.col("lat"), F.col("lng"), F.col("station_lat"), F.col("station_lng"))
    best = F.min(F.struct(distance.alias("distance_km"), "station_lat", "station_lng")).alias("best")
    return found.join(at, "cube").groupBy("lat", "lng").agg(best).select(
        "lat", "lng", "best.station_lat", "best.station_lng", "best.distance_km"
    )


def enrich_nearest_station(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Hotel messages without weather in their cell, with the daily means of
    the station nearest to them.

    A station is a distinct position of readings that have a cell; its means
    cover all its readings, whatever their cell.  Readings and hotels without
    a usable position take no part.
    """
    values = weather_with_cell(readings).select(
        "seq", "geohash", "lat", "lng", F.col("wthr_date").alias("day"), F.coalesce("avg_tmpr_c", F.lit(0.0)).alias("temperature")
    )
    cells = values.select("geohash").distinct()
    left = hotels.select("seq", "id", "geohash", F.col("latitude").alias("lat"), F.col("longitude").alias("lng")).distinct()
    left = left.join(cells, "geohash", "left_anti").where(usable(F.col("lat"), F.col("lng")))
    placed = values.where(usable(F.col("lat"), F.col("lng"))).distinct()
    nearest = nearest_stations(left, placed)
    wanted = nearest.select(F.col("station_lat").alias("lat"), F.col("station_lng").alias("lng")).distinct()
    daily = placed.join(wanted, ["lat", "lng"], "left_semi").groupBy("lat", "lng", "day").agg(
        (F.sum("temperature") / F.count(F.lit(1))).alias("temperature")
    )
    history = daily.groupBy(F.col("lat").alias("station_lat"), F.col("lng").alias("station_lng")).agg(
        F.sort_array(F.collect_list(F.struct("day", "temperature"))).alias("temperature_records")
    )
    return left.join(nearest, ["lat", "lng"]).join(history, ["station_lat", "station_lng"]).select(
        "seq", "id", "geohash", "station_lat", "station_lng", "distance_km", "temperature_records"
    )
