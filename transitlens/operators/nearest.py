"""The nearest served stop of each stop without routes, found by descending a grid of cells.

Places are points on the unit sphere, and cells are cubes around them, so distances need no care near poles or the
date line. All searches start in the one cell that holds the whole sphere. On each level a search looks at the
occupied cells inside those it kept, each with one stop of its own. The nearest of these stops bounds the distance
from above, and cells that lie farther away than that are dropped. No radius is set, and a search carries a handful
of cells however many stops there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
#: Stops at most this much farther away than the nearest count as equally near.
TIE_M = 0.001
#: Each level cuts a cell into 8 along each axis; cells of the last level are about 400 m wide.
CUTS, LEVELS = 8, 5
#: Slack for rounding and ties, as a length on the unit sphere (about 6 mm).
SLACK = 1e-9

_AXES = ("x", "y", "z")


def great_circle_m(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Great-circle distance in metres between two places in degrees (haversine formula)."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat_1, lat_2), (lon_1, lon_2))]
    share = half[0] * half[0] + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * half[1] * half[1]
    return F.asin(F.sqrt(F.least(share, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def on_sphere(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(level: int) -> Column:
    """The cell of a level that holds (x, y, z), as its place along each axis."""
    cells = CUTS ** level
    return F.array(*[F.least(F.floor((F.col(a) + 1) / 2 * cells), F.lit(cells - 1)).cast("int") for a in _AXES])


def length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def nearest_served_stops(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """(stop_id, stop_name, nearest_stop_id, nearest_stop_name, distance_m) for each stop without routes.

    Only stops with valid coordinates take part, on either side. Of stops within `TIE_M` of the smallest distance
    the smallest ID is given. Without any served stop the last three columns are null.
    """
    placed = stops.where(F.col("has_valid_coordinate") == 1)
    served = bridge.select("stop_id").distinct()
    lonely = placed.join(served, "stop_id", "left_anti")
    # One stop for each place will do: of stops at the same place the smallest ID wins anyway.
    targets = on_sphere(placed.join(served, "stop_id", "left_semi").groupBy("latitude", "longitude").agg(
        F.min_by(F.struct("stop_id", "stop_name"), "stop_id").alias("stop")))
    places = on_sphere(lonely.select("latitude", "longitude").distinct())

    live = places.withColumn("cell", _cell(0))
    per_place = Window.partitionBy("latitude", "longitude")
    for level in range(1, LEVELS + 1):
        cells = targets.groupBy(_cell(level).alias("child")).agg(F.min(F.struct(*_AXES)).alias("some")) \
            .withColumn("cell", F.transform("child", lambda i: F.floor(i / CUTS).cast("int")))
        width = 2 / CUTS ** level
        # From the place to the cube: 0 along an axis on which it lies within.
        gap = [F.greatest(F.get("child", F.lit(i)) * width - 1 - F.col(a), F.col(a) - (F.get("child", F.lit(i)) + 1) * width + 1, F.lit(0.0))
               for i, a in enumerate(_AXES)]
        live = live.join(cells, "cell") \
            .withColumn("farthest", F.min(length([F.col(a) - F.col(f"some.{a}") for a in _AXES])).over(per_place)) \
            .where(length(gap) <= F.col("farthest") + SLACK) \
            .select("latitude", "longitude", *_AXES, F.col("child").alias("cell"))

    found = live.select("latitude", "longitude", "cell").join(
        targets.select(_cell(LEVELS).alias("cell"), "stop", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), "cell") \
        .withColumn("distance", great_circle_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))) \
        .withColumn("distance_m", F.min("distance").over(per_place)).where(F.col("distance") <= F.col("distance_m") + TIE_M) \
        .groupBy("latitude", "longitude").agg(F.min_by("stop", "stop.stop_id").alias("stop"), F.min("distance_m").alias("distance_m"))
    return lonely.join(found, ["latitude", "longitude"], "left").select(
        "stop_id", "stop_name", F.col("stop.stop_id").alias("nearest_stop_id"), F.col("stop.stop_name").alias("nearest_stop_name"), "distance_m")
