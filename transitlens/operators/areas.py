"""Places that passengers see as one: neighbouring stops of the same name, and the tiles of a stop map.

Stops are joined into areas over a grid of cells so small that all stops of one name in a cell are linked. Only pairs
of nearby cells are left to decide. Each pair is cut into smaller and smaller parts: two parts with stops near enough
settle it, and parts that lie too far apart are dropped. Few stops are ever compared, however many share a name.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import DEFAULT, FeedConfig
from transitlens.operators.components import component_roots
from transitlens.operators.nearest import EARTH_RADIUS_M, length, on_sphere

#: A cell is cut into 8 along each axis, twice; what is left then are parts of a few metres, for limits of a few km.
CUTS, LEVELS = 8, 2
#: Slack for rounding, as a length on the unit sphere (far below 1 mm).
SLACK = 1e-12
DEEPEST_ZOOM = 18


def _apart(a: str, b: str) -> Column:
    return length([F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}") for axis in "xyz"])


def _cells_around(cells: DataFrame, steps: list[tuple[int, ...]], side: float) -> DataFrame:
    """(a, key): the node of each cell beside the hash of its name and each cell, these steps away, that can hold stops."""
    around = F.array(*[F.array(*[F.get("cell", F.lit(i)) + d for i, d in enumerate(s)]) for s in steps])

    def on_surface(cell: Column) -> Column:
        # Stops lie on the unit sphere, which most cells around another miss: their centres are too far from it.
        centre = length([(F.get(cell, F.lit(i)) + 0.5) * side - 1 for i in range(3)])
        return F.abs(centre - 1) <= 0.87 * side + SLACK

    return cells.select(F.col("node").alias("a"), F.explode(
        F.transform(F.filter(around, on_surface), lambda cell: F.xxhash64("stop_name", cell))).alias("key"))


def _linked_cells(placed: DataFrame, cells: DataFrame, reach: float, side: float) -> DataFrame:
    """(a, b) for each two cells of one name, given by their nodes, that have stops within `reach` of each other."""
    # Cells three steps apart along an axis are out of reach. Half of the steps will do, as links have no direction.
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    # Cells meet by a hash, so that only two numbers are sent for each cell around; names and places are joined after.
    met = _cells_around(cells, steps, side).join(cells.select(F.col("node").alias("b"), F.xxhash64("stop_name", "cell").alias("key")), "key").select("a", "b")
    live = met.join(cells.select(F.col("node").alias("a"), "stop_name", F.col("cell").alias("cell_a")), "a") \
        .join(cells.select(F.col("node").alias("b"), "stop_name", F.col("cell").alias("cell_b")), ["b", "stop_name"])

    def parted(pairs: DataFrame, parts: DataFrame) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(parts.select("stop_name", *[F.col(c).alias(f"{c}_{end}") for c in parts.columns if c != "stop_name"]),
                               ["stop_name", f"cell_{end}"])
        return pairs

    for level in range(1, LEVELS + 1):
        width = side / CUTS ** level
        gap = length([F.greatest(F.abs(F.get("part_a", F.lit(i)) - F.get("part_b", F.lit(i))) - 1, F.lit(0)) * width for i in range(3)])
        parts = placed.groupBy("stop_name", _cell(level - 1).alias("cell"), _cell(level).alias("part")).agg(F.min(F.struct("x", "y", "z")).alias("some"))
        # Once two stops are near enough, only the parts that hold them go on.
        live = parted(live, parts).withColumn("apart", _apart("some_a", "some_b")) \
            .withColumn("least", F.min("apart").over(Window.partitionBy("a", "b"))) \
            .where(F.when(F.col("least") <= reach, F.col("apart") == F.col("least")).otherwise(gap <= reach + SLACK)) \
            .select("stop_name", "a", "b", F.col("part_a").alias("cell_a"), F.col("part_b").alias("cell_b"))
    places = placed.select("stop_name", _cell(LEVELS).alias("cell"), F.struct("x", "y", "z").alias("some")).distinct()
    return parted(live, places).where(_apart("some_a", "some_b") <= reach + SLACK).select("a", "b").distinct()


def _cell(level: int) -> Column:
    """The cell of a level as its place along each axis, from that of the finest level."""
    return F.transform("finest", lambda i: F.floor(i / CUTS ** (LEVELS - level)))


def stop_areas(stops: DataFrame, bridge: DataFrame, max_distance_m: float, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """(stop_id, area_id, area_stops, area_routes) for every stop.

    Stops with valid coordinates and exactly the same name are linked if they are at most `max_distance_m` apart, and
    chains of links make an area. Stops that only have the fill name, or no valid place, are areas of their own.
    `area_id` is the smallest stop ID of the area, `area_routes` the number of routes that serve any of its stops.
    """
    # Straight through the sphere, which is easier to compare than along it. All stops of a cell are within reach.
    reach = max(2 * math.sin(min(max_distance_m / (2 * EARTH_RADIUS_M), math.pi / 2)), 1e-10)
    side = reach / 1.74
    placed = on_sphere(stops.where((F.col("has_valid_coordinate") == 1) & (F.col("stop_name") != cfg.fill_name))) \
        .withColumn("finest", F.array(*[F.floor((F.col(a) + 1) / (side / CUTS ** LEVELS)) for a in "xyz"]))
    cells = placed.groupBy("stop_name", _cell(0).alias("cell")).agg(F.min("stop_id").alias("node"))
    roots = component_roots(_linked_cells(placed, cells, reach, side), "a", "b")
    joined = placed.select("stop_id", "stop_name", _cell(0).alias("cell")).join(cells, ["stop_name", "cell"]).join(roots, "node", "left") \
        .select("stop_id", F.coalesce("root", "node").alias("area_id"))
    members = stops.select("stop_id").join(joined, "stop_id", "left").select("stop_id", F.coalesce("area_id", "stop_id").alias("area_id"))
    sizes = members.groupBy("area_id").agg(F.count(F.lit(1)).alias("area_stops"))
    routes = bridge.join(members, "stop_id").select("area_id", "route_number").distinct().groupBy("area_id").agg(F.count(F.lit(1)).alias("area_routes"))
    return members.join(sizes, "area_id").join(routes, "area_id", "left").select(
        "stop_id", "area_id", "area_stops", F.coalesce("area_routes", F.lit(0)).alias("area_routes"))


def map_tiles(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """(zoom, tile_x, tile_y, stop_count, route_count, latitude, longitude) of every map tile that holds a stop.

    Tiles are those of web maps (Mercator, y from north to south) for zoom 0 to 18; only stops with valid coordinates
    count. Latitude and longitude are the means over a tile's stops, where its marker goes. Stops are summed up to the
    deepest tiles first, and those to all others, so that the one tile of zoom 0 takes in sums, not stops.
    """
    phi, tiles = F.radians("latitude"), float(2 ** DEEPEST_ZOOM)
    placed = stops.where(F.col("has_valid_coordinate") == 1).select(
        "stop_id", "latitude", "longitude", F.floor(tiles * (F.col("longitude") + 180) / 360).alias("x"),
        F.floor(tiles * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2).alias("y"))
    # Rows without a route carry the sums over stops, the others only say that a route serves the tile.
    sums = {"stops": F.count("latitude"), "latitudes": F.sum("latitude"), "longitudes": F.sum("longitude")}
    served = placed.join(bridge, "stop_id").select("x", "y", "route_number", *[F.lit(None).cast("double").alias(c) for c in ("latitude", "longitude")])
    deepest = placed.select("x", "y", F.lit(None).cast("string").alias("route_number"), "latitude", "longitude").unionByName(served) \
        .groupBy("x", "y", "route_number").agg(*[s.alias(n) for n, s in sums.items()])
    up = F.lit(DEEPEST_ZOOM) - F.col("zoom")
    tile = ["zoom", "tile_x", "tile_y"]
    return deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_ZOOM)))) \
        .select("zoom", F.floor(F.col("x") / F.pow(F.lit(2.0), up)).alias("tile_x"), F.floor(F.col("y") / F.pow(F.lit(2.0), up)).alias("tile_y"), "route_number", *sums) \
        .groupBy(*tile, "route_number").agg(*[F.sum(n).alias(n) for n in sums]) \
        .groupBy(*tile).agg(F.sum("stops").alias("stop_count"), F.count("route_number").alias("route_count"),
                            (F.sum("latitudes") / F.sum("stops")).alias("latitude"), (F.sum("longitudes") / F.sum("stops")).alias("longitude"))
