"""Route pairs that meet at a stop, read off one sorted list of routes per stop, and safe under skew.

A stop with d routes yields d(d-1)/2 pairs, which is quadratic in its degree. Stops with at most `cell_size` routes
have all their routes in one list, and each route is paired with those after it; nothing but the bridge is shuffled.
Busier stops would keep one task busy, so they are split into a grid: each route gets a row salt and a column salt,
the left side is replicated across columns and the right side across rows, and a join runs on (stop_id, row, column).
Every grid cell emits at most about cell_size^2 pairs, whatever the degree. The table of busy stops is tiny (at most
bridge rows / cell_size) and is joined without a hint, so adaptive execution broadcasts it only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_SIZE = 1024


def _busy_stops(bridge: DataFrame, cell_size: int) -> DataFrame:
    """(stop_id, _s): stops with more than `cell_size` routes, and how many rows and columns their grid has."""
    degree = bridge.groupBy("stop_id").agg(F.count(F.lit(1)).alias("_d"))
    return degree.where(F.col("_d") > cell_size).select("stop_id", F.ceil(F.col("_d") / F.lit(cell_size)).cast("int").alias("_s"))


def route_lists(bridge: DataFrame, cell_size: int = DEFAULT_CELL_SIZE) -> DataFrame:
    """(stop_id, routes): the routes of each stop that has two to `cell_size` of them, in text order."""
    few = bridge.where(F.col("stop_id").isNotNull()).join(_busy_stops(bridge, cell_size), "stop_id", "left_anti")
    return few.groupBy("stop_id").agg(F.sort_array(F.collect_list("route_number")).alias("routes")).where(F.size("routes") > 1)


def pairs_of_lists(lists: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every (stop_id, *extra, route_1, route_2) of the stops in `lists`."""
    extra = extra or []
    firsts = lists.select("stop_id", *extra, "routes", F.posexplode("routes").alias("_at", "route_1"))
    return firsts.select("stop_id", *extra, "route_1", F.explode(F.slice("routes", F.col("_at") + 2, F.size("routes"))).alias("route_2")) \
        .where(F.col("route_1") < F.col("route_2"))


def pairs_of_busy_stops(bridge: DataFrame, cell_size: int = DEFAULT_CELL_SIZE) -> DataFrame:
    """Every (stop_id, route_1, route_2) of the stops that are too busy for `route_lists`."""
    tagged = bridge.join(_busy_stops(bridge, cell_size), "stop_id")
    grid = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = tagged.select(
        "stop_id", F.col("route_number").alias("route_1"),
        F.pmod(F.xxhash64("route_number"), F.col("_s")).cast("int").alias("_row"), grid.alias("_col"),
    )
    right = tagged.select(
        "stop_id", F.col("route_number").alias("route_2"),
        F.pmod(F.xxhash64("route_number", F.lit(1)), F.col("_s")).cast("int").alias("_col"), grid.alias("_row"),
    )
    return (
        left.join(right, ["stop_id", "_row", "_col"])
        .where(F.col("route_1") < F.col("route_2"))
        .select("stop_id", "route_1", "route_2")
    )


def stop_route_pairs(bridge: DataFrame, cell_size: int = DEFAULT_CELL_SIZE, lists: DataFrame | None = None) -> DataFrame:
    """Every (stop_id, route_1, route_2) with route_1 < route_2 in text order, both routes serving the stop.

    `lists` are the `route_lists` of this bridge and cell size, if they are at hand.
    """
    lists = route_lists(bridge, cell_size) if lists is None else lists
    return pairs_of_lists(lists).unionByName(pairs_of_busy_stops(bridge, cell_size))


def route_pair_counts(bridge: DataFrame, cell_size: int = DEFAULT_CELL_SIZE, lists: DataFrame | None = None) -> DataFrame:
    """(route_1, route_2, common_stop_count) for every pair of routes sharing at least one stop.

    The count is a partial aggregate, so a pair that meets at very many stops is combined map-side.
    """
    return (
        stop_route_pairs(bridge, cell_size, lists)
        .groupBy("route_1", "route_2")
        .agg(F.count(F.lit(1)).alias("common_stop_count"))
    )
