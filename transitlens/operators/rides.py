"""How many rides a passenger needs: a breadth-first search over the stop-route graph, one ride a round.

The stops reached last lead to routes, and those to further stops. Seen from a stop that needs k rides, every route
is either one that was ridden to get there or one that leads on, so a round only has to leave out what the round
before it found. Every route is expanded once, and each round adds one small table to the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.session import checkpoint_root, fresh_subdir, materialize, remove_materialized

#: Routes with more stops than this join far places, so they don't tell which stops are neighbours.
LOCAL_STOPS = 500
#: Links of a neighbourhood, about; one task holds a sketch for each of its stops and routes.
LINKS_PER_PLACE = 10_000


def _next(bridge: DataFrame, ends: DataFrame, key: str, other: str, known: DataFrame) -> DataFrame:
    """The distinct `other` ends of links from `ends`, without those in `known`."""
    return bridge.join(ends, key, "left_semi").select(other).distinct().join(known, other, "left_anti")


def fewest_rides(stops: DataFrame, bridge: DataFrame, stop_id: int) -> DataFrame:
    """(stop_id, stop_name, rides) for every stop: 0 for the given one, null where no rides lead.

    Rounds go on until no new stop is found. If the given stop doesn't exist, rides is null on every row. The
    result reads a folder in the checkpoint folder that holds the stops of each round.
    """
    spark = stops.sparkSession
    folder = fresh_subdir(checkpoint_root(spark), "rides")
    frontier = stops.where(F.col("stop_id") == stop_id).select("stop_id")
    ridden, ridden_path = materialize(bridge.select("route_number").limit(0), "routes-ridden")
    rides = 0
    while True:
        path = f"{folder}/rides={rides}"
        frontier.write.parquet(path)
        frontier = spark.read.schema("stop_id long").parquet(path)
        if frontier.isEmpty():
            break
        routes, routes_path = materialize(_next(bridge, frontier, "stop_id", "route_number", ridden), "routes-ridden")
        remove_materialized(spark, ridden_path)
        ridden, ridden_path = routes, routes_path
        frontier = _next(bridge, ridden, "route_number", "stop_id", frontier)
        rides += 1
    remove_materialized(spark, ridden_path)
    reached = spark.read.schema("stop_id long, rides long").parquet(folder)
    return stops.select("stop_id", "stop_name").join(reached, "stop_id", "left")


def _neighbourhoods(links: DataFrame) -> DataFrame:
    """(place, routes, stops): the stops in groups of neighbours, with the routes that call there.

    `routes` holds (r, route_number, at), `stops` (s, stop_id, at); `at` lists the places of a route's stops or a stop's
    routes in the other array. Stops near each other along local routes mostly choose the same route, the one with the
    smallest hash within two rides, and so come together. Where that makes a large group, it is dealt out again.
    """
    local = links.join(links.groupBy("route_number").count().where(F.col("count") <= LOCAL_STOPS), "route_number", "left_semi")
    first = local.groupBy("stop_id").agg(F.min(F.xxhash64("route_number")).alias("first"))
    chosen = local.join(first, "stop_id").groupBy("route_number").agg(F.min("first").alias("chosen"))
    near = local.join(chosen, "route_number").groupBy("stop_id").agg(F.min("chosen").alias("near"), F.min(F.xxhash64("route_number")).alias("first"))
    placed = links.join(near, "stop_id", "left").select(
        "stop_id", "route_number", F.coalesce("near", F.lit(0)).alias("near"), F.coalesce("first", F.xxhash64("stop_id")).alias("first"))
    # There is at most one large group for each so many links.
    large = placed.groupBy("near").count().where(F.col("count") > LINKS_PER_PLACE).select("near", F.ceil(F.col("count") / LINKS_PER_PLACE).alias("parts"))
    placed = placed.join(F.broadcast(large), "near", "left").select(
        F.struct("near", F.pmod("first", F.coalesce("parts", F.lit(1))).alias("part")).alias("place"), "stop_id", "route_number")

    numbered = placed.select("*", *[(F.dense_rank().over(Window.partitionBy("place").orderBy(key)) - 1).alias(n)
                                    for n, key in (("r", "route_number"), ("s", "stop_id"))])

    def listed(number: str, key: str, other: str, name: str) -> DataFrame:
        return numbered.groupBy("place", number, key).agg(F.collect_list(other).alias("at")) \
            .groupBy("place").agg(F.sort_array(F.collect_list(F.struct(number, key, "at"))).alias(name))

    return listed("r", "route_number", "s", "routes").join(listed("s", "stop_id", "r", "stops"), "place")


def _united(at: Column, sketch: Callable[[Column], Column]) -> Column:
    """The union of the sketches at these places."""
    return F.aggregate(F.slice(at, 2, F.size(at)), sketch(at[0]), lambda union, i: F.hll_union(union, sketch(i)))


def stop_reach(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """(stop_id, stop_name, direct_stops, one_change_stops): how many other stops one ride, or up to two, lead to.

    The stops within reach are kept as sketches of a few KB for each route, never as pairs of stops. Numbers up to about
    500 are exact, larger ones are off by 2 % as a rule. Stops with the same routes reach the same stops, so sketches are
    merged for one of them and shared. Neighbouring stops are merged together: a route's sketch is sent once to each
    neighbourhood where it calls, not to each stop. The result reads a table of these and one of the links, both in the
    checkpoint folder.
    """
    spark = stops.sparkSession
    bridge, _ = materialize(bridge.select("stop_id", "route_number"), "links")
    # Two stops have the same routes if two independent 64-bit hashes over the routes agree.
    same = bridge.groupBy("stop_id").agg(*[F.bit_xor(F.xxhash64("route_number", F.lit(i))).alias(f"h{i}") for i in (0, 1)])
    shown = same.groupBy("h0", "h1").agg(F.min("stop_id").alias("shown_by"))
    links, links_path = materialize(bridge.join(shown.select(F.col("shown_by").alias("stop_id")), "stop_id", "left_semi"), "links-shown")
    places, _ = materialize(_neighbourhoods(links), "neighbourhoods")
    remove_materialized(spark, links_path)

    def sent(sketches: DataFrame) -> DataFrame:
        """The places, each with the sketches of its routes in their order."""
        names = [c for c in sketches.columns if c != "route_number"]
        return places.select("place", F.inline("routes")).join(sketches, "route_number") \
            .groupBy("place").agg(F.sort_array(F.collect_list(F.struct("r", *names))).alias("sketches")).join(places, "place")

    def at_stop(stop: Column, name: str) -> Column:
        return _united(stop["at"], lambda i: F.col("sketches")[i][name])

    direct = bridge.groupBy("route_number").agg(F.hll_sketch_agg("stop_id", F.lit(12)).alias("direct"))
    reached = sent(direct).select("routes", F.transform("stops", lambda stop: at_stop(stop, "direct")).alias("reached"))
    changed = reached.select(F.inline(F.transform("routes", lambda route: F.struct(
        route["route_number"].alias("route_number"), _united(route["at"], lambda i: F.col("reached")[i]).alias("reached"))))) \
        .groupBy("route_number").agg(F.hll_union_agg("reached").alias("changed"))
    # Every stop with a route reaches itself, which doesn't count.
    counts = sent(direct.join(changed, "route_number")).select(F.inline(F.transform("stops", lambda stop: F.struct(
        stop["stop_id"].alias("shown_by"), *[(F.hll_sketch_estimate(at_stop(stop, sketch)) - 1).alias(name)
                                             for sketch, name in (("direct", "direct_stops"), ("changed", "one_change_stops"))]))))
    return stops.select("stop_id", "stop_name").join(same.join(shown.join(counts, "shown_by"), ["h0", "h1"]), "stop_id", "left").select(
        "stop_id", "stop_name", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("direct_stops", "one_change_stops")])
