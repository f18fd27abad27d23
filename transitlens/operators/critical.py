"""Stops whose closure would split the network: cut vertices of the stop-route graph, as table operations.

1. A spanning forest joins the routes, by Borůvka rounds: each part of the forest takes the first of its links, in a
   random order, to another part. A link from one route to another stands for a stop that serves both. A stop that
   the forest doesn't need for this can close without harm, so only the others are looked at further, at most one
   for each route. All other stops count as part of their first route.
2. A walk around each tree passes every tree edge once in either direction. Doubling the steps of all edges at once
   gives each its place on the walk, so the number of rounds follows the logarithm of the tree's size, not its
   depth. Everything below a node then has places between those at which the walk enters and leaves it.
3. The lowest and highest places that links lead to from below a node tell whether its branch is tied to the rest
   of the tree. Branches tied to each other form blocks, and the blocks around a stop are the groups that its
   closure leaves (Tarjan and Vishkin, "An efficient parallel biconnectivity algorithm", 1985).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.operators.components import component_roots
from transitlens.session import materialize, remove_materialized


class _Scratch:
    """Tables written on the way, to be removed once the result is stored."""

    def __init__(self, spark):
        self.spark, self.paths = spark, []

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        table, path = materialize(df, label)
        self.paths.append(path)
        return table

    def clear(self) -> None:
        for path in self.paths:
            remove_materialized(self.spark, path)
        self.paths.clear()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _spanning_links(links: DataFrame, scratch: _Scratch) -> DataFrame:
    """The `links` (a, b, stop_id) that make up a spanning forest over their routes a and b."""
    chosen = []
    left = scratch.keep(links.select("*", F.col("a").alias("from"), F.col("b").alias("to")), "links-between-parts")
    while not left.isEmpty():
        link = F.struct(F.xxhash64("a", "b").alias("order"), "a", "b", "stop_id")
        ends = left.select(F.col("from").alias("part"), F.col("to").alias("other"), link.alias("link")).unionByName(
            left.select(F.col("to").alias("part"), F.col("from").alias("other"), link.alias("link")))
        first = scratch.keep(ends.groupBy("part").agg(F.min(F.struct("link", "other")).alias("first"))
                             .select("part", "first.*"), "first-links")
        chosen.append(first.select("link.*").drop("order").distinct())
        roots = component_roots(first, "part", "other", written=scratch.paths)
        merged = left
        for end in ("from", "to"):
            merged = merged.join(roots.select(F.col("node").alias(end), "root"), end, "left") \
                .withColumn(end, F.coalesce("root", end)).drop("root")
        left = scratch.keep(merged.where(F.col("from") != F.col("to")), "links-between-parts")
    found = links.limit(0)
    for part in chosen:
        found = found.unionByName(part)
    return found


def _twice_as_far(steps: DataFrame) -> DataFrame:
    """Steps that each go on from where they end, by the step that starts there."""
    ahead = steps.select(F.struct("u", "v").alias("next"), F.col("next").alias("after"), F.col("place").alias("more"))
    return steps.join(ahead, "next", "left").select(
        "u", "v", F.col("after").alias("next"), (F.col("place") + F.coalesce("more", F.lit(0))).alias("place"))


def _walk(tree: DataFrame, scratch: _Scratch) -> DataFrame:
    """(root, node, parent, enter, leave) for the nodes of a forest other than its roots.

    `tree` has both directions (u, v) of every edge. Places count down along the walk: those of the nodes below
    `node`, itself included, lie above `leave` and up to `enter`. Each tree counts for itself.
    """
    around = Window.partitionBy("v").orderBy("u")
    # After arriving at v from u, the walk goes on to the neighbour of v that follows u, or to the first again.
    onward = tree.select("u", "v", F.coalesce(F.lead("u").over(around), F.min("u").over(Window.partitionBy("v"))).alias("w"))
    roots = component_roots(tree, "u", "v", written=scratch.paths)
    starts = tree.join(roots.select(F.col("root").alias("v")).distinct(), "v").groupBy("v").agg(F.min("u").alias("w"), F.lit(True).alias("start"))
    steps = scratch.keep(onward.join(starts, ["v", "w"], "left").select(
        "u", "v", F.when(F.col("start").isNull(), F.struct(F.col("v").alias("u"), F.col("w").alias("v"))).alias("next"),
        F.lit(1).cast("long").alias("place")), "walk")
    while not steps.where(F.col("next").isNotNull()).isEmpty():
        steps = scratch.keep(_twice_as_far(_twice_as_far(steps)), "walk")
    back = steps.select(F.col("v").alias("u"), F.col("u").alias("v"), F.col("place").alias("leave"))
    return steps.join(back, ["u", "v"]).where(F.col("place") > F.col("leave")).join(roots.withColumnRenamed("node", "v"), "v") \
        .select("root", F.col("v").alias("node"), F.col("u").alias("parent"), F.col("place").alias("enter"), "leave")


def range_totals(values: DataFrame, ranges: DataFrame, key: str, totals: dict[str, Callable]) -> DataFrame:
    """`ranges` with totals over the `values` of the same `key` whose `place` is above `leave` and up to `enter`.

    `totals` names each total and its aggregate function, which is applied to the column of that name. Places are
    summed up in stretches of 1, 2, 4 ... numbers, and each range is put together from a few of them.
    """
    largest = ranges.agg(F.max("enter")).first()[0] or 0
    level = F.explode(F.sequence(F.lit(0), F.lit(largest.bit_length()))).alias("level")
    combine = [combined(F.col(name)).alias(name) for name, combined in totals.items()]
    stretches = values.select("*", level).groupBy(key, "level", F.expr("shiftright(place, level)").alias("stretch")).agg(*combine)
    # The stretches of a level that lie within the range. One at an odd start or before an odd end is no part of a
    # longer stretch within the range, so it counts itself.
    parts = ranges.select("*", level).withColumns({
        "first": F.expr("shiftright(leave + shiftleft(1L, level), level)"), "end": F.expr("shiftright(enter + 1, level)")})
    own = F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("end") % 2 == 1, F.col("end") - 1))
    return parts.where("first < end").withColumn("stretch", F.explode(own)) \
        .join(stretches, [key, "level", "stretch"]).groupBy(*ranges.columns).agg(*combine)


def critical_stops(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """(stop_id, stop_name, group_count, cut_off_stops) for every stop whose closure splits its network.

    The stops left over form `group_count` groups, at least two, that no longer reach each other; `cut_off_stops`
    are those outside one largest group. Each stop is judged with all others open, and a route without any other
    stop is no group.
    """
    scratch = _Scratch(stops.sparkSession)
    first = bridge.groupBy("stop_id").agg(F.min("route_number").alias("a"))
    links = bridge.join(first, "stop_id").where(F.col("route_number") > F.col("a")) \
        .groupBy("a", F.col("route_number").alias("b")).agg(F.min("stop_id").alias("stop_id"))
    forest = scratch.keep(_spanning_links(links, scratch), "spanning-links")
    needed = scratch.keep(forest.select("stop_id").distinct(), "needed-stops")

    # Nodes are all routes ('r...') and the needed stops ('s...'); a route is the smallest node of each tree.
    stop, a, b, served = F.concat(F.lit("s"), F.col("stop_id").cast("string")), *[
        F.concat(F.lit("r"), F.col(c)) for c in ("a", "b", "route_number")]
    tree = forest.select(stop.alias("u"), b.alias("v")).unionByName(forest.select(stop.alias("u"), a.alias("v"))).distinct()
    nodes = scratch.keep(_walk(scratch.keep(_both_ways(tree), "tree"), scratch), "nodes")
    others = bridge.join(needed, "stop_id", "left_anti").join(first, "stop_id").where(F.col("route_number") != F.col("a"))
    edges = _both_ways(bridge.join(needed, "stop_id", "left_semi").select(stop.alias("u"), served.alias("v")).unionByName(
        others.select(a.alias("u"), served.alias("v")).distinct()))
    weights = needed.select(stop.alias("node"), F.lit(1).cast("long").alias("stops")).unionByName(
        first.join(needed, "stop_id", "left_anti").groupBy(a.alias("node")).agg(F.count(F.lit(1)).alias("stops")))

    # What links lead to from each node. A root lies before all places of its walk.
    spans = nodes.select("node", "enter", "leave")
    ends = scratch.keep(edges.join(spans.toDF("u", "u_enter", "u_leave"), "u").join(spans.toDF("v", "v_enter", "v_leave"), "v", "left"), "link-ends")
    reach = ends.withColumn("to", F.coalesce("v_enter", F.lit((1 << 63) - 1))).groupBy(F.col("u").alias("node")) \
        .agg(F.min("to").alias("lowest"), F.max("to").alias("highest"))
    values = nodes.select(F.col("root"), "node", F.col("enter").alias("place")).join(reach, "node").join(weights, "node", "left") \
        .fillna(0, ["stops"]).drop("node")
    branches = scratch.keep(range_totals(values, nodes, "root", {"lowest": F.min, "highest": F.max, "stops": F.sum}), "branches")

    # Branches that are tied to each other, or to what lies beyond the node they hang from, are one block.
    apart = ~F.col("u_enter").between(F.col("v_leave") + 1, F.col("v_enter")) & ~F.col("v_enter").between(F.col("u_leave") + 1, F.col("u_enter"))
    beyond = branches.join(spans.toDF("parent", "above_enter", "above_leave"), "parent") \
        .where((F.col("lowest") <= F.col("above_leave")) | (F.col("highest") > F.col("above_enter")))
    ties = ends.where(apart).select("u", "v").unionByName(beyond.select(F.col("node").alias("u"), F.col("parent").alias("v")))
    blocks = component_roots(ties, "u", "v", written=scratch.paths)
    branches = scratch.keep(branches.join(blocks.withColumnRenamed("root", "block"), "node", "left")
                            .withColumn("block", F.coalesce("block", "node")), "blocks")

    whole = weights.join(nodes.select("node", "root"), "node", "left").groupBy(F.coalesce("root", "node").alias("root")) \
        .agg((F.sum("stops") - 1).alias("left_over"))
    closed = branches.where(F.col("node").startswith("s")).select(F.col("node").alias("parent"), F.col("block").alias("own"), "root")
    groups = branches.join(closed.drop("root"), "parent").where(F.col("block") != F.col("own")).groupBy("parent", "block") \
        .agg(F.sum("stops").alias("stops")).groupBy("parent") \
        .agg(F.sum("stops").alias("below"), F.max("stops").alias("largest"), F.count_if(F.col("stops") > 0).alias("groups"))
    rest = F.col("left_over") - F.col("below")
    found, _ = materialize(
        closed.join(groups, "parent").join(whole, "root").select(
            F.substring("parent", 2, 20).cast("long").alias("stop_id"),
            (F.col("groups") + (rest > 0).cast("long")).alias("group_count"),
            (F.col("left_over") - F.greatest("largest", rest)).alias("cut_off_stops"))
        .where(F.col("group_count") > 1).join(stops.select("stop_id", "stop_name"), "stop_id")
        .select("stop_id", "stop_name", "group_count", "cut_off_stops"), "critical-stops")
    scratch.clear()
    return found
