"""The stop-route bipartite graph, its connected components and the route-to-route projection.

Components are found on the route graph, which is much smaller than the stop graph: every stop links
its routes to its smallest route (linear in the bridge), the route graph is solved with alternating
large-star and small-star rounds, then stops map back through their smallest route. Stops without routes are their own
components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.components import component_roots
from transitlens.operators.numbering import even_buckets, sequential_ids
from transitlens.operators.scalars import side_by_side
from transitlens.session import materialize, remove_materialized


def bipartite_nodes(stops: DataFrame, routes: DataFrame) -> DataFrame:
    stop_nodes = stops.select(
        F.concat(F.lit("stop_"), F.col("stop_id").cast("string")).alias("node_id"),
        F.lit("stop").alias("node_type"), F.lit(0).alias("bipartite"),
        "stop_id", "stop_name", F.lit(None).cast("string").alias("route_number"),
    )
    route_nodes = routes.select(
        F.concat(F.lit("route_"), F.col("route_number")).alias("node_id"),
        F.lit("route").alias("node_type"), F.lit(1).alias("bipartite"),
        F.lit(None).cast("long").alias("stop_id"), F.lit(None).cast("string").alias("stop_name"), "route_number",
    )
    return stop_nodes.unionByName(route_nodes)


def bipartite_edges(bridge: DataFrame) -> DataFrame:
    return bridge.where(F.col("route_number").isNotNull()).select(
        F.concat(F.lit("stop_"), F.col("stop_id").cast("string")).alias("stop_node"),
        F.concat(F.lit("route_"), F.col("route_number")).alias("route_node"),
        "stop_id", "route_number",
    )


def route_roots(bridge: DataFrame, max_rounds: int | None = None, written: list[str] | None = None) -> DataFrame:
    """(route_number, root): root is the smallest route (text order) of the route's component."""
    first = bridge.groupBy("stop_id").agg(F.min("route_number").alias("first_route"))
    links = bridge.join(first, "stop_id").select("route_number", "first_route")
    roots = component_roots(links, "route_number", "first_route", max_rounds, written)
    routes = bridge.select("route_number").distinct()
    return routes.join(roots.withColumnRenamed("node", "route_number"), "route_number", "left") \
        .select("route_number", F.coalesce("root", "route_number").alias("root"))


class Components:
    """Component labels of the bipartite graph. A component is keyed by its smallest stop ID.

    They live in tables in the checkpoint folder until `release`.
    """

    def __init__(self, stops: DataFrame, bridge: DataFrame, max_rounds: int | None = None):
        self.written: list[str] = []
        roots = route_roots(bridge, max_rounds, self.written)
        per_stop = bridge.groupBy("stop_id").agg(
            F.min("route_number").alias("first_route"), F.count(F.lit(1)).alias("degree")
        )
        stop_roots = per_stop.join(roots, per_stop.first_route == roots.route_number).select("stop_id", "degree", "root")
        by_root = stop_roots.groupBy("root").agg(
            F.min("stop_id").alias("key"), F.count(F.lit(1)).alias("stop_count"), F.sum("degree").alias("edge_count")
        )
        routes_by_root = roots.groupBy("root").agg(F.count(F.lit(1)).alias("route_count"))
        linked, sizes_path = materialize(by_root.join(routes_by_root, "root").select(
            "root", "key", "stop_count", "route_count", "edge_count"
        ), "component-sizes")
        lonely = stops.join(bridge.select("stop_id"), "stop_id", "left_anti").select(
            F.lit(None).cast("string").alias("root"), F.col("stop_id").alias("key"), F.lit(1).cast("long").alias("stop_count"),
            F.lit(0).cast("long").alias("route_count"), F.lit(0).cast("long").alias("edge_count"),
        )
        sized = linked.unionByName(lonely).withColumn("node_count", F.col("stop_count") + F.col("route_count"))
        self.components, path = materialize(sequential_ids(
            even_buckets(sized, "key", "bucket"), [F.col("node_count").desc(), F.col("key")],
            [-F.col("node_count"), F.col("bucket")], "component_id",
        ).drop("bucket"), "components")
        remove_materialized(stops.sparkSession, sizes_path)
        self.written.append(path)
        self.stop_roots = stop_roots
        self.route_roots = roots
        self.stops = stops

    def release(self) -> None:
        """Remove the tables; frames taken from this object can't be read afterwards."""
        for path in self.written:
            remove_materialized(self.stops.sparkSession, path)
        self.written.clear()

    def table(self) -> DataFrame:
        """One row per component, numbered by size (descending), then smallest stop ID."""
        return self.components.select(
            "component_id", "node_count", "stop_count", "route_count", "edge_count",
            F.when(F.col("node_count") == 1, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_isolated"),
        ).orderBy("component_id")

    def membership(self) -> DataFrame:
        """(node_id, component_id) for every stop and route node."""
        ids = self.components.select("root", "key", "component_id")
        by_root = ids.where(F.col("root").isNotNull()).select("root", "component_id")
        linked_stops = self.stop_roots.join(by_root, "root").select(
            F.concat(F.lit("stop_"), F.col("stop_id").cast("string")).alias("node_id"), "component_id"
        )
        lonely_stops = ids.where(F.col("root").isNull()).select(
            F.concat(F.lit("stop_"), F.col("key").cast("string")).alias("node_id"), "component_id"
        )
        route_nodes = self.route_roots.join(by_root, "root").select(
            F.concat(F.lit("route_"), F.col("route_number")).alias("node_id"), "component_id"
        )
        return linked_stops.unionByName(lonely_stops).unionByName(route_nodes)


def network_summary(stops: DataFrame, routes: DataFrame, bridge: DataFrame, components: DataFrame) -> DataFrame:
    """Seven (metric, value) rows describing the size and connectivity of the bipartite graph."""
    s = stops.agg(F.count(F.lit(1)).alias("stop_nodes"))
    r = routes.agg(F.count(F.lit(1)).alias("route_nodes"))
    e = bridge.agg(F.count(F.lit(1)).alias("total_edges"))
    c = components.agg(
        F.count(F.lit(1)).alias("connected_components"),
        F.coalesce(F.max("node_count"), F.lit(0)).alias("largest_component_size"),
    )
    lonely = stops.join(bridge.select("stop_id"), "stop_id", "left_anti").agg(F.count(F.lit(1)).alias("isolated_nodes"))
    row = side_by_side([s, r, e, c, lonely]).select(
        (F.col("stop_nodes") + F.col("route_nodes")).alias("total_nodes"), "stop_nodes", "route_nodes", "total_edges",
        "connected_components", "largest_component_size", "isolated_nodes",
    )
    metrics = ["total_nodes", "stop_nodes", "route_nodes", "total_edges", "connected_components",
               "largest_component_size", "isolated_nodes"]
    longs = row.select(*[F.col(m).cast("long").alias(m) for m in metrics])
    return longs.unpivot([], metrics, "metric", "value")


def network_top_routes(bridge: DataFrame) -> DataFrame:
    """Route degree in the bipartite graph; busiest first, ties in text order."""
    return (
        bridge.groupBy("route_number").agg(F.count(F.lit(1)).cast("long").alias("stop_count"))
        .orderBy(F.col("stop_count").desc(), "route_number")
    )


def isolated_stops(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    return (
        stops.join(bridge.select("stop_id"), "stop_id", "left_anti")
        .select("stop_id", "stop_name", F.lit(0).cast("long").alias("route_count"))
        .orderBy("stop_id")
    )


def route_metrics(connections: DataFrame) -> DataFrame:
    """Degree and weighted degree of each route in the route graph; routes meeting none are absent."""
    ends = connections.select(
        F.explode(F.array("route_1", "route_2")).alias("route_number"), "shared_stop_count"
    )
    return (
        ends.groupBy("route_number").agg(
            F.count(F.lit(1)).cast("long").alias("connected_route_count"),
            F.sum("shared_stop_count").cast("long").alias("total_shared_stop_count"),
        )
        .orderBy(F.col("connected_route_count").desc(), F.col("total_shared_stop_count").desc(), "route_number")
    )


def route_network_summary(connections: DataFrame, metrics: DataFrame) -> DataFrame:
    """Size of the route graph and its best-connected route (first row of the metrics order)."""
    best = F.min_by(
        F.struct("route_number", "connected_route_count"),
        F.struct(-F.col("connected_route_count"), -F.col("total_shared_stop_count"), F.col("route_number")),
    )
    m = metrics.agg(F.count(F.lit(1)).alias("route_count"), best.alias("best"))
    c = connections.agg(F.count(F.lit(1)).alias("connection_count"))
    return side_by_side([m, c]).select(
        F.col("route_count").cast("long").alias("route_count"),
        F.col("connection_count").cast("long").alias("connection_count"),
        F.col("best.route_number").try_cast("long").alias("max_connected_route"),
        F.col("best.connected_route_count").cast("long").alias("max_connection_degree"),
    )
