"""What differs between two versions of the stops and their routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stop_changes(old_stops: DataFrame, old_bridge: DataFrame, new_stops: DataFrame, new_bridge: DataFrame) -> DataFrame:
    """(stop_id, change, renamed, moved, routes_added, routes_removed) for each stop that isn't the same in both versions.

    `change` is 'added', 'removed' or 'changed'; `renamed` and `moved` are null unless it is 'changed'. The lists are in
    text order and hold all routes of an added or removed stop. Names are compared exactly, and two missing coordinates
    are equal.
    """
    # Links that both versions have are dropped before any list is made.
    links = old_bridge.select("stop_id", "route_number", F.lit(False).alias("new")).unionByName(new_bridge.select("stop_id", "route_number", F.lit(True).alias("new"))) \
        .groupBy("stop_id", "route_number").agg(F.bool_and("new").alias("added"), F.bool_or("new").alias("kept")).where(F.col("added") | ~F.col("kept"))
    routes = links.groupBy("stop_id").agg(*[F.array_sort(F.collect_list(F.when(F.col("added") == added, F.col("route_number")))).alias(name)
                                            for name, added in (("routes_added", True), ("routes_removed", False))])
    cells = F.struct("stop_name", "latitude", "longitude", "has_valid_coordinate")
    both = old_stops.select("stop_id", cells.alias("old")).join(new_stops.select("stop_id", cells.alias("new")), "stop_id", "full_outer") \
        .join(routes, "stop_id", "left").where(~F.col("old").eqNullSafe(F.col("new")) | F.col("routes_added").isNotNull())

    def differs(*names: str):
        same = [F.col(f"old.{n}").eqNullSafe(F.col(f"new.{n}")) for n in names]
        return F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), ~F.forall(F.array(*same), lambda s: s))

    none = F.array().cast("array<string>")
    return both.select(
        "stop_id", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        differs("stop_name").alias("renamed"), differs("latitude", "longitude").alias("moved"),
        *[F.coalesce(n, none).alias(n) for n in ("routes_added", "routes_removed")])
