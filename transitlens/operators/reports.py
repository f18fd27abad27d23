"""Summary reports, rankings and top lists over the stop/route model.

Counts are aggregated on the bridge before any join with stop attributes, rankings number the distinct
count values instead of running a global window, and every top list has a total order so its rows are
deterministic. Top lists are `orderBy(...).limit(k)`, which Spark runs as a per-partition top-k merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import natural_route_key, numeric_route_key
from transitlens.operators.numbering import dense_rank_desc
from transitlens.operators.pairs import pairs_of_busy_stops, pairs_of_lists, route_lists, route_pair_counts
from transitlens.operators.scalars import side_by_side
from transitlens.operators.spread import join_spread

STOP_COLUMNS = ["stop_id", "stop_name", "latitude", "longitude", "has_valid_coordinate"]


def _route_counts_per_stop(bridge: DataFrame) -> DataFrame:
    return bridge.groupBy("stop_id").agg(F.count(F.lit(1)).alias("route_count"))


def stop_route_counts(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every stop with its number of routes, zero included."""
    return stops.select("stop_id", "stop_name").join(_route_counts_per_stop(bridge), "stop_id", "left").select(
        "stop_id", "stop_name", F.coalesce(F.col("route_count"), F.lit(0)).cast("long").alias("route_count")
    )


def stops_with_min_routes(stops: DataFrame, bridge: DataFrame, minimum: int) -> DataFrame:
    """Stops with at least `minimum` (>= 1) routes: aggregate the bridge, filter, then attach names."""
    counts = _route_counts_per_stop(bridge).where(F.col("route_count") >= minimum)
    return stops.select("stop_id", "stop_name").join(counts, "stop_id").select(
        "stop_id", "stop_name", F.col("route_count").cast("long").alias("route_count")
    )


def route_stop_counts(routes: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every route with its number of stops; busiest first, ties in numeric order."""
    counts = bridge.groupBy("route_number").agg(F.count(F.lit(1)).alias("stop_count"))
    return (
        routes.join(counts, "route_number", "left")
        .select("route_number", F.coalesce(F.col("stop_count"), F.lit(0)).cast("long").alias("stop_count"))
        .orderBy(F.col("stop_count").desc(), numeric_route_key(F.col("route_number")))
    )


def transfer_stops(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """Stops where at least two routes meet."""
    return stops_with_min_routes(stops, bridge, 2)


def stops_with_more_than_routes(stops: DataFrame, bridge: DataFrame, threshold: int = 5) -> DataFrame:
    """Stops with strictly more than `threshold` routes; busiest first, then name and ID."""
    if threshold >= 0:
        base = stops_with_min_routes(stops, bridge, threshold + 1)
    else:
        base = stop_route_counts(stops, bridge)
    return base.orderBy(F.col("route_count").desc(), "stop_name", "stop_id")


def single_route_stop_count(bridge: DataFrame) -> DataFrame:
    """Number of stops with exactly one route (the bridge only holds stops of the stop table)."""
    return _route_counts_per_stop(bridge).agg(
        F.count_if(F.col("route_count") == 1).cast("long").alias("single_route_stop_count")
    )


def duplicate_stop_names(stops: DataFrame) -> DataFrame:
    """Names held by more than one stop, compared exactly; most used first, then name."""
    return (
        stops.groupBy("stop_name").agg(F.count(F.lit(1)).alias("stop_count"))
        .where(F.col("stop_count") > 1)
        .select("stop_name", F.col("stop_count").cast("long").alias("stop_count"))
        .orderBy(F.col("stop_count").desc(), "stop_name")
    )


def duplicate_name_stops(stops: DataFrame) -> DataFrame:
    """Stops whose exact name is shared with another stop ID."""
    shared = stops.groupBy("stop_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return join_spread(stops, shared, "stop_name", "left_semi").select("stop_id", "stop_name", "latitude", "longitude")


def stops_without_routes(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """Stops that no route serves (an anti join, not an outer join with a null test)."""
    return stops.join(bridge.select("stop_id"), "stop_id", "left_anti").select(
        "stop_id", "stop_name", "latitude", "longitude"
    )


def data_quality_summary(issues: DataFrame) -> DataFrame:
    """Issues per type; most frequent first, then type."""
    return (
        issues.groupBy("issue_type").agg(F.count(F.lit(1)).cast("long").alias("issue_count"))
        .orderBy(F.col("issue_count").desc(), "issue_type")
    )


def quality_issue_types(issues: DataFrame) -> DataFrame:
    """Distinct non-null issue types in text order."""
    return issues.where(F.col("issue_type").isNotNull()).select("issue_type").distinct().orderBy("issue_type")


def route_pairs_by_stop(stops: DataFrame, bridge: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Every unordered pair of routes at each stop. Names join the stops' lists of routes, before these become pairs.

    `lists` are the `route_lists` of the bridge, if they are at hand.
    """
    names = stops.select("stop_id", "stop_name")
    few = pairs_of_lists(names.join(route_lists(bridge) if lists is None else lists, "stop_id"), ["stop_name"])
    return few.unionByName(pairs_of_busy_stops(bridge).join(names, "stop_id")).select("stop_id", "stop_name", "route_1", "route_2")


def route_pair_common_stop_counts(bridge: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Each meeting pair of routes (route_1 < route_2 in text order) with the number of shared stops."""
    return route_pair_counts(bridge, lists=lists).select(
        "route_1", "route_2", F.col("common_stop_count").cast("long").alias("common_stop_count")
    )


def ranked_transfer_stops(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """Stops with at least one route, dense-ranked by route count (largest first)."""
    ranked = dense_rank_desc(stops_with_min_routes(stops, bridge, 1), "route_count", "transfer_rank")
    return ranked.select("stop_id", "stop_name", "route_count", "transfer_rank")


def ranked_route_pairs(pair_counts: DataFrame) -> DataFrame:
    """Every meeting route pair, dense-ranked by shared stops (largest first)."""
    ranked = dense_rank_desc(pair_counts, "common_stop_count", "common_stop_rank")
    return ranked.select("route_1", "route_2", "common_stop_count", "common_stop_rank")


def top_routes(routes: DataFrame, bridge: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` routes with the most stops; ties in numeric order."""
    return route_stop_counts(routes, bridge).limit(limit)


def top_stops(stops: DataFrame, bridge: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` stops with the most routes (at least one); ties by name, then ID."""
    return stops_with_min_routes(stops, bridge, 1).orderBy(
        F.col("route_count").desc(), "stop_name", "stop_id"
    ).limit(limit)


def route_options(routes: DataFrame) -> DataFrame:
    """All routes in natural order, for a picker."""
    return routes.select("route_number").orderBy(natural_route_key(F.col("route_number")))


def transfer_hub_candidates(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """Stops with two or more routes, with their five columns and route_count (no route list yet)."""
    counts = _route_counts_per_stop(bridge).where(F.col("route_count") >= 2)
    return stops.join(counts, "stop_id").select(*STOP_COLUMNS, F.col("route_count").cast("long").alias("route_count"))


def with_route_list(hubs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Attach route_list (routes in numeric order joined by ', ') to a bounded set of hubs.

    Only the bridge rows of the given hubs are gathered (semi join), so the list work scales with the
    hubs shown rather than with the whole network.
    """
    rows = bridge.join(hubs.select("stop_id"), "stop_id", "left_semi")
    lists = rows.groupBy("stop_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(numeric_route_key(F.col("route_number")).alias("k")))),
                lambda x: x["k"]["t"],
            ),
            ", ",
        ).alias("route_list")
    )
    return hubs.join(lists, "stop_id").select(*STOP_COLUMNS, "route_count", "route_list")


def transfer_hubs(stops: DataFrame, bridge: DataFrame, limit: int = 100) -> DataFrame:
    """The `limit` busiest transfer stops with coordinates, route count and numeric-ordered route list."""
    top = transfer_hub_candidates(stops, bridge).orderBy(
        F.col("route_count").desc(), "stop_name", "stop_id"
    ).limit(limit)
    return with_route_list(top, bridge).orderBy(F.col("route_count").desc(), "stop_name", "stop_id")


def top_transfer_hubs(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every stop with two or more routes, its routes in text order joined by ', '; busiest first, then ID."""
    lists = bridge.groupBy("stop_id").agg(
        F.count(F.lit(1)).cast("long").alias("route_count"),
        F.array_join(F.array_sort(F.collect_list("route_number")), ", ").alias("connected_routes"),
    ).where(F.col("route_count") >= 2)
    return (
        stops.select("stop_id", "stop_name").join(lists, "stop_id")
        .select("stop_id", "stop_name", "route_count", "connected_routes")
        .orderBy(F.col("route_count").desc(), "stop_id")
    )


def top_hubs(stops: DataFrame, bridge: DataFrame, k: int = 10) -> DataFrame:
    """The first k hubs by route count, then ID, labelled 'name (id)'."""
    counts = _route_counts_per_stop(bridge).where(F.col("route_count") >= 2)
    top = stops.select("stop_id", "stop_name").join(counts, "stop_id").orderBy(
        F.col("route_count").desc(), "stop_id"
    ).limit(k)
    return top.select(
        "stop_id", "stop_name", F.col("route_count").cast("long").alias("route_count"),
        F.concat(F.col("stop_name"), F.lit(" ("), F.col("stop_id").cast("string"), F.lit(")")).alias("label"),
    ).orderBy(F.col("route_count").desc(), "stop_id")


def route_links(pair_counts: DataFrame) -> DataFrame:
    """The weighted route graph: pairs with shared_stop_count, in no order."""
    return pair_counts.select("route_1", "route_2", F.col("common_stop_count").alias("shared_stop_count"))


def route_connections(pair_counts: DataFrame) -> DataFrame:
    """The weighted route graph as a report: heaviest links first, then the pair."""
    return route_links(pair_counts).orderBy(F.col("shared_stop_count").desc(), "route_1", "route_2")


def top_route_pairs(pair_counts: DataFrame, k: int = 10) -> DataFrame:
    """The k pairs sharing the most stops, labelled 'a - b'."""
    return route_connections(pair_counts).limit(k).select(
        "route_1", "route_2", "shared_stop_count",
        F.concat_ws(" - ", "route_1", "route_2").alias("route_pair"),
    )


def kpis(stops: DataFrame, routes: DataFrame, bridge: DataFrame, issues: DataFrame) -> DataFrame:
    """Dashboard figures in one row, each a global aggregate of its own table."""
    s = stops.agg(
        F.count(F.lit(1)).alias("total_stops"),
        F.count_if(F.col("has_valid_coordinate") == 1).alias("valid_coordinate_stops"),
    )
    r = routes.agg(F.count(F.lit(1)).alias("total_routes"))
    w = stops_without_routes(stops, bridge).agg(F.count(F.lit(1)).alias("stops_without_routes"))
    q = issues.agg(F.count(F.lit(1)).alias("total_quality_issues"))
    return side_by_side([s, r, w, q]).select(
        *[F.col(c).cast("long").alias(c) for c in
          ("total_stops", "total_routes", "valid_coordinate_stops", "stops_without_routes", "total_quality_issues")]
    )


def single_count(df: DataFrame, name: str) -> DataFrame:
    """One row holding the row count of `df` under `name`."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def flag_count(stops: DataFrame, flag: int, name: str) -> DataFrame:
    """One row: the number of stops whose coordinate flag equals `flag`, under `name`."""
    return stops.agg(F.count_if(F.col("has_valid_coordinate") == flag).cast("long").alias(name))


def stop_degree_distribution(stops: DataFrame, bridge: DataFrame) -> DataFrame:
    """How many stops have each route count, zero included; by route count."""
    return (
        stop_route_counts(stops, bridge).groupBy("route_count")
        .agg(F.count(F.lit(1)).cast("long").alias("stop_count"))
        .orderBy("route_count")
    )


def stop_name_variants(stops: DataFrame) -> DataFrame:
    """Groups of stop names that differ only in letter case, accents or Unicode form (NFC against NFD).

    Names are compared under Spark's case- and accent-insensitive Unicode collation, with the Turkish I, İ, ı
    and i as one letter, since each is the other case of one of them. Stops are first counted
    per exact name, so the grouping sees one row per distinct spelling, never one per stop. Columns:
    variant_key (the group's smallest spelling in code-point order), variant_count (distinct spellings),
    stop_count, and variants (the spellings in code-point order, joined by ' | '). Only groups with at least
    two spellings are listed; most stops first, then variant_key.
    """
    spellings = stops.groupBy("stop_name").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy(F.collate(F.translate("stop_name", "Iİı", "iii"), "UNICODE_CI_AI").alias("_key")).agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("n").alias("stop_count"),
        F.array_sort(F.collect_list(F.collate("stop_name", "UTF8_BINARY"))).alias("_names"),
    )
    return (
        grouped.where(F.col("variant_count") >= 2)
        .select(
            F.col("_names")[0].alias("variant_key"),
            F.col("variant_count").cast("long").alias("variant_count"),
            F.col("stop_count").cast("long").alias("stop_count"),
            F.array_join("_names", " | ").alias("variants"),
        )
        .orderBy(F.col("stop_count").desc(), "variant_key")
    )
