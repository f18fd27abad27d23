"""Parameterised lookups behind the dashboard: filters pushed to the scan, semi joins for membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.functions import ascii_lower, numeric_route_key
from transitlens.operators.reports import STOP_COLUMNS, transfer_hub_candidates, with_route_list


def invalid_coordinate_list(stops: DataFrame) -> DataFrame:
    return stops.where(F.col("has_valid_coordinate") == 0).select(*STOP_COLUMNS).orderBy("stop_id")


def unlocatable_stops(stops: DataFrame) -> DataFrame:
    cond = (F.col("has_valid_coordinate") == 0) | F.col("latitude").isNull() | F.col("longitude").isNull()
    return stops.where(cond).select(*STOP_COLUMNS).orderBy("stop_id")


def mappable_stops(stops: DataFrame) -> DataFrame:
    cond = (F.col("has_valid_coordinate") == 1) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return stops.where(cond).select("stop_id", "stop_name", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def stop_detail(stops: DataFrame, stop_id: int) -> DataFrame:
    return stops.where(F.col("stop_id") == F.lit(stop_id).cast("long")).select(*STOP_COLUMNS)


def routes_for_stop(bridge: DataFrame, stop_id: int) -> DataFrame:
    return (
        bridge.where(F.col("stop_id") == F.lit(stop_id).cast("long"))
        .select("route_number").orderBy(numeric_route_key(F.col("route_number")))
    )


def stops_for_route(stops: DataFrame, bridge: DataFrame, route_number: str) -> DataFrame:
    serving = bridge.where(F.col("route_number") == F.lit(route_number)).select("stop_id")
    return stops.join(serving, "stop_id", "left_semi").select(*STOP_COLUMNS).orderBy("stop_name", "stop_id")


def route_stop_map(stops: DataFrame, bridge: DataFrame, route_number: str) -> DataFrame:
    on_route = stops_for_route(stops, bridge, route_number)
    return mappable_stops(on_route)


def common_stops(stops: DataFrame, bridge: DataFrame, route_1: str, route_2: str) -> DataFrame:
    first = bridge.where(F.col("route_number") == F.lit(route_1)).select("stop_id")
    second = bridge.where(F.col("route_number") == F.lit(route_2)).select("stop_id")
    return (
        stops.join(first, "stop_id", "left_semi").join(second, "stop_id", "left_semi")
        .select(*STOP_COLUMNS).orderBy("stop_name", "stop_id")
    )


def shared_routes_for_route(bridge: DataFrame, route_number: str) -> DataFrame:
    """Other routes meeting the given one, with shared stop counts; the route's stops are selected first."""
    serving = bridge.where(F.col("route_number") == F.lit(route_number)).select("stop_id")
    return (
        bridge.where(F.col("route_number") != F.lit(route_number))
        .join(serving, "stop_id", "left_semi")
        .groupBy(F.col("route_number").alias("other_route"))
        .agg(F.count(F.lit(1)).cast("long").alias("shared_stop_count"))
        .orderBy(F.col("shared_stop_count").desc(), numeric_route_key(F.col("other_route")))
    )


def quality_issues_by_type(issues: DataFrame, issue_type: str | None = None) -> DataFrame:
    cols = ["id", "issue_type", "stop_id", "field_name", "raw_value", "description", "source_row_number"]
    selected = issues
    if issue_type not in (None, "", C.ALL_ISSUE_TYPES):
        selected = issues.where(F.col("issue_type") == F.lit(issue_type))
    return selected.select(*cols).orderBy("issue_type", "id")


def rejected_row_issues(issues: DataFrame) -> DataFrame:
    folded = ascii_lower(F.col("issue_type"))
    cond = (
        F.col("stop_id").isNull()
        | folded.contains("geçersiz durak id")
        | folded.like("%eksik%durak id%")
    )
    cols = ["id", "issue_type", "stop_id", "field_name", "raw_value", "description", "source_row_number"]
    return issues.where(cond).select(*cols).orderBy("id")


def _like_pattern(search_text: str) -> str:
    text = search_text.strip().replace("\\", "\\\\")
    return "%" + text + "%"


def _folded_pattern(search_text: str) -> str:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return _like_pattern(search_text).translate(str.maketrans(upper, lower))


def search_hubs_by_name(stops: DataFrame, bridge: DataFrame, search_text: str, limit: int = 100) -> DataFrame:
    """Hubs whose name contains the text, A-Z folded on both sides; the name filter runs before any join."""
    matching = stops.where(ascii_lower(F.col("stop_name")).like(_folded_pattern(search_text)))
    return _top_hubs(matching, bridge, limit)


def search_hubs_by_id(stops: DataFrame, bridge: DataFrame, search_text: str, limit: int = 100) -> DataFrame:
    """Hubs whose decimal stop ID contains the text."""
    matching = stops.where(F.col("stop_id").cast("string").like(_like_pattern(search_text)))
    return _top_hubs(matching, bridge, limit)


def _top_hubs(stops: DataFrame, bridge: DataFrame, limit: int) -> DataFrame:
    order = [F.col("route_count").desc(), F.col("stop_name"), F.col("stop_id")]
    top = transfer_hub_candidates(stops, bridge).orderBy(*order).limit(limit)
    return with_route_list(top, bridge).orderBy(*order)

