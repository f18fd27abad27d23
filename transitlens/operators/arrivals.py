"""Typed live arrivals: one row for each bus that a captured answer lists, and what the feed's links look like live."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import json_profile, null_cell, parse_stop_id, trim_ws

cloudpickle.register_pickle_by_value(json_profile)

_TEXTS = [*json_profile.NUMBER_FIELDS.values(), "route_name"]
_FLAGS = [*json_profile.FLAG_FIELDS.values()]
_ANSWER = "struct<valid: boolean, is_array: boolean, arrivals: array<struct<position: int, {}>>>".format(
    ", ".join([f"{n}: string" for n in _TEXTS] + [f"{n}: boolean" for n in _FLAGS]))


def parsed_answers(captures: DataFrame) -> DataFrame:
    """One row per capture: capture_id, timestamp_utc, stop_id and its answer, with the arrivals' cells as written.

    Repeated deliveries count once. A capture with a transport error or without a body has no valid answer.
    """
    arrival = pa.struct([("position", pa.int32())] + [(n, pa.string()) for n in _TEXTS] + [(n, pa.bool_()) for n in _FLAGS])
    answer = pa.struct([("valid", pa.bool_()), ("is_array", pa.bool_()), ("arrivals", pa.list_(arrival))])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = pa.array([json_profile.arrivals_in(body) for body in batch.column(3).to_pylist()], answer)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], answers], names=["capture_id", "timestamp_utc", "stop_id", "answer"])

    return captures.dropDuplicates(["capture_id"]).select(
        "capture_id", "timestamp_utc", parse_stop_id(trim_ws(null_cell(F.col("durak_id")))).alias("stop_id"),
        F.when(F.col("transport_error").isNull(), F.col("body")).alias("body"),
    ).mapInArrow(parse, f"capture_id long, timestamp_utc timestamp, stop_id long, answer {_ANSWER}")


def _whole(text: Column) -> Column:
    return parse_stop_id(trim_ws(text))


def _decimal(text: Column) -> Column:
    """A decimal number, with a point or a comma; null when it is none or too large."""
    plain = F.translate(trim_ws(text), ",", ".")
    value = F.when(plain.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), plain.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def arrivals(answers: DataFrame) -> DataFrame:
    """One row for each object in the array of an answer, typed; a cell that doesn't fit its type is null."""
    a = F.col("a")
    return answers.select("capture_id", "timestamp_utc", "stop_id", F.explode("answer.arrivals").alias("a")).select(
        "capture_id", a["position"].alias("position"), "timestamp_utc", "stop_id", _whole(a["route_number"]).alias("route_number"),
        a["route_name"].alias("route_name"), *[_whole(a[n]).alias(n) for n in ("direction", "stops_away", "bus_id")],
        *[_decimal(a[n]).alias(n) for n in ("coord_x", "coord_y")], a["bike_rack"].alias("bike_rack"), a["accessible"].alias("accessible"))


def unusable_captures(captures: DataFrame, answers: DataFrame) -> DataFrame:
    """The captures, once each, that have a transport error, no body or one that isn't JSON."""
    return captures.dropDuplicates(["capture_id"]).join(answers.where(~F.col("answer.valid")).select("capture_id"), "capture_id", "left_semi")


def _plain_number(route: str) -> Column:
    """A route of the feed without leading zeros, as live answers name it."""
    stripped = F.ltrim(route, F.lit("0"))
    return F.when(stripped == "", "0").otherwise(stripped)


def _routes_named() -> Column:
    """The distinct route numbers that an answer names."""
    return F.array_compact(F.array_distinct(F.transform("answer.arrivals", lambda a: _whole(a["route_number"]).cast("string"))))


def live_route_check(bridge: DataFrame, answers: DataFrame) -> DataFrame:
    """The links of the feed beside those seen live, one row for each stop and route on either side.

    Routes match by number, so '007' and '7' are one. `live_captures` counts the captures that name the route at the
    stop, `answered_captures` all captures of the stop that were answered with an array, an empty one included.
    """
    stop_route = ["stop_id", "route_number"]
    feed = bridge.select("stop_id", _plain_number("route_number").alias("route_number"), F.lit(True).alias("in_feed"),
                         F.lit(None).cast("long").alias("capture_id"), F.lit(None).cast("timestamp").alias("seen"))
    # A capture's routes, once each, and a null that stands for the answer itself.
    live = answers.where(F.col("answer.is_array") & F.col("stop_id").isNotNull()).select(
        "stop_id", F.explode(F.array_append(_routes_named(), F.lit(None).cast("string"))).alias("route_number"),
        F.lit(False).alias("in_feed"), "capture_id", F.col("timestamp_utc").alias("seen"))
    links = feed.unionByName(live).groupBy(*stop_route).agg(
        F.max("in_feed").alias("in_feed"), F.count("capture_id").alias("live_captures"), F.max("seen").alias("last_seen"))
    answered = F.max(F.when(F.col("route_number").isNull(), F.col("live_captures"))).over(Window.partitionBy("stop_id"))
    return links.withColumn("answered_captures", F.coalesce(answered, F.lit(0))).where(F.col("route_number").isNotNull())


def route_silences(bridge: DataFrame, answers: DataFrame) -> DataFrame:
    """The longest silence of each route: the most answers in a row, from stops it serves, that never name it.

    (route_number, answers, sightings, silent_answers, silent_from, silent_to), for routes with at least one answer.
    Routes match by number. Answers are arrays, empty ones included, in order of time and capture; of equally long
    silences the first is given. Sightings are counted hour by hour and the hours are then added up, so even the busiest
    route is never put in order by one task.
    """
    feed = bridge.select("stop_id", _plain_number("route_number").alias("route_number")).distinct()
    heard = answers.where(F.col("answer.is_array")).select("stop_id", "capture_id", "timestamp_utc", _routes_named().alias("named"))
    hourly = Window.partitionBy("route_number", "hour")
    rows = heard.join(feed, "stop_id").select(
        "route_number", "capture_id", "timestamp_utc", F.floor(F.unix_seconds("timestamp_utc") / 3600).alias("hour"),
        F.array_contains("named", F.col("route_number")).alias("seen"),
    ).withColumn("seen_in_hour", F.count_if("seen").over(hourly.orderBy("timestamp_utc", "capture_id")))
    earlier = rows.groupBy("route_number", "hour").agg(F.max("seen_in_hour").alias("n")).select("route_number", "hour", F.coalesce(
        F.sum("n").over(Window.partitionBy("route_number").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("seen_earlier"))
    # Answers with as many sightings before them belong to one silence.
    silent_time = F.when(~F.col("seen"), F.col("timestamp_utc"))
    silences = rows.join(earlier, ["route_number", "hour"]).groupBy("route_number", (F.col("seen_earlier") + F.col("seen_in_hour")).alias("place")).agg(
        F.count(F.lit(1)).alias("answers"), F.count_if("seen").alias("sightings"), F.count(silent_time).alias("silent_answers"),
        F.min(silent_time).alias("silent_from"), F.max(silent_time).alias("silent_to"))
    longest = F.max_by(F.struct("silent_answers", "silent_from", "silent_to"), F.struct(F.col("silent_answers"), -F.col("place")))
    return silences.groupBy("route_number").agg(F.sum("answers").alias("answers"), F.sum("sightings").alias("sightings"), longest.alias("longest")) \
        .select("route_number", "answers", "sightings", "longest.*")
